"""Data quality tests: reusable checks, the suites built from them, and audits that return failing rows."""
