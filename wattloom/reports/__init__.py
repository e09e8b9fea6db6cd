"""Reports: dashboard metrics, feed diagnostics and statistics for validating the quality thresholds."""
