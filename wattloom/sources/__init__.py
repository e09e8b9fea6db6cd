"""Readers for external sources: load logs, JSON pages, bulk CSV files and manually maintained dimensions."""
