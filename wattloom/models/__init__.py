"""Data models: pure functions that transform current readings and dimensions into the hourly fact table and marts."""
