"""Wattloom: load, model, test and publish hourly power-grid reports on Apache Spark."""

__version__ = "0.1.0"
