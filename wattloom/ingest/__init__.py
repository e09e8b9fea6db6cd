"""Idempotent jobs that ingest landing data into the warehouse's keyed raw tables."""
