"""Jobs that build reports from the marts and write them to the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from wattloom.ingest.provenance import classify_provenance
from wattloom.models.marts import daily_totals
from wattloom.reports import dashboard, evidence
from wattloom.session import run_concurrently
from wattloom.storage.table import TableSpec
from wattloom.storage.warehouse import Warehouse


def record_alerts(warehouse: Warehouse, residuals: DataFrame) -> DataFrame:
    """Idempotently upsert alerts for days with a balance residual spike, and return all stored alerts."""
    alerts = warehouse["residual_alerts"]
    alerts.upsert(evidence.residual_alerts(residuals))
    return alerts.read()


def refresh_reports(warehouse: Warehouse) -> None:
    """Overwrite the tables under `dashboard`, tagging each with its data provenance, and record alerts."""
    authorities, fact, daily, profile = (
        warehouse[name].read()
        for name in ("authorities", "hourly_fact", "daily_mart", "hourly_profile")
    )
    reports = {
        "profile_window": dashboard.profile_windows(daily),
        "duck_curve": dashboard.duck_curves(profile, authorities),
        "duck_features": dashboard.duck_features(profile),
        "share_series_90d": dashboard.recent_shares(daily),
        "monthly_shares": dashboard.monthly_shares(daily_totals(fact, authorities)),
    }
    provenance = classify_provenance(warehouse.origins())

    def write_report(name: str) -> None:
        tagged_report = dashboard.with_provenance(reports[name], provenance)
        warehouse.table(
            f"dashboard/{name}", TableSpec(tagged_report.schema.toDDL())
        ).replace(tagged_report)

    run_concurrently(
        warehouse.spark,
        partial(record_alerts, warehouse, warehouse["identity_residuals"].read()),
        *(partial(write_report, name) for name in reports),
    )
