"""Load, model, test and publish hourly power-grid reports.

Exit codes: 0 success, 1 crash, 2 usage error, 3 invalid warehouse state, 4 bad response, 5 no response, 6 tests failed.
On 4 and 5, all data that could be loaded is persisted, and rerunning the same command resumes the load.
"""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wattloom.catalog import discover_queries
from wattloom.ingest import (
    api,
    bulk_catalog,
    deletions,
    fallback,
    fixtures,
    provenance,
    raw,
    worklist,
)
from wattloom.jobs import build, development, dimensions, nightly, publish, release
from wattloom.learning import jobs as learning
from wattloom.models.lineage import TableRegistry
from wattloom.outcome import JobPreconditionError, Outcome
from wattloom.quality.checks import PASS, CheckResult, has_error
from wattloom.quality.declarations import Declarations
from wattloom.reports import jobs as reports
from wattloom.session import build_session
from wattloom.settings import DEFAULTS, Settings
from wattloom.sources.landing import LandingDataset
from wattloom.storage.scratch import materialize
from wattloom.storage.warehouse import Warehouse
from wattloom.streaming.jobs import STREAM_NAMES, start_landing_stream

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, Namespace], Outcome | None]

PREVIEW_ROWS = 20


def _parse_utc_time(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _open_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.settings)


def _open_stores(
    spark: SparkSession, args: Namespace
) -> tuple[Warehouse, LandingDataset]:
    return _open_warehouse(spark, args), LandingDataset(spark, args.landing)


def _write_or_preview(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df = materialize(df)
        df.show(PREVIEW_ROWS, truncate=False)
        print(f"{df.count()} rows in all; --out writes every one")


def _read_declared_tests(spark: SparkSession, args: Namespace) -> Declarations | None:
    return (
        Declarations.read(LandingDataset(spark, args.tests)).only_warning(
            *args.only_warn
        )
        if args.tests
        else None
    )


def _get_test_outcome(results: Iterable[CheckResult]) -> Outcome:
    findings = [result for result in results if result.status != PASS]
    for finding in findings:
        print(finding)
    return Outcome.TESTS_FAILED if has_error(findings) else Outcome.DONE


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Restore a dataset's load logs, watermarks and dimensions into an empty warehouse."""
    raw.restore(*_open_stores(spark, args))


def _load_dimensions(spark: SparkSession, args: Namespace) -> Outcome:
    """Load and validate the three manually maintained dimension CSV files."""
    return _get_test_outcome(
        dimensions.load_dimensions(_open_warehouse(spark, args), args.files)
    )


def _plan(spark: SparkSession, args: Namespace) -> None:
    """Write the run's pending request windows, skipping completed route/respondent pairs."""
    run_plan = worklist.plan_run(
        _open_warehouse(spark, args), args.run_time, args.replay_since
    )
    run_plan.windows.write.parquet(args.out)
    print(run_plan)


def _load(spark: SparkSession, args: Namespace) -> Outcome:
    """Merge the nightly API responses into the raw tables."""
    if args.attempt:
        return api.resume_incremental(
            *_open_stores(spark, args), args.run_time, args.attempt
        ).outcome
    return api.load_incremental(*_open_stores(spark, args), args.run_time).outcome


def _backfill(spark: SparkSession, args: Namespace) -> Outcome:
    """Backfill history starting from each route/respondent pair's watermark."""
    return api.load_backfill(*_open_stores(spark, args), args.run_time).outcome


def _replay(spark: SparkSession, args: Namespace) -> Outcome:
    """Merge refetched history and rebuild every model from it."""
    if args.raw_only:
        return api.load_replay(*_open_stores(spark, args), args.since).outcome
    return nightly.repair_history(*_open_stores(spark, args), args.since, args.run_time)


def _catalog(spark: SparkSession, args: Namespace) -> None:
    """Validate and parse new bulk files so they are ready for a fallback load."""
    warehouse, landing = _open_stores(spark, args)
    _write_or_preview(
        bulk_catalog.update_catalog(
            warehouse, landing, warehouse.dimension("authorities")
        ),
        args.out,
    )


def _fallback(spark: SparkSession, args: Namespace) -> None:
    """Use the bulk files to fill in hours missing from the API."""
    report = fallback.load_fallback(*_open_stores(spark, args), args.run_time)
    print(report)
    if report.n_refused_pairs:
        _write_or_preview(report.refused_pairs, args.out)


def _apply_deletions(spark: SparkSession, args: Namespace) -> None:
    """Delete readings that no longer appear in replays of their request windows."""
    warehouse, landing = _open_stores(spark, args)
    provenance.require_allowed_provenance(warehouse.origins(), "load_real")
    print(
        deletions.remove_withdrawn(warehouse, landing, args.run_time).count(),
        "readings removed",
    )


def _load_fixtures(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a development warehouse from sample pages."""
    fixtures.load_fixtures(*_open_stores(spark, args), args.run_time)


def _dry_run(spark: SparkSession, args: Namespace) -> Outcome:
    """Load sample pages into a development warehouse, build and test every model, and dry-run the publish step."""
    report = development.rehearse(
        *_open_stores(spark, args), args.run_time, _read_declared_tests(spark, args)
    )
    if report.incremental:
        print(report.incremental)
    return _get_test_outcome(report.results)


def _release(spark: SparkSession, args: Namespace) -> Outcome:
    """Load updated dimension files, rebuild and test all models, and publish unless a test reports an error."""
    updated_dimensions = dimensions.read_dimensions(spark, args.files)
    serving = publish.Serving(spark, args.to)
    report = release.release(
        _open_warehouse(spark, args),
        serving,
        updated_dimensions,
        args.name,
        args.run_time,
        _read_declared_tests(spark, args),
    )
    return _get_test_outcome(report.results)


def _build(spark: SparkSession, args: Namespace) -> Outcome:
    """Build and test the materialized models."""
    warehouse = _open_warehouse(spark, args)
    if args.mode == "incremental":
        return _get_test_outcome(nightly.refresh_models(warehouse, args.run_time))
    if args.mode == "full":
        return _get_test_outcome(
            build.run_full_build(warehouse, TableRegistry(warehouse), args.run_time)
        )
    declared_tests = _read_declared_tests(spark, args)
    continue_on_error = args.mode == "audit"
    return _get_test_outcome(
        build.build_and_test_models(
            warehouse,
            TableRegistry(warehouse),
            args.run_time,
            declared_tests,
            continue_on_error,
        )
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the fact table and marts to the serving layer."""
    serving = publish.Serving(spark, args.to)
    changes_as_of = None if args.full else args.run_time
    print(
        publish.publish(
            _open_warehouse(spark, args),
            serving,
            changes_as_of,
            args.tables,
            args.dry_run,
        )
    )


def _nightly(spark: SparkSession, args: Namespace) -> Outcome:
    """Run the nightly pipeline: load, fall back to bulk files if needed, refresh, test and publish."""
    report = nightly.run_night(
        *_open_stores(spark, args), publish.Serving(spark, args.to), args.run_time
    )
    _get_test_outcome(report.results)
    return report.outcome


def _report(spark: SparkSession, args: Namespace) -> None:
    """Write the dashboard tables and any new balance alerts."""
    reports.refresh_reports(_open_warehouse(spark, args))


def _train_models(spark: SparkSession, args: Namespace) -> None:
    """Fit and persist tolerance bands, daily load profiles, the demand forecast and imputed values for invalid hours."""
    learning.run_learning_jobs(_open_warehouse(spark, args), args.run_time)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the landing directory."""
    start_landing_stream(
        *_open_stores(spark, args), args.name, args.interval, args.files_per_batch
    ).awaitTermination()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a dataset."""
    query = discover_queries()[args.name]
    pass_run_time = args.run_time and "run_time" in inspect.signature(query).parameters
    _write_or_preview(
        query(
            spark, args.data, **({"run_time": args.run_time} if pass_run_time else {})
        ),
        args.out,
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="wattloom",
        description=__doc__,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(metavar="COMMAND", required=True)

    current_hour = datetime.now(UTC).replace(
        minute=0, second=0, microsecond=0, tzinfo=None
    )
    (
        warehouse_args,
        landing_args,
        serving_args,
        output_args,
        dimension_args,
        test_args,
    ) = (ArgumentParser(add_help=False) for _ in range(6))
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--settings",
        type=Settings.from_toml,
        default=DEFAULTS,
        help="TOML file of settings",
    )
    warehouse_args.add_argument(
        "--run-time",
        type=_parse_utc_time,
        default=current_hour,
        help="UTC; by default the current hour",
    )
    landing_args.add_argument(
        "--landing", required=True, help="folder of the input tables and files"
    )
    serving_args.add_argument(
        "--to", required=True, help="root folder of the published tables"
    )
    output_args.add_argument(
        "--out",
        help="new Parquet folder for all rows; without it they are counted and previewed",
    )
    dimension_args.add_argument(
        "--files", required=True, help="folder of the dimensions' CSV files"
    )
    test_args.add_argument(
        "--tests",
        help="folder of declared_tests and model_inputs, in place of the built-in tests",
    )
    test_args.add_argument(
        "--only-warn",
        nargs="+",
        default=[],
        metavar="TEST",
        help="those of them that may not fail",
    )

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("restore", _restore, warehouse_args, landing_args)
    add_command("dimensions", _load_dimensions, warehouse_args, dimension_args)
    command_parser = add_command("plan", _plan, warehouse_args)
    command_parser.add_argument(
        "--out", required=True, help="new Parquet folder for the whole work list"
    )
    command_parser.add_argument(
        "--replay-since", type=_parse_utc_time, help="also plan a replay"
    )
    add_command("load", _load, warehouse_args, landing_args).add_argument(
        "--attempt",
        type=int,
        help="skip the pairs that earlier attempts with the same --run-time finished",
    )
    add_command("backfill", _backfill, warehouse_args, landing_args)
    command_parser = add_command("replay", _replay, warehouse_args, landing_args)
    command_parser.add_argument(
        "--since", type=_parse_utc_time, required=True, help="first hour to replay"
    )
    command_parser.add_argument(
        "--raw-only", action="store_true", help="leave the models as they are"
    )
    add_command("catalog", _catalog, warehouse_args, landing_args, output_args)
    add_command("fallback", _fallback, warehouse_args, landing_args, output_args)
    add_command("deletions", _apply_deletions, warehouse_args, landing_args)
    add_command("fixtures", _load_fixtures, warehouse_args, landing_args)
    add_command("rehearse", _dry_run, warehouse_args, landing_args, test_args)
    command_parser = add_command(
        "release", _release, warehouse_args, dimension_args, serving_args, test_args
    )
    command_parser.add_argument(
        "--name",
        required=True,
        help="a word under which the release's test results are kept",
    )
    add_command("build", _build, warehouse_args, test_args).add_argument(
        "--mode",
        choices=("incremental", "full", "strict", "audit"),
        default="incremental",
        help="strict runs every declared test and skips models behind an error; audit builds them anyway",
    )
    command_parser = add_command("publish", _publish, warehouse_args, serving_args)
    command_parser.add_argument(
        "--full", action="store_true", help="replace every day of the fact"
    )
    command_parser.add_argument(
        "--tables", nargs="+", choices=publish.PUBLISHED, default=publish.PUBLISHED
    )
    command_parser.add_argument(
        "--dry-run",
        action="store_true",
        help="list what would be replaced and change nothing",
    )
    add_command("nightly", _nightly, warehouse_args, landing_args, serving_args)
    add_command("report", _report, warehouse_args)
    add_command("learn", _train_models, warehouse_args)
    command_parser = add_command("stream", _stream, warehouse_args, landing_args)
    command_parser.add_argument("name", choices=STREAM_NAMES)
    command_parser.add_argument(
        "--interval",
        help='such as "10 minutes"; without it the stream ends when it has caught up',
    )
    command_parser.add_argument("--files-per-batch", type=int)
    command_parser = add_command("query", _query, output_args)
    command_parser.add_argument(
        "name", choices=sorted(discover_queries()), metavar="NAME"
    )
    command_parser.add_argument("--data", required=True, help="folder of the dataset")
    command_parser.add_argument(
        "--run-time", type=_parse_utc_time, help="for the queries that take one"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wattloom").setLevel(logging.INFO)
    spark = build_session(
        args.master, dict(setting.split("=", 1) for setting in args.conf)
    )
    try:
        return args.run(spark, args) or Outcome.DONE
    except JobPreconditionError as exc:
        log.error("%s", exc)
        return exc.outcome
