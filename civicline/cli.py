"""Run a job from the command line. The exit status is 1 if the job reports a failure."""

import argparse
import logging
import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicline.city import HISTORY_START
from civicline.functions.times import as_utc
from civicline.operators.checks import source_freshness
from civicline.plans import (
    archive,
    backtest,
    daily,
    landing,
    loads,
    publish,
    quality,
    scoring,
    suite,
    transform,
)
from civicline.plans.load_log import IncompleteExtractError, LoadScope
from civicline.plans.warehouse import Warehouse
from civicline.queries.catalog import get_all_queries
from civicline.schema import FEED_PAGES, REQUEST_FEED
from civicline.session import get_session
from civicline.sources.api import Endpoint
from civicline.sources.tables import TableNotFoundError
from civicline.streaming import ingest, signals, views
from civicline.streaming.runner import read_landed_stream

# Read the API token from the environment to keep it out of process listings and job logs.
TOKEN_ENV_VAR = "CIVICLINE_APP_TOKEN"

_FEED_STREAMS = {
    "distinct-versions": ingest.distinct_versions,
    "load-quality": ingest.load_quality,
    "complaints-daily": views.complaints_daily,
    "overdue-requests": views.overdue_requests,
    "update-volume": signals.update_volume,
    "lot-bursts": signals.lot_bursts,
    "reopen-alerts": signals.reopen_alerts,
}

# A command returns False to fail the run.
_Command = Callable[[SparkSession, Namespace], bool | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger = logging.getLogger("civicline")
    logger.setLevel(logging.INFO)
    try:
        return 1 if args.command(get_session(), args) is False else 0
    except (
        TableNotFoundError,
        IncompleteExtractError,
        scoring.NotTrainedError,
    ) as error:
        logger.error("%s", error)
        return 1


def _run(spark: SparkSession, args: Namespace) -> bool:
    """Run the daily pipeline: load, check freshness, build and test marts, monitor and publish."""
    warehouse = Warehouse(spark, args.warehouse)
    pages_df = _land_pages(warehouse, args)
    scope_kwargs = asdict(_build_scope(args))
    check_kwargs = {"suite": _build_suite(args), "limits": _build_limits(args)}
    return not daily.run_daily_pipeline(
        warehouse, pages_df, args.as_of, **scope_kwargs, **check_kwargs
    ).failed


def _load(spark: SparkSession, args: Namespace) -> bool:
    """Run an incremental load, a backfill (--end) or a --full-refresh; fails on missing pages."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.feed:
        load = loads.load_feed(
            warehouse, _read_feed(spark, args), args.as_of, _build_scope(args)
        )
    else:
        load = loads.load_pages(
            warehouse, _land_pages(warehouse, args), args.as_of, _build_scope(args)
        )
    return load.status == "completed"


def _catch_up(spark: SparkSession, args: Namespace) -> None:
    """Run the feed's pending daily loads in order."""
    loads.catch_up(
        Warehouse(spark, args.warehouse), _read_feed(spark, args), args.after
    )


def _rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the raw table, the marts and the reports from the whole feed."""
    daily.rebuild_from_feed(
        Warehouse(spark, args.warehouse), _read_feed(spark, args), args.as_of
    )


def _adopt(spark: SparkSession, args: Namespace) -> None:
    """Initialize a warehouse from existing Parquet tables, without copying them."""
    Warehouse(spark, args.warehouse).adopt(
        args.requests, args.load_log, args.check_results
    )


def _freshness(spark: SparkSession, args: Namespace) -> bool:
    """Report the age of the latest update; fails if the source is stale."""
    raw_df = Warehouse(spark, args.warehouse).raw.read()
    freshness = source_freshness(
        raw_df, [args.as_of], *_build_limits(args).max_ages
    ).first()
    print(
        f"{freshness.status}: the latest update is {freshness.age_seconds} seconds old"
    )
    return freshness.status != "error"


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the four marts from the raw table."""
    warehouse = Warehouse(spark, args.warehouse)
    transform.build_marts(warehouse, warehouse.raw.read(), args.as_of, args.start)


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Load new feed rows and rewrite only the affected dates of the daily mart."""
    warehouse = Warehouse(spark, args.warehouse)
    transform.load_and_refresh_daily(
        warehouse, _read_feed(spark, args), args.as_of, args.start
    )


def _check(spark: SparkSession, args: Namespace) -> bool:
    """Run all checks and store results and failing rows; fails if any check fails."""
    warehouse = Warehouse(spark, args.warehouse)
    check_run = quality.run_checks(
        warehouse,
        _load_models(warehouse),
        _build_suite(args),
        args.as_of,
        _build_limits(args),
    )
    for result in check_run.results:
        print(
            f"{result.status:4}  {result.model}.{result.test_name}: {result.failures}"
        )
    return not check_run.failed


def _monitor(spark: SparkSession, args: Namespace) -> None:
    """Raise alerts for recent daily volume anomalies."""
    warehouse = Warehouse(spark, args.warehouse)
    alerts_df = quality.run_monitor(
        warehouse, _load_models(warehouse), args.as_of, _build_limits(args)
    )
    alerts_df.show(truncate=False)


def _backtest(spark: SparkSession, args: Namespace) -> None:
    """Write the alerts that past loads would have raised with the given and standard thresholds."""
    settings = {**backtest.SETTINGS, "given": _build_limits(args)}
    backtest.backtest_monitors(_read_feed(spark, args), settings).write.parquet(
        args.output
    )


def _health(spark: SparkSession, args: Namespace) -> bool:
    """Report the status of loads, freshness, volume and checks; fails if any is unhealthy."""
    warehouse = Warehouse(spark, args.warehouse)
    health_inputs = (
        _load_models(warehouse),
        _build_suite(args),
        warehouse.load_log.read(),
    )
    results = quality.evaluate_health(
        *health_inputs, args.as_of, limits=_build_limits(args)
    ).collect()
    for criterion, passed, observed in results:
        print(f"{'pass' if passed else 'fail'}  {criterion}: {observed}")
    return all(result.passed for result in results)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish the reports from the stored marts and check history."""
    publication = publish.publish_reports(Warehouse(spark, args.warehouse), args.as_of)
    publication.row_counts().show(truncate=False)
    print(publication.location())


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save the models that predict resolution time and missed due dates."""
    scoring.train_models(Warehouse(spark, args.warehouse), args.as_of)


def _score(spark: SparkSession, args: Namespace) -> None:
    """Score all unresolved requests with the saved models."""
    scoring.score_unresolved(Warehouse(spark, args.warehouse))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the feed deliveries that no load has archived yet."""
    archive.archive_feed(
        Warehouse(spark, args.warehouse).archive, _read_feed(spark, args)
    )


def _restore(spark: SparkSession, args: Namespace) -> None:
    """Write a point-in-time snapshot of the raw table from the retained archive."""
    load_archive = Warehouse(spark, args.warehouse).archive
    archive.restore(load_archive, args.output, args.known_on, today=args.as_of.date())


def _recover(spark: SparkSession, args: Namespace) -> bool:
    """Recover the raw table from a backup and the archive; fails if the live table differs."""
    warehouse = Warehouse(spark, args.warehouse)
    recovered_table = archive.recover(
        spark.read.parquet(args.requests), warehouse.archive, args.output
    )
    if not warehouse.raw.exists():
        return True
    mismatch_count = archive.find_mismatched_keys(
        recovered_table.read(), warehouse.raw.read()
    ).count()
    print(f"{mismatch_count} requests differ from the live table")
    return mismatch_count == 0


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old loads from the archive and list all folders that may now be deleted."""
    warehouse = Warehouse(spark, args.warehouse)
    archive.expire_loads(warehouse.archive, today=args.as_of.date())
    for path in warehouse.superseded():
        print(path)


def _stream_pages(spark: SparkSession, args: Namespace) -> None:
    """Merge the page files that have landed since the last run into the raw table."""
    pages_df = read_landed_stream(spark, args.pages, FEED_PAGES, args.files_per_batch)
    ingest.ingest_pages(pages_df, Warehouse(spark, args.warehouse))


def _stream_feed(spark: SparkSession, args: Namespace) -> None:
    """Bring a streaming job up to date with the feed files that have landed."""
    job = _FEED_STREAMS[args.job]
    if job is views.overdue_requests:
        job = partial(job, as_of=args.as_of)
    feed_df = read_landed_stream(spark, args.feed, REQUEST_FEED, args.files_per_batch)
    job(feed_df, Warehouse(spark, args.warehouse).stream_folder(args.job)).show()


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query over an exported dataset."""
    result_df = get_all_queries()[args.name](spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _land_pages(warehouse: Warehouse, args: Namespace) -> DataFrame:
    if args.pages:
        return warehouse.spark.read.schema(FEED_PAGES).parquet(args.pages)
    endpoint = Endpoint(
        args.endpoint, token=os.environ.get(TOKEN_ENV_VAR), lanes=args.lanes
    )
    return landing.land_pages(warehouse, endpoint, args.as_of, _build_scope(args))


def _read_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(REQUEST_FEED).parquet(args.feed)


def _build_scope(args: Namespace) -> LoadScope:
    return LoadScope(
        args.start, args.end, args.full_refresh, timedelta(hours=args.lookback_hours)
    )


def _build_suite(args: Namespace) -> suite.Suite:
    return suite.build_default_suite(args.as_of, max_requests=args.max_requests)


def _build_limits(args: Namespace) -> suite.MonitorThresholds:
    return suite.MonitorThresholds(
        *(getattr(args, field.name) for field in fields(suite.MonitorThresholds))
    )


def _load_models(warehouse: Warehouse) -> suite.Models:
    return suite.assemble_models(warehouse.raw.read(), transform.read_marts(warehouse))


def _parse_timestamp(text: str) -> datetime:
    return as_utc(datetime.fromisoformat(text))


def _build_parser() -> argparse.ArgumentParser:
    parse_date = date.fromisoformat
    defaults = suite.DEFAULT_THRESHOLDS
    arguments = {
        "warehouse": {"help": "root folder of the stored tables"},
        "feed": {"help": "Parquet files of the typed change feed"},
        "pages": {"help": "Parquet files of landed pages"},
        "endpoint": {
            "help": f"URL of the paged source; a token is read from {TOKEN_ENV_VAR}"
        },
        "lanes": {
            "type": int,
            "default": Endpoint.lanes,
            "help": "concurrent calls to the source",
        },
        "as-of": {
            "type": _parse_timestamp,
            "default": datetime.now(UTC),
            "help": "reuse it for a retry",
        },
        "start": {
            "type": _parse_timestamp,
            "default": HISTORY_START,
            "help": "where history begins",
        },
        "end": {
            "type": _parse_timestamp,
            "help": "backfill the updates from --start to this time",
        },
        "full-refresh": {"action": "store_true", "help": "replace the raw table"},
        "lookback-hours": {
            "type": float,
            "default": 0,
            "help": "start this far before the cursor",
        },
        "max-requests": {
            "type": int,
            "default": suite.MAX_REQUESTS,
            "help": "row count check",
        },
        "warn-hours": {
            "type": float,
            "default": defaults.warn_hours,
            "help": "source age to warn at",
        },
        "error-hours": {
            "type": float,
            "default": defaults.error_hours,
            "help": "age to fail at",
        },
        "days-back": {
            "type": int,
            "default": defaults.days_back,
            "help": "days that are monitored",
        },
        "sensitivity": {
            "type": float,
            "default": defaults.sensitivity,
            "help": "z-score to flag",
        },
        "files-per-batch": {
            "type": int,
            "default": 1000,
            "help": "size of a micro-batch",
        },
        "after": {"type": parse_date, "help": "last date that is already loaded"},
        "known_on": {"type": parse_date, "help": "last load date to use"},
        "job": {"choices": _FEED_STREAMS},
        "name": {
            "choices": get_all_queries(),
            "metavar": "name",
            "help": "one of those below",
        },
        "data": {"help": "folder of the data set"},
        "output": {"help": "new folder to write to"},
        "requests": {"help": "Parquet files of the raw table"},
        "load-log": {"help": "Parquet files of the load log"},
        "check-results": {"help": "Parquet files of the check history"},
    }
    parser = argparse.ArgumentParser(prog="civicline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: _Command, usage: str
    ) -> argparse.ArgumentParser:
        """Register a subcommand with the arguments in `usage`; `--a|--b` requires exactly one."""
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for arg_spec in usage.split():
            group = subparser
            if "|" in arg_spec:
                group = subparser.add_mutually_exclusive_group(required=True)
            for flag in arg_spec.split("|"):
                group.add_argument(flag, **arguments[flag.removeprefix("--")])
        return subparser

    load_flags = "--lanes --as-of --start --end --full-refresh --lookback-hours"
    freshness_flags = "--warn-hours --error-hours"
    volume_flags = "--days-back --sensitivity"
    parser.set_defaults(**asdict(defaults))
    add_command(
        "run",
        _run,
        f"warehouse --endpoint|--pages {load_flags} --max-requests {freshness_flags} {volume_flags}",
    )
    add_command("load", _load, f"warehouse --endpoint|--pages|--feed {load_flags}")
    add_command("catch-up", _catch_up, "warehouse feed after")
    add_command("rebuild", _rebuild, "warehouse feed --as-of")
    add_command("adopt", _adopt, "warehouse --requests --load-log --check-results")
    add_command("freshness", _freshness, f"warehouse --as-of {freshness_flags}")
    add_command("build", _build, "warehouse --as-of --start")
    add_command("refresh", _refresh, "warehouse feed --as-of --start")
    add_command("check", _check, f"warehouse --as-of --max-requests {volume_flags}")
    add_command("monitor", _monitor, f"warehouse --as-of {volume_flags}")
    add_command("backtest", _backtest, f"feed output {freshness_flags} {volume_flags}")
    add_command(
        "health",
        _health,
        f"warehouse --as-of --max-requests {freshness_flags} {volume_flags}",
    )
    add_command("publish", _publish, "warehouse --as-of")
    add_command("train", _train, "warehouse --as-of")
    add_command("score", _score, "warehouse")
    add_command("archive", _archive, "warehouse feed")
    add_command("restore", _restore, "warehouse known_on output --as-of")
    add_command("recover", _recover, "warehouse requests output")
    add_command("expire", _expire, "warehouse --as-of")
    add_command("stream-pages", _stream_pages, "warehouse pages --files-per-batch")
    add_command(
        "stream-feed", _stream_feed, "warehouse feed job --files-per-batch --as-of"
    )
    query_parser = add_command("query", _query, "name data --output")
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}"
        for name, query_fn in get_all_queries().items()
    )
    return parser
