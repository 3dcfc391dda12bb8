"""The date-partitioned archive of all loaded rows, and recovery of the raw table from it."""

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs, literal, union_all
from civicline.operators.extract import add_delivery_lineage
from civicline.plans.warehouse import get_raw_table
from civicline.schema import KEY, SOURCE_FIELDS
from civicline.session import get_shuffle_partitions
from civicline.sources.tables import KeyedTable, Table

RETENTION_DAYS = 90

# A date partition with more rows than this is split across multiple files and tasks.
FILE_ROWS = 250_000


class RecoveryError(RuntimeError):
    """Raised when the backup and the archive do not reproduce the live table."""


def append_to_archive(
    archive: Table, rows: DataFrame, has_copies: bool = False
) -> None:
    """Idempotently append rows with lineage columns to their `load_date` partitions.

    The rows are assumed to be distinct. Set `has_copies` to deduplicate the batch.
    """
    key = ["load_date", "row_id", "route_no"]
    if has_copies:
        archive.append_new(rows, key, arrange=_make_dedup_partitioner(rows))
    else:
        archive.append_new(rows, key, rebalance=True)


def archive_feed(archive: Table, feed: DataFrame) -> None:
    """Append the deliveries missing from the archive, such as those from a legacy system."""
    archive.append_new(
        add_delivery_lineage(feed.distinct()), ["load_date", "row_id"], rebalance=True
    )


def read_retained_loads(
    archive: Table, today: date, retention_days: int = RETENTION_DAYS
) -> DataFrame:
    """Read the archived rows less than `retention_days` old. Older partitions are pruned from the scan."""
    return archive.read().filter(
        f"load_date > {literal(today - timedelta(days=retention_days))}"
    )


def expire_loads(
    archive: Table, today: date, retention_days: int = RETENTION_DAYS
) -> None:
    """Remove loads past the retention period from the archive, so their files can be deleted."""
    if archive.exists():
        archive.forget_dates_until(today - timedelta(days=retention_days))


def restore(
    archive: Table,
    path: str,
    known_on: date,
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> KeyedTable:
    """Restore the raw table as of `known_on` from the retained loads, writing it to a new `path`."""
    loads = read_retained_loads(archive, today, retention_days).filter(
        f"load_date <= {literal(known_on)}"
    )
    return _create_raw_table(path, loads)


def recover(backup: DataFrame, archive: Table, path: str) -> KeyedTable:
    """Rebuild the raw table from a backup and all archived loads, writing it to a new `path`.

    It matches the lost table as long as no load since the backup has expired or was a full refresh.
    """
    return _create_raw_table(
        path, union_all(backup, archive.read()) if archive.exists() else backup
    )


def find_mismatched_keys(one: DataFrame, other: DataFrame) -> DataFrame:
    """Return the keys that are in only one of two merged raw tables, or whose source fields differ."""
    source_struct = f"struct({', '.join(SOURCE_FIELDS)})"
    left = one.selectExpr(KEY, f"{source_struct} AS a")
    right = other.selectExpr(KEY, f"{source_struct} AS b")
    return left.join(right, KEY, "full").filter("NOT a <=> b").select(KEY)


def _make_dedup_partitioner(batch: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a function that deduplicates `batch` and partitions it by date and file in one shuffle.

    The file layout is planned from the id columns alone. Rows are deduplicated before that shuffle
    only if a single id has more than `FILE_ROWS` duplicates, which would otherwise skew one task.
    """
    id_counts = batch.groupBy("load_date", "landing_id", "record_no").agg(
        *exprs("count(*) AS n")
    )
    date_stats = (
        id_counts.groupBy("load_date")
        .agg(*exprs("sum(n) AS rows", "max(n) AS copies"))
        .collect()
    )
    files_per_date = {
        stats.load_date: 1 + stats.rows // FILE_ROWS for stats in date_stats
    }
    map_entries = ", ".join(
        f"{literal(day)}, {n}" for day, n in files_per_date.items() if day and n > 1
    )
    file_count_expr = (
        f"try_element_at(map({map_entries}), load_date)" if map_entries else "NULL"
    )
    file_id_expr = f"pmod(xxhash64(landing_id, record_no), coalesce({file_count_expr}, {files_per_date.get(None, 1)}))"
    target_partitions = 2 * sum(stats.rows for stats in date_stats) // FILE_ROWS
    num_partitions = max(
        1,
        min(
            sum(files_per_date.values()),
            max(target_partitions, get_shuffle_partitions(batch.sparkSession)),
        ),
    )

    def repartition_and_deduplicate(rows: DataFrame) -> DataFrame:
        if any(stats.copies > FILE_ROWS for stats in date_stats):
            rows = rows.distinct()
        partitioned_df = rows.selectExpr("*", f"{file_id_expr} AS _file").repartition(
            num_partitions, "load_date", "_file"
        )
        return partitioned_df.distinct().drop("_file")

    return repartition_and_deduplicate


def _create_raw_table(path: str, versions: DataFrame) -> KeyedTable:
    table = get_raw_table(versions.sparkSession, path)
    if table.exists():
        raise FileExistsError(f"{path} already holds a table")
    table.replace(versions.drop("load_date"))
    return table
