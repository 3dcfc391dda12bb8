"""Streaming ingestion jobs: raw table upserts, deduplication and data quality checks."""

from pyspark.sql import DataFrame, SparkSession

from civicline.operators.checks import AcceptedValues, NotNull, broken_checks
from civicline.plans.loads import quarantine_rejects, add_record_lineage, store_batch
from civicline.plans.suite import RAW_BOROUGHS
from civicline.plans.warehouse import Warehouse
from civicline.schema import DOUBLE, KEY, SOURCE_FIELDS, TIME
from civicline.session import cached, run_concurrently
from civicline.sources.drift import find_undeclared_fields
from civicline.sources.pages import explode_page_entries
from civicline.sources.tables import Table
from civicline.streaming.runner import (
    add_to_totals,
    batch_tag,
    deduplicate_stream,
    for_each_batch,
    run_available_now,
)

# Number of salted state keys that a version's duplicates are spread over before the final dedup.
DUPLICATE_SALT_BUCKETS = 64

# Row-level checks for the raw table, keyed by the column that counts their failures.
DELIVERY_CHECKS = {
    "null_keys": NotNull("unique_key"),
    "null_created": NotNull("created_date"),
    "null_updated": NotNull("updated_date"),
    "null_types": NotNull("complaint_type"),
    "bad_boroughs": AcceptedValues("borough", RAW_BOROUGHS),
}


def ingest_pages(pages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Archive a stream of landed pages, upsert it into the raw table and return that table.

    No cursor filter is applied. Replays are idempotent because the same version is always selected.
    """

    def upsert_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            explode_page_entries(batch_df)
        ) as entries, warehouse.transaction() as txn:
            records = add_record_lineage(
                entries, find_undeclared_fields(entries), route="stream"
            )
            run_concurrently(
                warehouse.spark,
                lambda: quarantine_rejects(warehouse, entries),
                lambda: store_batch(txn, records),
            )

    return for_each_batch(
        pages, warehouse.stream_folder("ingest"), upsert_batch, warehouse.raw
    )


def distinct_versions(feed: DataFrame, folder: str) -> DataFrame:
    """Deduplicate request versions, append them to a table and return that table.

    `feed` must come directly from a file source. The state store holds only a digest per version.
    To limit skew, a first deduplication pass is salted by source file block, so a heavily
    duplicated version reaches its final task at most `DUPLICATE_SALT_BUCKETS` times.
    """
    versions = (
        feed.filter(f"{KEY} IS NOT NULL")
        .selectExpr(
            *SOURCE_FIELDS,
            f"{_version_digest()} AS digest",
            f"pmod(hash(_metadata.file_path, _metadata.file_block_start), {DUPLICATE_SALT_BUCKETS}) AS salt",
        )
        .dropDuplicates(["digest", "salt"])
        .dropDuplicates(["digest"])
        .drop("digest", "salt")
    )
    output_path = f"{folder}/versions"
    run_available_now(
        versions.writeStream.format("parquet").option("path", output_path), folder
    )
    return feed.sparkSession.read.schema(versions.schema).parquet(output_path)


def load_quality(feed: DataFrame, folder: str) -> DataFrame:
    """Validate each incoming delivery and return the stored failure counts per load.

    Each failed delivery is written once to `get_failed_deliveries_table`, with its failed checks.
    """
    spark = feed.sparkSession
    counts = Table(spark, f"{folder}/counts")
    failures = get_failed_deliveries_table(spark, folder)
    # Only failed deliveries carry their payload through the shuffle and into the state store.
    payload_sql = f"struct(received_at, {', '.join(SOURCE_FIELDS)})"
    check_results = feed.selectExpr(
        "delivery_id",
        "load_id",
        f"{broken_checks(list(DELIVERY_CHECKS.values()))} AS broken_checks",
        f"IF(size(broken_checks) > 0, {payload_sql}, NULL) AS row",
    )

    def write_results(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            failed_df = (
                batch_df.filter("row IS NOT NULL").selectExpr("*", "row.*").drop("row")
            )
            failures.append(failed_df.hint("rebalance"), batch_tag(batch_id))
            increments = batch_df.selectExpr(
                "load_id",
                "1L AS deliveries",
                *(
                    f"bigint(array_contains(broken_checks, '{check.name}')) AS {column}"
                    for column, check in DELIVERY_CHECKS.items()
                ),
                "bigint(size(broken_checks) > 0) AS failing_deliveries",
            )
            add_to_totals(counts, increments, ["load_id"], batch_id)

    return for_each_batch(
        deduplicate_stream(check_results), folder, write_results, counts
    )


def get_failed_deliveries_table(spark: SparkSession, folder: str) -> Table:
    """Return the table where `load_quality` stores deliveries that failed a check."""
    return Table(spark, f"{folder}/failing_deliveries")


def _version_digest() -> str:
    """Return SQL for the source fields' SHA-256. A JSON array preserves nulls and boundaries."""
    # Timestamps keep microsecond precision, and adding zero normalizes -0.0 to 0.0.
    templates = {TIME: "string(unix_micros({}))", DOUBLE: "string({} + 0D)"}
    field_exprs = (
        templates.get(dtype, "{}").format(name) for name, dtype in SOURCE_FIELDS.items()
    )
    return f"unhex(sha2(to_json(array({', '.join(field_exprs)})), 256))"
