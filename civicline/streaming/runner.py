"""Shared streaming utilities: file sources, available-now execution and idempotent sinks."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from civicline.functions.sql import exprs, create_small_dataframe, union_all
from civicline.sources.tables import KeyedTable, Table

BatchHandler = Callable[[DataFrame, int], None]


def read_landed_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Read the Parquet folder or single file at `path` as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    # A file stream requires a directory or a glob, so use a glob that matches only this path.
    parent, separator, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}{separator}{{{name}}}")


def run_available_now(writer: DataStreamWriter, folder: str) -> None:
    """Process all data that has landed since the checkpoint in `folder`, then stop."""
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        availableNow=True
    )
    writer.start().awaitTermination()


def for_each_batch(
    stream: DataFrame,
    folder: str,
    handler: BatchHandler,
    sink: "Table | KeyedTable | LiveTable",
) -> DataFrame:
    """Like `run_available_now`, but call `handler` with each batch's new or changed rows and ID.

    After a restart, the last batch may be replayed with the same rows and ID. Returns the contents
    of `sink`, which `handler` writes to. If no data has landed yet, an empty batch with ID -1
    initializes its schema.
    """
    run_available_now(
        stream.writeStream.outputMode("update").foreachBatch(handler), folder
    )
    if not sink.exists():
        handler(create_small_dataframe(stream.sparkSession, [], stream.schema), -1)
    return sink.read()


def batch_tag(batch_id: int) -> str:
    """Return the tag that marks a batch as committed to a table."""
    return f"batch-{batch_id}"


def drain_batch(batch_df: DataFrame) -> None:
    """Write a replayed batch to the noop sink; Spark saves a batch's state only as it is read."""
    batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a narrow stream, emitting each row in the batch where it first appears.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle, so a heavily
    duplicated row does not overload one task. In a stream, `current_timestamp` is fixed per batch,
    even on replay, so a row is new if all its occurrences have the same timestamp.
    """
    return (
        stream.selectExpr("*", "current_timestamp() AS _seen")
        .groupBy(*stream.columns)
        .agg(*exprs("min(_seen) = max(_seen) AS _is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def add_to_totals(
    table: Table, df: DataFrame, key: Sequence[str], batch_id: int
) -> None:
    """Add the non-key columns of `df` to the stored totals per `key`, exactly once per batch.

    This rewrites the whole table, so use it for low-cardinality keys such as labels and dates.
    """
    if table.has(batch_tag(batch_id)):
        drain_batch(df)
        return
    sums = exprs(*(f"sum({name}) AS {name}" for name in df.columns if name not in key))
    combined_df = union_all(table.read(), df) if table.exists() else df
    table.replace(combined_df.groupBy(*key).agg(*sums), batch_tag(batch_id))


class LiveTable:
    """A keyed streaming sink that applies inserts, updates and deletes per batch.

    The table is bucketed by the first key column, so lookups on that column do not shuffle it. If
    that column may be heavily skewed, set `spread` to bucket by the full key instead.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: Sequence[str], spread: bool = False
    ):
        bucket_by = key if spread else key[:1]
        self._table = KeyedTable(
            spark, path, key, ["_batch_id"], bucket_by, in_order=True
        )

    def exists(self) -> bool:
        """Return whether any batch has been applied."""
        return self._table.exists()

    def has(self, batch_id: int) -> bool:
        """Return whether this batch has already been applied."""
        return self._table.has(batch_tag(batch_id))

    def apply(
        self, changes: DataFrame, batch_id: int, delete_if: str = "false"
    ) -> None:
        """Upsert `changes` (at most one row per key), deleting keys that match `delete_if`."""
        upserts = changes.selectExpr(
            "*", f"{batch_id}L AS _batch_id", f"{delete_if} AS _deleted"
        )
        self._table.upsert(upserts, batch_tag(batch_id))

    def read(self) -> DataFrame:
        """Return the current rows."""
        return self._table.read().filter("NOT _deleted").drop("_batch_id", "_deleted")

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows that match `keys_df` on the first key column."""
        return (
            self._table.lookup(keys_df)
            .filter("NOT _deleted")
            .drop("_batch_id", "_deleted")
        )
