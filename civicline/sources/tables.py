"""Parquet tables with atomic overwrite, append and upsert.

Spark writes every change to a new folder, and a commit file then lists the folders that make up
the table. Stored files are never overwritten or deleted; `superseded` lists the folders that a
retention policy may expire. Each table supports one writer at a time.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from civicline.files import VersionedFolder
from civicline.functions.sql import collect_aggregates, literal, is_in, union_all
from civicline.operators.merge import get_latest_per_key
from civicline.session import cached, get_shuffle_partitions

# Parquet pages have their own checksums. Skipping Hadoop's .crc files halves the time to write a
# table with hundreds of date partitions to local disk. Other file systems are not affected.
_NO_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}

# Parquet skips whole pages by key range, so smaller pages reduce the data read per lookup.
_SMALL_PAGES = {"parquet.page.row.count.limit": "1000"}


class TableNotFoundError(LookupError):
    """Raised when nothing has been written to the table yet."""


@dataclass(frozen=True)
class _TableCommit:
    """A table's state. `parts` maps each folder, oldest first, to the tag it was written under."""

    next_version: int = 1
    schema: StructType = field(default_factory=StructType)
    parts: dict[str, str | None] = field(default_factory=dict)
    adopted: str | None = None
    buckets: int | None = None


class _StoredTable:
    def __init__(self, spark: SparkSession, path: str, seal: str | None = None):
        self.spark = spark
        self._folder = VersionedFolder(spark, path, seal)
        self.path = self._folder.path

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self._folder.last_commit() is not None

    def has(self, tag: str) -> bool:
        """Return whether the table includes a write with this tag, so replays can be skipped."""
        return tag in self._current().parts.values()

    def adopt(self, path: str) -> None:
        """Initialize the table from existing Parquet files without copying or modifying them."""
        schema = self.spark.read.parquet(path).schema
        self._commit(
            _TableCommit(), schema, {}, adopted=VersionedFolder(self.spark, path).path
        )

    def superseded(self) -> list[str]:
        """Return the unreferenced folders left by earlier or abandoned writes."""
        return self._folder.superseded()

    def _current(self) -> _TableCommit:
        next_version = self._folder.next_version()
        metadata = self._folder.last_commit()
        if metadata is None:
            return _TableCommit(next_version)
        schema = StructType.fromJson(metadata["schema"])
        parts = metadata["parts"]
        return _TableCommit(
            next_version,
            schema,
            parts,
            metadata.get("adopted"),
            metadata.get("buckets"),
        )

    def _required(self) -> _TableCommit:
        current = self._current()
        if not current.schema:
            raise TableNotFoundError(f"no table at {self.path}")
        return current

    def _commit(
        self, base: _TableCommit, schema: StructType, parts: dict, **layout: object
    ) -> None:
        self._folder.commit(
            base.next_version, schema=schema.jsonValue(), parts=parts, **layout
        )

    def _scan(
        self,
        schema: StructType,
        parts: Iterable[str],
        adopted_path: str | None = None,
        **options: str,
    ) -> DataFrame:
        paths = [f"{self.path}/{part}" for part in parts] + (
            [adopted_path] if adopted_path else []
        )
        return self.spark.read.schema(schema).options(**options).parquet(*paths)


class Table(_StoredTable):
    """A table without a primary key, optionally partitioned by one column.

    Rows are written with their existing distribution; the caller controls shuffling and sorting.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        seal: str | None = None,
        compression: str | None = None,
    ):
        super().__init__(spark, path, seal)
        self.partition_by = partition_by
        self.compression = compression

    def read(self, tag: str | None = None) -> DataFrame:
        """Read all rows, or those written under `tag`. Later writes do not affect the result."""
        current = self._required()
        parts = [
            part for part, part_tag in current.parts.items() if tag in (None, part_tag)
        ]
        if not self.partition_by:
            return self._scan(current.schema, parts, None if tag else current.adopted)
        df = self._scan(current.schema, parts, basePath=f"{self.path}/data")
        return df.selectExpr(*current.schema.names)

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with `rows`, which may be derived from the table itself."""
        current = self._current()
        self._commit(current, rows.schema, {self._write(current, rows): tag})

    def clear(self, schema: StructType) -> None:
        """Truncate the table without running a Spark job."""
        self._commit(self._current(), schema, {})

    def append(self, rows: DataFrame, tag: str | None = None) -> None:
        """Append `rows`, replacing any write with the same tag. New columns extend the schema."""
        current = self._current()
        parts = {
            part: part_tag
            for part, part_tag in current.parts.items()
            if tag is None or part_tag != tag
        }
        parts[self._write(current, rows)] = tag
        self._commit(
            current,
            _merge_schemas(current.schema, rows.schema),
            parts,
            adopted=current.adopted,
        )

    def append_new(
        self,
        rows: DataFrame,
        key: Sequence[str],
        rebalance: bool = False,
        arrange: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Append the rows whose key is not yet in the table, using null-safe key comparison.

        The first key column must not be null. Only its range in `rows` is scanned, so if it is a
        date or an increasing ID, the cost does not grow with the table's history. `rebalance` adds
        a shuffle to even out file sizes: small partitions are coalesced and large ones are split.
        For a custom layout, pass `arrange`, which is applied to the new rows before writing.
        """
        if self.exists():
            bounds = collect_aggregates(
                rows, f"min({key[0]}) AS low", f"max({key[0]}) AS high"
            )
            if bounds["low"] is None:
                return
            range_filter = f"{key[0]} BETWEEN {literal(bounds['low'])} AND {literal(bounds['high'])}"
            existing_keys_df = (
                self.read().filter(range_filter).select(*key).distinct().alias("stored")
            )
            join_condition = F.expr(
                " AND ".join(f"offered.{name} <=> stored.{name}" for name in key)
            )
            rows = rows.alias("offered").join(
                existing_keys_df, join_condition, "left_anti"
            )
        if rebalance:
            rows = rows.hint(
                "rebalance", *([self.partition_by] if self.partition_by else [])
            )
        self.append(arrange(rows) if arrange else rows)

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[date], tag: str | None = None
    ) -> None:
        """Atomically overwrite the partitions for `dates` with `rows`, leaving the rest unchanged.

        A listed date with no rows is dropped. `rows` must not contain any other dates.
        """
        current = self._required()
        replaced_dates = set(dates)
        parts = self._parts_without(current, lambda day: day in replaced_dates)
        parts[self._write(current, rows)] = tag
        self._commit(current, current.schema, parts)

    def forget_dates_until(self, cutoff: date) -> None:
        """Drop date partitions up to and including `cutoff` without deleting their files."""
        current = self._required()
        self._commit(
            current,
            current.schema,
            self._parts_without(current, lambda day: day <= cutoff),
        )

    def _parts_without(
        self, current: _TableCommit, should_drop: Callable[[date], bool]
    ) -> dict:
        """Expand parts into date partition folders, excluding dates that match `should_drop`."""
        prefix = f"{self.partition_by}="
        return {
            folder: tag
            for part, tag in current.parts.items()
            for folder in (
                [part] if prefix in part else self._folder.glob(f"{part}/{prefix}*")
            )
            if not should_drop(date.fromisoformat(folder.rpartition(prefix)[2]))
        }

    def _write(self, current: _TableCommit, rows: DataFrame) -> str:
        part = self._folder.new_part(current.next_version)
        writer = rows.write.options(**_NO_CHECKSUM_FILES)
        path = f"{self.path}/{part}"
        writer.parquet(
            path, partitionBy=self.partition_by, compression=self.compression
        )
        return part


class KeyedTable(_StoredTable):
    """A merge-on-read table that keeps the latest row per non-null key, ordered by `precedence`.

    It consists of a snapshot, bucketed and sorted by key, plus pending changes. An upsert writes
    only rows that are new or supersede the snapshot, so a read is one anti-join, which does not
    shuffle the snapshot, and a union. The snapshot is rewritten only when the pending changes
    exceed a fraction of its size.

    Upserts are idempotent and order-independent. If `in_order` is set, they are assumed to arrive
    in precedence order and are not compared with the snapshot.
    """

    MAX_PENDING_WRITES = 8
    MAX_PENDING_SHARE = 0.25
    # Lookups of up to this many keys use an IN filter, enabling bucket pruning and page skipping.
    MAX_FILTER_KEYS = 1000

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        precedence: Sequence[str],
        bucket_by: Sequence[str] | None = None,
        in_order: bool = False,
        seal: str | None = None,
    ):
        super().__init__(spark, path, seal)
        self.key = list(key)
        self.precedence = list(precedence)
        self.bucket_by = list(bucket_by or key)
        self.in_order = in_order

    def read(self) -> DataFrame:
        """Read the current rows. Adopted files are not deduplicated until the first upsert."""
        return self._rows(self._required())

    def lookup(self, rows: DataFrame) -> DataFrame:
        """Return the current rows that match any of `rows` on the first key column."""
        current = self._required()
        filter_by_keys = self._matcher(current, rows)
        if current.adopted:
            return self._winners(filter_by_keys(self._rows(current)))
        layers = (self._snapshot(current), self._pending(current))
        return self._winners(union_all(*map(filter_by_keys, layers)))

    def replace(self, rows: DataFrame, tag: str | None = None) -> None:
        """Overwrite the table with the latest row per key in `rows`."""
        # With as many buckets as shuffle partitions, one shuffle both ranks and buckets the rows.
        current = self._current()
        num_buckets = get_shuffle_partitions(self.spark)
        latest_df = self._winners(rows).repartition(num_buckets, *self.bucket_by)
        self._write_snapshot(current, latest_df, num_buckets, tag)

    def upsert(self, changes_df: DataFrame, tag: str | None = None) -> None:
        """Upsert `changes_df`. Rows with a null key are ignored; new columns extend the schema."""
        current = self._current()
        if not current.buckets:
            self.replace(
                union_all(self.read(), changes_df) if current.adopted else changes_df,
                tag,
            )
            return
        current = replace(
            current, schema=_merge_schemas(current.schema, changes_df.schema)
        )
        parts = {**current.parts, self._write_winners(current, changes_df): tag}
        snapshot_size, *pending_sizes = map(self._folder.size_of, parts)
        if sum(pending_sizes) > self.MAX_PENDING_SHARE * snapshot_size:
            self._fold(replace(current, parts=parts), tag)
            return
        if len(pending_sizes) >= self.MAX_PENDING_WRITES:
            # Skip compacting a write that is larger than all later writes combined.
            while len(pending_sizes) > 2 and pending_sizes[0] > sum(pending_sizes[1:]):
                del pending_sizes[0]
            retained_parts = list(parts.items())[: -len(pending_sizes)]
            small_parts = list(parts)[-len(pending_sizes) :]
            compacted_df = self._winners(self._scan(current.schema, small_parts))
            parts = {
                **dict(retained_parts),
                self._write_pending(current, compacted_df): tag,
            }
        self._commit(current, current.schema, parts, buckets=current.buckets)

    def compact(self) -> None:
        """Force compaction of pending changes or adopted files into a new snapshot."""
        self.replace(self.read())

    def _fold(self, current: _TableCommit, tag: str | None) -> None:
        """Write a new snapshot. Unchanged rows stay in their buckets and are not ranked again."""
        if current.buckets != get_shuffle_partitions(self.spark):
            self.replace(self._rows(current), tag)
            return
        unchanged_df, changed_df = self._layers(current)
        merged_df = unchanged_df.union(
            changed_df.repartition(current.buckets, *self.bucket_by)
        )
        self._write_snapshot(current, merged_df, current.buckets, tag)

    def _write_snapshot(
        self, current: _TableCommit, rows: DataFrame, num_buckets: int, tag: str | None
    ) -> None:
        part = self._folder.new_part(current.next_version)
        with self._catalog_entry() as table_name:
            writer = rows.write.format("parquet").options(**_SMALL_PAGES)
            writer = writer.bucketBy(num_buckets, *self.bucket_by).sortBy(*self.key)
            writer.saveAsTable(table_name, path=f"{self.path}/{part}")
        self._commit(current, rows.schema, {part: tag}, buckets=num_buckets)

    def _rows(self, current: _TableCommit) -> DataFrame:
        if current.adopted:
            return self._scan(current.schema, [], current.adopted)
        if len(current.parts) == 1:
            return self._snapshot(current)
        unchanged_df, changed_df = self._layers(current)
        return unchanged_df.union(changed_df)

    def _layers(self, current: _TableCommit) -> tuple[DataFrame, DataFrame]:
        """Return the unchanged snapshot rows and the latest pending change per key."""
        snapshot_df = self._snapshot(current)
        pending_df = self._pending(current)
        changed_df = self._winners(pending_df) if len(current.parts) > 2 else pending_df
        keys_df = self._aligned(current, pending_df.select(*self.key), self.bucket_by)
        unchanged_df = snapshot_df.join(
            keys_df, [snapshot_df[name] == keys_df[name] for name in self.key], "anti"
        )
        return unchanged_df, changed_df

    def _winners(self, rows: DataFrame) -> DataFrame:
        # Adopted files may lack some of the tiebreaker columns.
        precedence = [name for name in self.precedence if name in rows.columns]
        return get_latest_per_key(rows, self.key, precedence)

    def _write_winners(self, current: _TableCommit, changes_df: DataFrame) -> str:
        """Write changes that supersede the snapshot, reading only its key and precedence."""
        if self.in_order:
            return self._write_pending(current, self._winners(changes_df))
        snapshot_df = self._snapshot(current)
        precedence = [name for name in self.precedence if name in snapshot_df.columns]
        rank_sql = f"struct({', '.join(precedence)})"
        padded_df = union_all(changes_df, snapshot_df.select(*precedence).limit(0))
        with cached(self._winners(padded_df)) as incoming_df:
            existing_df = self._matcher(current, incoming_df)(snapshot_df)
            existing_ranks_df = existing_df.selectExpr(
                *self.key, f"{rank_sql} AS _rival"
            )
            joined_df = incoming_df.join(existing_ranks_df, self.key, "left")
            upserts_df = joined_df.filter(
                f"_rival IS NULL OR {rank_sql} > _rival"
            ).drop("_rival")
            return self._write_pending(current, upserts_df.hint("rebalance"))

    def _write_pending(self, current: _TableCommit, rows: DataFrame) -> str:
        part = self._folder.new_part(current.next_version)
        writer = rows.sortWithinPartitions(*self.key).write.options(**_SMALL_PAGES)
        writer.parquet(f"{self.path}/{part}")
        return part

    def _matcher(
        self, current: _TableCommit, rows: DataFrame
    ) -> Callable[[DataFrame], DataFrame]:
        """Return a function that keeps the stored rows matching `rows` on the first key column."""
        key_col = self.key[0]
        keys_df = rows.select(key_col).dropna().distinct()
        key_values = [value for (value,) in keys_df.take(self.MAX_FILTER_KEYS + 1)]
        if len(key_values) <= self.MAX_FILTER_KEYS:
            return lambda df: df.filter(
                is_in(key_col, key_values) if key_values else "false"
            )
        keys_df = (
            self._aligned(current, keys_df, [key_col]) if current.buckets else keys_df
        )
        return lambda df: df.join(keys_df, key_col, "left_semi")

    def _aligned(
        self, current: _TableCommit, keys_df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Co-partition `keys_df` with the snapshot and hint a shuffle hash join.

        The join neither shuffles nor sorts the snapshot, regardless of session settings: each
        bucket probes a hash table built from the corresponding partition of keys.
        """
        return keys_df.repartition(current.buckets, *columns).hint("shuffle_hash")

    def _pending(self, current: _TableCommit) -> DataFrame:
        _, *pending_parts = current.parts
        return self._scan(current.schema, pending_parts)

    def _snapshot(self, current: _TableCommit) -> DataFrame:
        snapshot_part, *_ = current.parts
        with self._catalog_entry() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({current.schema.toNullable().toDDL()}) USING parquet"
                f" CLUSTERED BY ({', '.join(self.bucket_by)}) INTO {current.buckets} BUCKETS"
                f" LOCATION {literal(f'{self.path}/{snapshot_part}')}"
            )
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary external table name, as Spark bucketing requires a catalog entry."""
        table_name = f"civicline_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _merge_schemas(schema: StructType, other: StructType) -> StructType:
    existing_names = set(schema.names)
    return StructType(
        [*schema, *(column for column in other if column.name not in existing_names)]
    )
