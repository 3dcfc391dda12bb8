"""Persistent load state: one log entry per load, used to derive the incremental cursor."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from civicline.city import HISTORY_START
from civicline.functions.sql import literal, create_small_dataframe, union_all
from civicline.functions.times import as_utc
from civicline.operators.extract import ADVANCES_CURSOR, make_load_id, get_saved_cursor
from civicline.operators.merge import get_latest_per_key
from civicline.schema import LOAD_LOG, LONG, TIME, struct_of
from civicline.sources.tables import Table

logger = logging.getLogger(__name__)

_DETAILS_SCHEMA = struct_of(
    cursor_before=TIME,
    rows_taken=LONG,
    rows_without_key=LONG,
    unreadable_pages=LONG,
    gaps=LONG,
    load_date=DateType(),
    rows_skipped=LONG,
    table_rows=LONG,
)
_SCHEMA = StructType([*LOAD_LOG, *_DETAILS_SCHEMA])
_COMPLETED_UP_TO = "IF(status = 'completed', cursor_value, NULL) AS completed_up_to"


@dataclass(frozen=True)
class LoadScope:
    """The range of updates that a load reads.

    - The default is incremental: read everything after the saved cursor, or after `start` if there
      is no cursor yet. `lookback` moves the lower bound back to pick up late-arriving rows.
    - Setting `end` backfills the window from `start` to `end` without changing the cursor.
    - `full_refresh` reads everything after `start`, overwrites the table and resets the cursor.
    """

    start: datetime = HISTORY_START
    end: datetime | None = None
    full_refresh: bool = False
    lookback: timedelta = timedelta(0)

    def __post_init__(self) -> None:
        if self.end is not None and as_utc(self.end) <= as_utc(self.start):
            raise ValueError(f"the window from {self.start} to {self.end} is empty")
        if self.lookback < timedelta(0):
            raise ValueError("a negative lookback would skip updates")


INCREMENTAL = LoadScope()


@dataclass(frozen=True)
class LoadLogEntry:
    """A row of the load log. The last three fields are populated only for catch-up loads.

    A load with `gaps` (offsets with no valid page) is merged but marked incomplete. Only a
    completed load advances the cursor.
    """

    load_mode: str
    started_at: datetime
    cursor_before: datetime
    lookback: timedelta = timedelta(0)
    status: str = "started"
    finished_at: datetime | None = None
    cursor_value: datetime | None = None
    rows_taken: int | None = None
    rows_without_key: int | None = None
    unreadable_pages: int | None = None
    gaps: int | None = None
    load_date: date | None = None
    rows_skipped: int | None = None
    table_rows: int | None = None

    @property
    def load_id(self) -> str:
        return make_load_id(self.started_at)

    @property
    def reads_after(self) -> datetime:
        return self.cursor_before - self.lookback

    def __str__(self) -> str:
        summary = f"{self.load_mode} load {self.load_id} {self.status}"
        if self.status == "incomplete":
            return f"{summary}: {self.rows_taken} rows taken, {self.gaps} offsets unanswered"
        if self.status != "completed":
            return summary
        return (
            f"{summary}: {self.rows_taken} rows taken, read up to {self.cursor_value}"
        )


class IncompleteExtractError(RuntimeError):
    """Raised when a load cannot proceed because a page could not be fetched."""


class LoadLog:
    """The load history. It grows by about a row a day, so each write rewrites it as one file."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        """Return all log entries, or an empty DataFrame before the first load."""
        empty_df = create_small_dataframe(self.table.spark, [], _SCHEMA)
        return (
            union_all(empty_df, self.table.read()) if self.table.exists() else empty_df
        )

    def cursor(self, start: datetime = HISTORY_START) -> datetime:
        """Return the cursor (high-water mark) for the next incremental load."""
        return get_saved_cursor(self.read(), start)

    def plan(self, started_at: datetime, scope: LoadScope) -> LoadLogEntry:
        """Build a log entry with the load's mode and starting cursor, without persisting it."""
        if scope.full_refresh or scope.end is not None:
            mode = "full" if scope.full_refresh else "backfill"
            return LoadLogEntry(mode, as_utc(started_at), as_utc(scope.start))
        return LoadLogEntry(
            "incremental", as_utc(started_at), self.cursor(scope.start), scope.lookback
        )

    def record(self, load: LoadLogEntry, status: str) -> LoadLogEntry:
        """Upsert the log entry for `load` with the given status.

        A completed attempt is replaced only by another completed attempt with a later cursor.
        """
        load = replace(load, status=status, finished_at=datetime.now(UTC))
        log_df = self.read()
        if load.load_mode == "full" and status == "completed":
            # Rows that earlier loads read past the full refresh's cursor are no longer in the table.
            is_superseded = (
                f"{ADVANCES_CURSOR} AND cursor_value > {literal(load.cursor_value)}"
            )
            log_df = log_df.withColumn(
                "status", F.expr(f"IF({is_superseded}, 'superseded', status)")
            )
        entry_df = create_small_dataframe(
            self.table.spark, [{"load_id": load.load_id, **asdict(load)}], _SCHEMA
        )
        attempts_df = union_all(
            log_df.selectExpr(
                "*", _COMPLETED_UP_TO, "status = 'completed' AS wins_tie"
            ),
            entry_df.selectExpr(
                "*", _COMPLETED_UP_TO, "status != 'completed' AS wins_tie"
            ),
        )
        precedence = ["completed_up_to", "wins_tie"]
        deduplicated_df = get_latest_per_key(
            attempts_df.coalesce(1), ["load_id", "load_mode"], precedence
        )
        self.table.replace(deduplicated_df.drop(*precedence))
        logger.info("%s", load)
        return load

    @contextmanager
    def attempt(self, load: LoadLogEntry) -> Iterator[None]:
        """Log `load` as failed if the block raises."""
        try:
            yield
        except Exception:
            self.record(load, "failed")
            raise
