"""Fetch pages from the live paginated JSON API on executors.

The update time range is split into slices, and each slice is one fetch with offset pagination.
Each slice's pages are assigned round-robin to a fixed number of workers (`Endpoint.lanes`), one
Spark task each. This spreads a skewed slice across all workers, and the worker count limits the
number of concurrent requests to the endpoint.
"""

import http.client
import itertools
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from civicline.functions.times import as_utc
from civicline.operators.extract import make_load_id
from civicline.schema import FEED_PAGES

# Takes a URL and headers; returns the HTTP status and body, both None if there was no response.
Transport = Callable[[str, Mapping[str, str]], tuple[int | None, str | None]]

# Update time range with an exclusive start and an inclusive end; None means no upper bound.
TimeSlice = tuple[datetime, datetime | None]

_TIMEOUT_SECONDS = 60
_RETRYABLE_CLIENT_ERRORS = (408, 429)


def http_get(url: str, headers: Mapping[str, str]) -> tuple[int | None, str | None]:
    """Send a GET request and return the status and body. This is the default transport."""
    request = urllib.request.Request(url)
    for name, value in headers.items():
        # Avoid leaking the token to another host on redirect.
        request.add_unredirected_header(name, value)
    try:
        try:
            response = urllib.request.urlopen(request, timeout=_TIMEOUT_SECONDS)
        except urllib.error.HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")
    except (OSError, http.client.HTTPException):
        return None, None


@dataclass(frozen=True)
class Endpoint:
    """A JSON API endpoint that supports `$where`, `$order`, `$limit` and `$offset`."""

    url: str
    token: str | None = field(default=None, repr=False)
    page_size: int = 1000
    lanes: int = 8
    slice_width: timedelta = timedelta(days=1)
    attempts: int = 4
    backoff_seconds: float = 2.0
    transport: Transport = http_get

    def call(self, time_slice: TimeSlice, offset: int) -> tuple[int | None, str | None]:
        """Request one page and return the HTTP status and body."""
        after, until = time_slice
        condition = f"updated_date > '{_format_source_timestamp(after)}'"
        if until is not None:
            condition += f" AND updated_date <= '{_format_source_timestamp(until)}'"
        # Update times often tie. Without the key as a tiebreaker, pages could overlap or skip rows.
        query = {
            "$where": condition,
            "$order": "updated_date ASC, unique_key ASC",
            "$limit": self.page_size,
            "$offset": offset,
        }
        headers = {"X-App-Token": self.token} if self.token else {}
        return self.transport(f"{self.url}?{urllib.parse.urlencode(query)}", headers)


def fetch_pages(
    spark: SparkSession,
    endpoint: Endpoint,
    started_at: datetime,
    after: datetime,
    until: datetime | None = None,
) -> DataFrame:
    """Fetch updates newer than `after`, one row per HTTP request, including failures and retries.

    Every action on the result calls the endpoint again, so write it once and read it back. Page
    and fetch IDs increment from the current time in nanoseconds, so a later load or attempt, which
    may get different responses, has higher IDs.
    """
    slices = split_time_range(after, until, started_at, endpoint.slice_width)
    first_id = time.time_ns()
    load_metadata = {
        "load_id": make_load_id(started_at),
        "page_limit": endpoint.page_size,
    }
    schema = to_arrow_schema(FEED_PAGES)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for worker_id in (
            worker_id for batch in batches for worker_id in batch["id"].to_pylist()
        ):
            page_ids = itertools.count(first_id + worker_id, endpoint.lanes)
            for fetch_id, time_slice in enumerate(slices, first_id):
                for response in _paginate(endpoint, time_slice, worker_id):
                    page = {
                        "page_id": next(page_ids),
                        "fetch_id": fetch_id,
                        **load_metadata,
                        **response,
                    }
                    yield pa.RecordBatch.from_pylist([page], schema)

    workers_df = spark.range(endpoint.lanes, numPartitions=endpoint.lanes)
    return workers_df.mapInArrow(fetch_partition, FEED_PAGES)


def split_time_range(
    after: datetime, until: datetime | None, now: datetime, slice_width: timedelta
) -> list[TimeSlice]:
    """Split (`after`, `until`] into contiguous slices; the last is unbounded if `until` is None."""
    starts = [as_utc(after)]
    while starts[-1] + slice_width < as_utc(until or now):
        starts.append(starts[-1] + slice_width)
    return list(zip(starts, [*starts[1:], until], strict=True))


def _paginate(
    endpoint: Endpoint, time_slice: TimeSlice, worker_id: int
) -> Iterator[dict[str, Any]]:
    """Yield one worker's responses for a time slice until a page is empty or fails permanently."""
    for page_no in itertools.count(worker_id, endpoint.lanes):
        offset = page_no * endpoint.page_size
        record_count = None
        for attempt in range(endpoint.attempts):
            if attempt:
                time.sleep(endpoint.backoff_seconds * 2 ** (attempt - 1))
            status, body = endpoint.call(time_slice, offset)
            now = datetime.now(UTC)
            yield {
                "fetched_at": now,
                "page_offset": offset,
                "http_status": status,
                "body": body,
            }
            record_count = _count_records(body) if status == 200 else None
            if record_count is not None or _is_non_retryable_error(status):
                break
        if not record_count:
            return


def _count_records(body: str | None) -> int | None:
    try:
        records = json.loads(body or "")
    except ValueError:
        return None
    is_valid_page = isinstance(records, list) and all(
        isinstance(item, dict) for item in records
    )
    return len(records) if is_valid_page else None


def _is_non_retryable_error(status: int | None) -> bool:
    return (
        status is not None
        and 400 <= status < 500
        and status not in _RETRYABLE_CLIENT_ERRORS
    )


def _format_source_timestamp(timestamp: datetime) -> str:
    return as_utc(timestamp).replace(tzinfo=None).isoformat()
