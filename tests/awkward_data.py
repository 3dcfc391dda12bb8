"""A small synthetic dataset with far more edge cases than the sample data.

Values are drawn from small pools, so ties, duplicate keys and boundary values are common. A third
of the rows share one key, a third share one lot, and any field may be null.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from civicline.queries.dataset import SCHEMAS
from tests.builders import DAY, HOUR, MINUTE, Record, parse_utc

_DAYS = (
    "2024-12-31",
    "2025-01-01",
    "2025-03-08",
    "2025-03-15",
    "2025-04-02",
    "2025-05-31",
)
_RECENT_DAYS = (
    "2025-06-01",
    "2025-06-17",
    "2025-06-24",
    "2025-06-30",
    "2025-07-01",
    "2025-07-03",
)
_MICROSECOND = timedelta(microseconds=1)
_TIMES_OF_DAY = (
    0 * HOUR,
    _MICROSECOND,
    10 * MINUTE,
    30 * MINUTE,
    HOUR,
    2 * HOUR,
    4 * HOUR,
    5 * HOUR,
)
_DURATIONS = (
    -HOUR,
    0 * HOUR,
    HOUR - _MICROSECOND,
    HOUR,
    30 * HOUR,
    7 * DAY,
    365 * DAY - _MICROSECOND,
    365 * DAY,
)
_LOAD_DAYS = (
    "2025-04-09",
    "2025-04-10",
    "2025-06-15",
    "2025-07-01",
    "2025-07-02",
    "2025-07-04",
)

_KEYS = ("", "07", *map(str, range(150)))
_VALUE_POOLS = {
    "agency": ("CPW", " cpw", "HSB", ""),
    "complaint_type": ("Noise", "NOISE ", "Noise\t", "Façade", "", "Rats\xa0"),
    "status": (
        "Open",
        " OPEN",
        "Closed",
        "closed ",
        "Closed",
        "In Progress",
        "Pending",
    ),
    "borough": ("QUEENS", "queens", "BRONX", "Unspecified", "", "Atlantis"),
    "open_data_channel_type": ("PHONE", " PHONE ", "Phone", ""),
    "incident_zip": ("00083", " 00083", "11101", "", "n/a"),
    "incident_address": ("1 Mill Row", "1 MILL ROW ", " ", "2 Mill Row"),
    "community_board": ("01 QUEENS", "02 Bronx"),
    "resolution_description": (
        "Fixed.",
        'A "quoted"\nnote: 1.50, {in braces} \\ 水管 🚧',
    ),
    "bbl": ("1", "1", "1", "01", "2", "3", "4", "5", ""),
    "latitude": (40.7, 40.7, 40.7005, 40.7012, 40.706, 40.4, 40.95, 0.0, -73.9),
    "longitude": (-73.9, -73.9, -73.9008, -73.906, -74.3, -73.7, 0.0),
}


def write_edge_case_data(folder: Path, seed: int = 7) -> str:
    """Write all five tables into `folder`."""
    rng = random.Random(seed)
    tables = {
        "requests": [
            {
                "row_id": f"{rng.random():.9f}",
                "load_id": f"s{n % 3}",
                **_random_version(rng),
            }
            for n in range(900)
        ],
        "request_feed": generate_edge_case_feed(rng, 900),
        "feed_pages": [_random_page(rng, page_id) for page_id in range(120)],
        "load_log": _make_load_log(),
        "check_results": _add_duplicates(
            rng, [_random_check_result(rng, n) for n in range(300)]
        ),
    }
    for name, rows in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, SCHEMAS[name])
    return str(folder)


def generate_edge_case_feed(rng: random.Random, size: int) -> list[Record]:
    """Generate out-of-order deliveries, including resent versions and duplicate deliveries."""
    versions = _add_duplicates(rng, [_random_version(rng) for _ in range(size)])
    days = [rng.choice(_LOAD_DAYS) for _ in versions]
    deliveries = [
        {"delivery_id": n - 5, "load_id": day, "received_at": parse_utc(day), **version}
        for n, (day, version) in enumerate(zip(days, versions, strict=True))
    ]
    return _add_duplicates(rng, deliveries)


def write_parquet(path: Path, rows: list[Record], schema: StructType) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def _random_timestamp(rng: random.Random) -> datetime:
    return parse_utc(rng.choice(_DAYS + _RECENT_DAYS)) + rng.choice(_TIMES_OF_DAY)


def _random_version(rng: random.Random) -> Record:
    created_at = _random_timestamp(rng)
    fields = {
        "unique_key": "7" if rng.random() < 1 / 3 else rng.choice(_KEYS),
        "created_date": created_at,
        "closed_date": created_at + rng.choice(_DURATIONS),
        "due_date": created_at + rng.choice(_DURATIONS),
        "updated_date": _random_timestamp(rng),
        **{name: rng.choice(pool) for name, pool in _VALUE_POOLS.items()},
    }
    return {
        name: None if rng.random() < 0.07 else value for name, value in fields.items()
    }


def _add_duplicates(rng: random.Random, rows: list[Record]) -> list[Record]:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    return rng.sample(rows, len(rows))


def _random_page(rng: random.Random, page_id: int) -> Record:
    body = json.dumps(
        [_random_json_record(rng) for _ in range(rng.choice((0, 0, 1, 2, 3, 5)))]
    )
    # Deliberately corrupted bodies.
    malformed_bodies = (
        None,
        "",
        body[:-1],
        body + "]",
        "[null]",
        "[1]",
        '{"error":true}',
        "<html>",
    )
    return {
        "page_id": page_id,
        "fetch_id": rng.randrange(20),
        "load_id": f"p{rng.randrange(12)}",
        "fetched_at": parse_utc(rng.choice(_LOAD_DAYS[-2:])),
        "page_offset": rng.choice((0, 0, 5, 5, 10, 15)),
        "page_limit": rng.choice((5, 5, 5, 5, 10, 0)),
        "http_status": rng.choice((*[200] * 12, 500, None)),
        "body": rng.choice(malformed_bodies) if rng.random() < 0.15 else body,
    }


def _random_json_record(rng: random.Random) -> Record:
    record = {
        name: (
            value.replace(tzinfo=None).isoformat()
            if isinstance(value, datetime)
            else value
        )
        for name, value in _random_version(rng).items()
    }
    edge_cases = {
        "unique_key": 7,
        "due_date": rng.choice(("", "2025-02-30T00:00:00", "2025-07-01", 5)),
        "latitude": rng.choice(("NaN", " 40.7", "4.07e1", True)),
        "crew": rng.choice(
            ("007", None, {"size": 3, "van": {"plate": "A 1", "spare": None}})
        ),
        "tags": ["a", 1],
    }
    return record | {
        name: value for name, value in edge_cases.items() if rng.random() < 0.15
    }


def _make_load_log() -> list[Record]:
    entries = (
        ("incremental", "completed", "2025-07-01 04:00"),
        ("backfill", "completed", "2025-07-02 00:00"),
        ("incremental", "failed", "2025-07-03 00:00"),
    )
    return [
        {
            "load_id": str(n),
            "load_mode": mode,
            "status": status,
            "started_at": parse_utc("2025-07-01 05:00"),
            "cursor_value": parse_utc(cursor),
        }
        for n, (mode, status, cursor) in enumerate(entries)
    ]


def _random_check_result(rng: random.Random, result_id: int) -> Record:
    return {
        "result_id": result_id,
        "test_name": rng.choice(("row_count", "Row_count")),
        "model_unique_id": rng.choice(("raw", "raw", "", None)),
        "status": rng.choice(("pass", "pass", "fail", "warn", "error")),
        "failures": rng.choice((None, 0, 3, 9)),
        "detected_at": parse_utc(rng.choice(_DAYS[:2])) + rng.choice(_TIMES_OF_DAY),
    }
