"""Schemas for the source and the tables loaded from it."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
TIME = TimestampType()
DOUBLE = DoubleType()
LONG = LongType()
INT = IntegerType()

KEY = "unique_key"

# Fields declared by the source, mapped to their storage types.
SOURCE_FIELDS: dict[str, DataType] = {
    "unique_key": TEXT,
    "created_date": TIME,
    "closed_date": TIME,
    "agency": TEXT,
    "agency_name": TEXT,
    "complaint_type": TEXT,
    "descriptor": TEXT,
    "location_type": TEXT,
    "incident_zip": TEXT,
    "incident_address": TEXT,
    "city": TEXT,
    "status": TEXT,
    "due_date": TIME,
    "resolution_description": TEXT,
    "resolution_action_updated_date": TIME,
    "community_board": TEXT,
    "bbl": TEXT,
    "borough": TEXT,
    "x_coordinate_state_plane": TEXT,
    "y_coordinate_state_plane": TEXT,
    "open_data_channel_type": TEXT,
    "park_facility_name": TEXT,
    "park_borough": TEXT,
    "latitude": DOUBLE,
    "longitude": DOUBLE,
    "updated_date": TIME,
}

# Ingestion routes into the raw table, in ascending precedence. The route breaks ties between
# versions with the same update time, since delivery IDs and page IDs are not comparable.
ROUTES = ("backup", "backfill", "feed", "catch_up", "pages", "stream")

# Lineage columns added at load time. `route_no` is an index into `ROUTES`, `landing_id` identifies
# the source delivery or page, and `record_no` is the row's position within it.
LINEAGE = ("row_id", "load_id", "route_no", "landing_id", "record_no")

# Ordering columns for deduplicating request versions: the highest is kept, and nulls sort lowest.
# Rows registered from a legacy table have no `route_no`, so rows loaded later win ties.
RAW_PRECEDENCE = ("updated_date", "route_no", "landing_id", "record_no", "row_id")
FEED_PRECEDENCE = ("updated_date", "delivery_id")


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


REQUESTS = struct_of(row_id=TEXT, load_id=TEXT, **SOURCE_FIELDS)

REQUEST_FEED = struct_of(
    delivery_id=LONG, load_id=TEXT, received_at=TIME, **SOURCE_FIELDS
)

FEED_PAGES = struct_of(
    page_id=LONG,
    fetch_id=LONG,
    load_id=TEXT,
    fetched_at=TIME,
    page_offset=LONG,
    page_limit=INT,
    http_status=INT,
    body=TEXT,
)

LOAD_LOG = struct_of(
    load_id=TEXT,
    load_mode=TEXT,
    status=TEXT,
    started_at=TIME,
    finished_at=TIME,
    cursor_value=TIME,
)

CHECK_RESULTS = struct_of(
    result_id=LONG,
    test_name=TEXT,
    model_unique_id=TEXT,
    status=TEXT,
    failures=LONG,
    detected_at=TIME,
)
