"""The staging view: a cleaned projection of the raw table, read by every mart and analysis."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicline.functions.text import normalize_label

STAGED_COLUMNS = {
    "unique_key": "unique_key",
    "created_at": "created_date",
    "closed_at": "closed_date",
    "due_at": "due_date",
    "updated_at": "updated_date",
    "resolution_updated_at": "resolution_action_updated_date",
    "complaint_type": normalize_label("complaint_type"),
    "descriptor": "trim(descriptor)",
    "agency": normalize_label("agency"),
    "agency_name": "trim(agency_name)",
    "status": normalize_label("status"),
    "borough": normalize_label("borough"),
    "community_board": "trim(community_board)",
    "channel_type": "trim(open_data_channel_type)",
    "location_type": "trim(location_type)",
    "zip_code": "trim(incident_zip)",
    "address": "trim(incident_address)",
    "city": "trim(city)",
    "latitude": "latitude",
    "longitude": "longitude",
    "resolution_description": "trim(resolution_description)",
    "load_id": "load_id",
    "row_id": "row_id",
    "loaded_at": "updated_date",
}


def stage_requests(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Drop rows with a null key, rename columns, trim and normalize case. Duplicate keys are kept.

    The view is never materialized: its projection is collapsed into each consumer's scan. `keep`
    lists extra raw columns to pass through unchanged.
    """
    column_exprs = (
        f"{expression} AS {name}" for name, expression in STAGED_COLUMNS.items()
    )
    return raw_df.filter("unique_key IS NOT NULL").selectExpr(*column_exprs, *keep)


def staged_struct(columns: Sequence[str]) -> str:
    """Return SQL for a struct of a raw row's key and staged `columns`; null if the key is null."""
    fields = (
        f"{STAGED_COLUMNS[name]} AS {name}" for name in sorted({"unique_key", *columns})
    )
    return f"IF(unique_key IS NULL, NULL, struct({', '.join(fields)}))"


def stage_versions(
    feed: DataFrame, *columns: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Stage feed rows with a non-null key, selecting the key, `delivery_id`, `updated_at` and `columns`."""
    column_exprs = (
        f"{STAGED_COLUMNS[name]} AS {name}" for name in ("updated_at", *columns)
    )
    versions = feed.filter("unique_key IS NOT NULL")
    return versions.selectExpr("unique_key", "delivery_id", *column_exprs, *keep)
