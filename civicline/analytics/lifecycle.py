"""Request lifecycle analytics derived from the change feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.functions.times import hours_between
from civicline.operators.merge import get_latest_per_key
from civicline.operators.sequences import detect_skewed_keys, compute_state_runs
from civicline.operators.staging import STAGED_COLUMNS, stage_versions
from civicline.schema import KEY

TRACKED_STATE_COLUMNS = ("status", "complaint_type", "agency", "borough")

_STATE_DURATION_HOURS = hours_between("head.updated_at", "next_head.updated_at")


def request_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each request's status, type, agency and borough."""
    return _build_state_intervals(feed, TRACKED_STATE_COLUMNS).selectExpr(
        KEY,
        "run_no AS interval_no",
        *(f"head.{name}" for name in TRACKED_STATE_COLUMNS),
        "head.updated_at AS valid_from",
        "next_head.updated_at AS valid_to",
        "next_head IS NULL AS is_current",
        "length AS versions",
    )


def status_transitions(feed: DataFrame) -> DataFrame:
    """Summarize status transition counts and the time spent in the previous status.

    Each transition is attributed to the agency assigned when the request enters the new status.
    """
    return (
        _build_state_intervals(feed, ["status"], carry=["agency"])
        .filter("next_head IS NOT NULL")
        .selectExpr(
            KEY,
            "next_head.agency",
            "head.status AS from_status",
            "next_head.status AS to_status",
            f"{_STATE_DURATION_HOURS} AS wait",
        )
        .groupBy("agency", "from_status", "to_status")
        .agg(
            *exprs(
                "count(*) AS transitions",
                f"count(DISTINCT {KEY}) AS requests",
                "avg(wait) AS avg_wait_hours",
                "max(wait) AS max_wait_hours",
            )
        )
    )


def summarize_handoffs(feed: DataFrame, owner_col: str = "agency") -> DataFrame:
    """Summarize handoffs between `owner_col` values and the average time with the previous owner.

    Frequent, slow handoffs suggest that requests are misrouted at intake. Versions with a null or
    empty owner are skipped.
    """
    return (
        _build_state_intervals(
            feed.filter(f"{STAGED_COLUMNS[owner_col]} != ''"), [owner_col]
        )
        .filter("next_head IS NOT NULL")
        .groupBy(
            *exprs(
                f"head.{owner_col} AS from_{owner_col}",
                f"next_head.{owner_col} AS to_{owner_col}",
            )
        )
        .agg(
            *exprs(
                "count(*) AS handoffs",
                f"count(DISTINCT {KEY}) AS requests",
                f"avg({_STATE_DURATION_HOURS}) AS avg_hours_held",
            )
        )
    )


def _build_state_intervals(
    feed: DataFrame, state_cols: Sequence[str], carry: Sequence[str] = ()
) -> DataFrame:
    """Collapse each request's consecutive versions with equal `state_cols` into intervals.

    Versions with the same `updated_at` are deduplicated, keeping the latest delivery.
    """
    versions = stage_versions(feed, *state_cols, *carry)
    deduplicated = get_latest_per_key(versions, [KEY, "updated_at"], ["delivery_id"])
    skewed_keys = detect_skewed_keys(versions, [KEY])
    return compute_state_runs(
        deduplicated,
        [KEY],
        ["updated_at"],
        state_cols,
        carry=carry,
        crowded=skewed_keys,
    )
