"""Profiling of the change feed and the data quality check history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sketches import distinct_estimate, distinct_sketch, fingerprint
from civicline.functions.sql import exprs
from civicline.functions.times import month_start
from civicline.operators.sequences import detect_skewed_keys, compute_state_runs
from civicline.schema import KEY, SOURCE_FIELDS, TEXT
from civicline.sources.pages import explode_page_entries


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute exact null and blank counts and approximate cardinality per field and load month."""
    text_fields = [
        name for name, data_type in SOURCE_FIELDS.items() if data_type == TEXT
    ]
    hashed = feed.selectExpr(
        f"{month_start('received_at')} AS load_month",
        *(f"{fingerprint(name)} AS {name}_hash" for name in SOURCE_FIELDS),
        *(f"trim({name}) = '' AS {name}_is_blank" for name in text_fields),
    )
    profile_exprs = (
        f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count(*) - count({name}_hash) AS null_count,
            {f"count_if({name}_is_blank)" if name in text_fields else "0L"} AS blank_count,
            {distinct_estimate(distinct_sketch(f"{name}_hash"))} AS approx_distinct)"""
        for name in SOURCE_FIELDS
    )
    return (
        hashed.groupBy("load_month")
        .agg(F.expr(f"array({', '.join(profile_exprs)}) AS profiles"))
        .selectExpr("load_month", "inline(profiles)")
    )


def field_arrivals(pages: DataFrame) -> DataFrame:
    """Report when each undeclared field was first and last populated, and in how many records.

    Helps decide which columns added by automatic schema evolution are worth declaring.
    """
    return (
        explode_page_entries(pages)
        .selectExpr(
            "load_id", "fetched_at", "inline_outer(undeclared) AS (column_name, text)"
        )
        .filter("text IS NOT NULL")
        .groupBy("column_name")
        .agg(
            *exprs(
                "min(fetched_at) AS first_seen_at",
                "max(fetched_at) AS last_seen_at",
                "count(DISTINCT load_id) AS loads",
                "count(*) AS records",
            )
        )
    )


def field_revisions(feed: DataFrame) -> DataFrame:
    """Count, per field, the requests where its value changed and those where it was set or cleared.

    Revising a field restates every metric grouped by it. Comparing the minimum and maximum hash
    per request detects changes without sorting its versions.
    """
    fields = [name for name in SOURCE_FIELDS if name != KEY]
    flag_exprs = (
        f"""struct(min({name}) != max({name}) AS changed,
                   count({name}) BETWEEN 1 AND count(*) - 1 AS toggled) AS {name}"""
        for name in fields
    )
    total_exprs = (
        f"""struct('{name}' AS column_name,
                   count(*) AS requests,
                   count_if({name}.changed) AS changed_requests,
                   count_if({name}.toggled) AS set_or_cleared_requests)"""
        for name in fields
    )
    return (
        feed.filter(f"{KEY} IS NOT NULL")
        .selectExpr(KEY, *(f"{fingerprint(name)} AS {name}" for name in fields))
        .groupBy(KEY)
        .agg(*exprs(*flag_exprs))
        .selectExpr(f"array({', '.join(total_exprs)}) AS totals")
        .selectExpr("inline(totals)")
    )


def frequent_lots(feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the lots that account for at least `min_share` of feed rows with a non-null `bbl`.

    Counts are exact. With partial aggregation, each task shuffles one count per lot, so the most
    frequent lots are reduced the most.
    """
    lot_counts = (
        feed.filter("bbl IS NOT NULL")
        .groupBy("bbl")
        .agg(F.expr("count(*) AS estimated_rows"))
    )
    total_rows = feed.selectExpr("count(bbl)").scalar()
    return lot_counts.withColumn("total_rows", total_rows).filter(
        f"estimated_rows >= {min_share}BD * total_rows"
    )


def find_check_failure_streaks(history: DataFrame) -> DataFrame:
    """Return each check's streaks of consecutive non-passing results and their recovery times."""
    results = history.selectExpr(
        "result_id",
        "model_unique_id AS model",
        "test_name",
        "detected_at",
        "failures",
        "status != 'pass' AS is_failing",
    )
    check_keys = ["model", "test_name"]
    streaks = compute_state_runs(
        results.distinct(),
        key=check_keys,
        order=["detected_at", "result_id"],
        state=["is_failing"],
        peaks=["detected_at", "failures"],
        crowded=detect_skewed_keys(results, check_keys),
    )
    return streaks.filter("head.is_failing").selectExpr(
        "model",
        "test_name",
        "head.result_id AS first_result_id",
        "head.detected_at AS started_at",
        "max_detected_at AS last_seen_at",
        "length AS results",
        "max_failures",
        "next_head.detected_at AS recovered_at",
    )
