"""Request demand by type, location and time. All functions read the staging view."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import HISTORY_START
from civicline.functions.sketches import distinct_estimate, distinct_sketch, fingerprint
from civicline.functions.sql import exprs, literal, union_all
from civicline.functions.text import HAS_BOROUGH
from civicline.functions.times import days_before, month_start
from civicline.operators.marts import filter_created_since


def top_types_by_zip(
    staged: DataFrame, k: int = 3, start: datetime = HISTORY_START
) -> DataFrame:
    """Return the top `k` complaint types per ZIP code, with their lift over the citywide share."""
    counts = (
        filter_created_since(staged, start)
        .filter("zip_code != '' AND complaint_type != ''")
        .groupBy("zip_code", "complaint_type")
        .agg(F.expr("count(*) AS requests"))
    )
    citywide_shares = (
        counts.groupBy("complaint_type")
        .agg(F.expr("sum(requests) AS requests"))
        .selectExpr("complaint_type", "requests / sum(requests) OVER () AS city_share")
    )
    return (
        counts.selectExpr(
            "*",
            f"{_type_rank_sql('zip_code', 'requests')} AS type_rank",
            "requests / sum(requests) OVER (PARTITION BY zip_code) AS share",
        )
        .filter(f"type_rank <= {k}")
        .join(citywide_shares, "complaint_type")
        .selectExpr(
            "zip_code",
            "type_rank",
            "complaint_type",
            "requests",
            "share",
            "share / city_share AS lift",
        )
    )


def trending_types(staged: DataFrame, as_of: datetime, k: int = 5) -> DataFrame:
    """Return the top `k` types per borough by increase between the last two complete weeks."""
    today, week_ago, two_weeks_ago = (
        literal(days_before(as_of, days)) for days in (0, 7, 14)
    )
    return (
        staged.filter(
            f"created_at >= {two_weeks_ago} AND created_at < {today} AND {HAS_BOROUGH}"
        )
        .groupBy("borough", "complaint_type")
        .agg(
            *exprs(
                f"count_if(created_at >= {week_ago}) AS this_week",
                f"count_if(created_at < {week_ago}) AS last_week",
            )
        )
        .selectExpr("*", "this_week - last_week AS increase")
        .filter("increase > 0")
        .selectExpr(
            "borough",
            f"{_type_rank_sql('borough', 'increase')} AS type_rank",
            "complaint_type",
            "this_week",
            "last_week",
            "increase",
            "try_divide(100 * increase, last_week) AS growth_pct",
        )
        .filter(f"type_rank <= {k}")
    )


def volume_rollup(staged: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Count requests and distinct lots for every combination of month, borough and agency.

    `staged` must include `bbl`. `rolled_up` is a bitmask of the aggregated dimensions: month (4),
    borough (2) and agency (1). A cube with a distinct count would shuffle every lot eight times.
    Instead, each lot is shuffled once to collect its few dimension combinations, then counted once
    in each distinct group that they roll up to.
    """
    dimensions = {"created_month": 4, "borough": 2, "agency": 1}
    requests = filter_created_since(staged, start).selectExpr(
        "*", f"{month_start('created_at')} AS created_month"
    )
    totals = (
        requests.groupBy(*dimensions)
        .agg(*exprs("count(*) AS requests", "count_if(status = 'CLOSED') AS closed"))
        .selectExpr(
            f"array(struct({', '.join(dimensions)})) AS cells", "requests", "closed"
        )
    )
    lots = (
        requests.filter("bbl IS NOT NULL")
        .groupBy("bbl")
        .agg(F.expr(f"collect_set(struct({', '.join(dimensions)})) AS cells"))
    )
    masked_dims = ", ".join(
        f"IF(rolled_up & {bit} = 0, cell.{name}, NULL) AS {name}"
        for name, bit in dimensions.items()
    )
    return (
        union_all(totals, lots)
        .selectExpr(
            "*", f"explode(sequence(0, {sum(dimensions.values())})) AS rolled_up"
        )
        .selectExpr(
            "*",
            f"inline(array_distinct(transform(cells, cell -> struct({masked_dims}))))",
        )
        .groupBy("rolled_up", *dimensions)
        .agg(
            *exprs(
                "sum(requests) AS total_requests",
                "sum(closed) AS closed_requests",
                "count(bbl) AS distinct_lots",
            )
        )
    )


def estimate_rolling_distinct_addresses(
    staged: DataFrame, first_day: date, last_day: date, days: int = 30
) -> DataFrame:
    """Count requests and estimate distinct addresses per borough over rolling `days`-day windows.

    Windows end on each date from `first_day` to `last_day`. Addresses are aggregated into daily
    HyperLogLog sketches, so only the sketches are replicated across overlapping windows.
    """
    scan_start = first_day - timedelta(days=days - 1)
    scan_end = last_day + timedelta(days=1)
    address = "struct(zip_code IS NULL, upper(zip_code), upper(address))"
    window_ends = f"sequence(greatest(day, {literal(first_day)}), least(day + {days - 1}, {literal(last_day)}))"
    return (
        staged.filter(
            f"created_at >= {literal(scan_start)} AND created_at < {literal(scan_end)}"
        )
        .filter("address != ''")
        .selectExpr(
            "borough", "to_date(created_at) AS day", f"{fingerprint(address)} AS place"
        )
        .groupBy("borough", "day")
        .agg(*exprs("count(*) AS requests", f"{distinct_sketch('place')} AS addresses"))
        .selectExpr("*", f"explode({window_ends}) AS window_end")
        .groupBy("window_end", "borough")
        .agg(
            *exprs(
                "sum(requests) AS requests",
                f"{distinct_estimate('hll_union_agg(addresses)')} AS distinct_addresses",
            )
        )
    )


def _type_rank_sql(partition_col: str, metric_col: str) -> str:
    order_by = f"{metric_col} DESC, complaint_type NULLS LAST"
    return f"row_number() OVER (PARTITION BY {partition_col} ORDER BY {order_by})"
