"""Daily volume forecasting with a linear trend per borough and citywide weekly seasonality."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import BOROUGHS
from civicline.functions.sql import literal, is_in, union_all
from civicline.operators.calendar import fill_missing_days

# A day is excluded from training if its citywide count differs from the centered four-week rolling
# median by more than both this fraction and this many Poisson standard deviations.
_OUTLIER_MIN_RATIO = 0.35
_OUTLIER_DEVIATIONS = 3


def forecast_volume(
    staged: DataFrame, train_start: date, train_end: date, horizon: int = 14
) -> DataFrame:
    """Train on `train_start` through `train_end` and forecast each borough's next `horizon` days.

    Outlier days, such as storms and outages, are excluded from training. The output includes actual
    counts to date alongside the predictions. The first aggregation leaves one row per borough and
    day, so the date range bounds the size of every window.
    """
    forecast_end = train_end + timedelta(days=horizon)
    counts = (
        staged.selectExpr("borough", "to_date(created_at) AS day")
        .filter(is_in("borough", BOROUGHS))
        .filter(f"day >= {literal(train_start)} AND day <= {literal(forecast_end)}")
        .groupBy("borough", "day")
        .agg(F.expr("count(*) AS requests"))
    )
    all_boroughs = staged.sparkSession.range(1).selectExpr(
        f"explode(array({', '.join(map(literal, BOROUGHS))})) AS borough"
    )
    daily_counts = fill_missing_days(
        union_all(counts, all_boroughs), ["borough"], "day", train_start, forecast_end
    )

    train_count = f"IF(day <= {literal(train_end)}, requests, NULL)"
    rolling_window = "OVER (ORDER BY day RANGE BETWEEN 14 PRECEDING AND 14 FOLLOWING)"
    tolerance = f"greatest({_OUTLIER_MIN_RATIO} * usual, {_OUTLIER_DEVIATIONS} * sqrt(usual + 1))"
    seasonality = "try_divide(avg(ordinary) OVER (PARTITION BY dayofweek(day)), avg(ordinary) OVER ())"
    borough_window = "OVER (PARTITION BY borough)"
    deseasonalized = "try_divide(ordinary, rhythm)"
    trend = f"""coalesce(
        regr_intercept({deseasonalized}, day_no) {borough_window}
            + day_no * regr_slope({deseasonalized}, day_no) {borough_window},
        avg({train_count}) {borough_window})"""
    return (
        daily_counts.coalesce(1)
        .selectExpr(
            "*",
            f"datediff(day, {literal(train_end)}) AS day_no",
            f"sum({train_count}) OVER (PARTITION BY day) AS citywide",
        )
        .selectExpr("*", f"percentile(citywide, 0.5) {rolling_window} AS usual")
        .selectExpr(
            "*", f"IF(abs(citywide - usual) <= {tolerance}, requests, NULL) AS ordinary"
        )
        .selectExpr("*", f"coalesce({seasonality}, 1) AS rhythm")
        .selectExpr(
            "borough",
            "day AS forecast_date",
            "requests AS actual_requests",
            f"greatest(rhythm * {trend}, 0) AS predicted_requests",
        )
        .filter(f"forecast_date > {literal(train_end)}")
    )
