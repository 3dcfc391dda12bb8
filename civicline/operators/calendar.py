"""Gap filling for daily time series."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.sql import literal


def fill_missing_days(
    counts: DataFrame,
    series_keys: Sequence[str],
    date_column: str,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Return one row per series and day in the inclusive date range, zero-filling missing days.

    `counts` must have at most one row per series and day, so the date range bounds the entries
    collected per series. With no `series_keys` there is exactly one series, even for empty input.
    """
    measures = [
        name for name in counts.columns if name not in (*series_keys, date_column)
    ]
    in_range = f"{date_column} BETWEEN {literal(start_date)} AND {literal(end_date)}"
    entries = f"collect_list(IF({in_range}, struct({date_column}, struct({', '.join(measures)})), NULL))"
    return (
        counts.groupBy(*series_keys)
        .agg(F.expr(f"map_from_entries({entries}) AS by_day"))
        .selectExpr(
            "*",
            f"explode(sequence({literal(start_date)}, {literal(end_date)})) AS {date_column}",
        )
        .selectExpr(
            *series_keys,
            date_column,
            *(
                f"coalesce(by_day[{date_column}].{name}, 0) AS {name}"
                for name in measures
            ),
        )
    )
