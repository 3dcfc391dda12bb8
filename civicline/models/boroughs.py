"""Borough imputation from coordinates, by plurality vote of nearby labelled requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import BOROUGHS
from civicline.functions.geo import IN_CITY_BOUNDS, grid_cell
from civicline.functions.sql import is_in

# The city's bounding box has fewer than 50,000 cells of this size. Each level doubles the cell's
# side length, and at the last level one cell covers the whole box.
_CELL_METERS = 250
_MAX_LEVEL = 8


def filter_located_requests(staged: DataFrame) -> DataFrame:
    """Filter to requests within city bounds and add `known_borough`, null for invalid boroughs."""
    known_borough_sql = (
        f"IF({is_in('borough', BOROUGHS)}, borough, NULL) AS known_borough"
    )
    return staged.filter(IN_CITY_BOUNDS).selectExpr("*", known_borough_sql)


def predict_boroughs(training: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `predicted_borough` to `targets`. Both inputs come from `filter_located_requests`.

    Each request gets the most common borough in the smallest enclosing cell with training rows.
    Without any training rows, predictions default to the first entry of `BOROUGHS`.
    """
    cell_keys = ["cell_y", "cell_x"]
    area_keys = ["level", "area_y", "area_x"]
    cell_votes = (
        training.filter("known_borough IS NOT NULL")
        .selectExpr("known_borough", *grid_cell(_CELL_METERS))
        .groupBy(*cell_keys, "known_borough")
        .count()
    )
    area_votes = (
        _with_areas(cell_votes)
        .groupBy(*area_keys, "known_borough")
        .agg(F.expr("sum(count) AS votes"))
    )
    targets_with_cells = targets.selectExpr("*", *grid_cell(_CELL_METERS))
    cell_predictions = (
        _with_areas(targets_with_cells.select(*cell_keys).distinct())
        .join(area_votes, area_keys)
        .groupBy(*cell_keys)
        .agg(
            F.expr("min(struct(level, -votes, known_borough)).known_borough AS winner")
        )
    )
    # Broadcast the predictions, whose size is bounded by the grid, to avoid shuffling the requests.
    return targets_with_cells.join(
        F.broadcast(cell_predictions), cell_keys, "left"
    ).selectExpr(
        *targets.columns, f"coalesce(winner, '{BOROUGHS[0]}') AS predicted_borough"
    )


def _with_areas(cells: DataFrame) -> DataFrame:
    """Explode each cell into one row per grid level, with its enclosing area at that level."""
    return cells.selectExpr(
        "*", f"explode(sequence(0, {_MAX_LEVEL})) AS level"
    ).selectExpr(
        "*",
        "shiftright(cell_y, level) AS area_y",
        "shiftright(cell_x, level) AS area_x",
    )
