"""Detect contiguous regions of above-average demand."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.city import HISTORY_START
from civicline.functions.geo import IN_CITY_BOUNDS
from civicline.functions.sql import exprs
from civicline.operators.components import connected_components
from civicline.operators.marts import filter_created_since
from civicline.scratch import materialize

# Cell IDs are assigned in row-major order, with a stride far larger than any grid width.
_ROW_STRIDE = 2**31

# The east neighbour and the three in the next row. Edges are undirected, covering the other four.
_NEIGHBOUR_OFFSETS = (1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1)


def find_hotspot_regions(
    staged: DataFrame, cells_per_degree: int = 200, start: datetime = HISTORY_START
) -> DataFrame:
    """Return grid cells with above-average request counts, labelled by connected region.

    A region is identified by its southernmost, then westernmost cell. The first aggregation leaves
    at most one row per cell of the city's bounding box (13,431 by default), regardless of input
    size.
    """
    dense_cells = materialize(
        filter_created_since(staged, start)
        .filter(IN_CITY_BOUNDS)
        .groupBy(
            *exprs(
                f"floor(latitude * {cells_per_degree}) AS cell_y",
                f"floor(longitude * {cells_per_degree}) AS cell_x",
            )
        )
        .agg(F.expr("count(*) AS requests"))
        .selectExpr(
            "*", "requests * count(*) OVER () > sum(requests) OVER () AS is_dense"
        )
        .filter("is_dense")
        .selectExpr(
            "cell_y", "cell_x", "requests", f"cell_y * {_ROW_STRIDE} + cell_x AS node"
        )
    )
    neighbours = ", ".join(f"node + {offset}" for offset in _NEIGHBOUR_OFFSETS)
    edges = dense_cells.selectExpr(
        "node AS origin", f"explode(array({neighbours})) AS node"
    ).join(dense_cells, "node", "left_semi")
    region_window = "OVER (PARTITION BY coalesce(component, node))"
    return dense_cells.join(connected_components(edges), "node", "left").selectExpr(
        "cell_y",
        "cell_x",
        "requests",
        f"min_by(cell_y, node) {region_window} AS region_y",
        f"min_by(cell_x, node) {region_window} AS region_x",
        f"count(*) {region_window} AS region_cells",
        f"sum(requests) {region_window} AS region_requests",
    )
