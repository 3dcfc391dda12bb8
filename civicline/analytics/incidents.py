"""Cluster requests that report the same incident.

Two reports are linked if they have the same type and are close in space and time. Enumerating all
links would be quadratic at a high-volume address, so reports are first bucketed into grid cells
small enough that all reports in a cell are linked to each other. Each cell becomes a graph node
with at most 74 neighbours, and two cells share an edge if any pair of their reports is linked. The
resulting connected components are identical to those of the full pairwise graph.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicline.functions.geo import IN_CITY_BOUNDS, grid_cell, squared_distance_meters
from civicline.functions.sql import exprs, union_all
from civicline.functions.times import to_micros, micros_between, time_slot
from civicline.operators.components import connected_components
from civicline.scratch import materialize

# Two cells are compared point by point only if one has at most this many distinct points.
MAX_SEARCHED_SPOTS = 64

_CELL_COLUMNS = ["complaint_type", "slot", "cell_y", "cell_x"]
_CELL_STRUCT = f"struct({', '.join(_CELL_COLUMNS)}) AS cell"
_EDGE_COLUMNS = ["node", "other_node"]

# Cell side length as a fraction of the radius. The diagonal stays within the radius, and linked
# reports are at most two cells apart.
_CELL_SIDE_RATIO = 0.7
_NEIGHBOUR_RADIUS_CELLS = 2

# Block dimensions, in cells and time slots, for the neighbour self-join. A block has at most
# 8 x 8 x 4 cells, regardless of how many reports it contains.
_BLOCK_CELLS = 8
_BLOCK_SLOTS = 4

# Each zoom level divides the side length by four. A power of two nests subcells exactly inside
# their parent, and at the maximum zoom a cell is smaller than the coordinate precision.
_ZOOM_FACTOR = 4
_MAX_ZOOM = 19


@dataclass(frozen=True)
class _ProximityPredicates:
    """SQL predicates for the distance and time thresholds that link two reports."""

    radius_meters: float
    window: timedelta

    def within_radius(self, lat_delta: str, lon_delta: str) -> str:
        return f"{squared_distance_meters(lat_delta, lon_delta)} <= {self.radius_meters**2}"

    def near(self, left: str, right: str) -> str:
        return self.within_radius(
            f"{left}.latitude - {right}.latitude",
            f"{left}.longitude - {right}.longitude",
        )

    def soon_after(self, earlier: str, later: str) -> str:
        return f"{micros_between(earlier, later)} <= {to_micros(self.window)}"

    def placed(self, reports: DataFrame, zoom: int = 0) -> DataFrame:
        """Add time slot and grid cell columns to `reports` at the given zoom level."""
        side_meters = _CELL_SIDE_RATIO * self.radius_meters / _ZOOM_FACTOR**zoom
        slot = f"{time_slot('created_at', self.window)} AS slot"
        return reports.selectExpr("*", slot, *grid_cell(side_meters))


def cluster_incidents(
    staged: DataFrame,
    radius_meters: float = 100,
    window: timedelta = timedelta(minutes=120),
) -> DataFrame:
    """Label geocoded requests with their incident's minimum row ID, size and first report time."""
    proximity = _ProximityPredicates(radius_meters, window)
    reports = staged.filter(
        f"created_at IS NOT NULL AND complaint_type IS NOT NULL AND {IN_CITY_BOUNDS}"
    ).selectExpr(
        "row_id", "unique_key", "complaint_type", "created_at", "latitude", "longitude"
    )
    cells = materialize(_summarize_cells(proximity.placed(reports)))
    components = connected_components(_find_cell_edges(reports, cells, proximity))

    members = cells.join(components, "node", "left").selectExpr(
        "*", "coalesce(component, node) AS incident"
    )
    incidents = members.groupBy("incident").agg(
        *exprs(
            "min(node) AS incident_id",
            "sum(reports) AS incident_size",
            "min(earliest.created_at) AS first_created",
        )
    )
    incident_by_cell = members.select(*_CELL_COLUMNS, "incident").join(
        materialize(incidents), "incident"
    )
    labelled = proximity.placed(reports).join(incident_by_cell, _CELL_COLUMNS)
    return labelled.selectExpr(
        "row_id",
        "unique_key",
        "complaint_type",
        "incident_id",
        "incident_size",
        "first_created",
    )


def _summarize_cells(bucketed: DataFrame) -> DataFrame:
    report_struct = "struct(created_at, latitude, longitude)"
    return bucketed.groupBy(*_CELL_COLUMNS).agg(
        *exprs(
            "min(row_id) AS node",
            "count(*) AS reports",
            f"min({report_struct}) AS earliest",
            f"max({report_struct}) AS latest",
            """struct(min(latitude) AS south, max(latitude) AS north,
                      min(longitude) AS west, max(longitude) AS east) AS box""",
        )
    )


def _find_cell_edges(
    reports: DataFrame, cells: DataFrame, proximity: _ProximityPredicates
) -> DataFrame:
    """Return the cell pairs connected by at least one pair of linked reports.

    Cell summaries resolve most candidate pairs. Unresolved pairs with a sparse cell are compared
    point by point. If both cells are dense, they are subdivided and the process repeats with the
    subcells' tighter bounds.
    """
    pairs = materialize(_find_neighbouring_cells(cells, proximity))
    edges = []
    for zoom in range(_MAX_ZOOM + 1):
        confirmed = pairs.filter("is_sure").select(*_EDGE_COLUMNS)
        unresolved = pairs.filter("NOT is_sure")
        if zoom:
            unresolved = unresolved.join(
                confirmed.distinct(), _EDGE_COLUMNS, "left_anti"
            )
        is_sparse = f"fewer_spots <= {MAX_SEARCHED_SPOTS} OR {zoom == _MAX_ZOOM}"
        edges += [
            confirmed,
            _verify_cell_pairs(
                unresolved.filter(is_sparse), proximity.placed(reports, zoom), proximity
            ),
        ]
        dense_pairs = unresolved.filter(f"NOT ({is_sparse})")
        if dense_pairs.isEmpty():
            break
        dense_cells = dense_pairs.selectExpr(
            "explode(array(cell, other_cell)) AS cell"
        ).distinct()
        bucketed = proximity.placed(reports, zoom).selectExpr(
            *reports.columns, _CELL_STRUCT
        )
        reports = materialize(
            bucketed.join(materialize(dense_cells), "cell").drop("cell")
        )
        subcells = _summarize_cells(proximity.placed(reports, zoom + 1))
        pairs = materialize(_expand_subcell_pairs(dense_pairs, subcells, proximity))
    return union_all(*edges)


def _find_neighbouring_cells(
    cells: DataFrame, proximity: _ProximityPredicates
) -> DataFrame:
    """Return each candidate cell pair once, with the earlier time slot first."""
    blocked_cells = cells.withColumnRenamed("node", "other_node").selectExpr(
        "*",
        f"floor(slot / {_BLOCK_SLOTS}) AS block_t",
        f"floor(cell_y / {_BLOCK_CELLS}) AS block_y",
        f"floor(cell_x / {_BLOCK_CELLS}) AS block_x",
    )
    replicated_cells = (
        cells.selectExpr(
            "*", f"{_explode_nearby_blocks('slot', 0, 1, _BLOCK_SLOTS)} AS block_t"
        )
        .selectExpr(
            "*",
            f"{_explode_nearby_blocks('cell_y', _NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS, _BLOCK_CELLS)} AS block_y",
        )
        .selectExpr(
            "*",
            f"{_explode_nearby_blocks('cell_x', _NEIGHBOUR_RADIUS_CELLS, _NEIGHBOUR_RADIUS_CELLS, _BLOCK_CELLS)} AS block_x",
        )
    )
    candidates = (
        replicated_cells.alias("a")
        .join(
            blocked_cells.alias("b"),
            ["complaint_type", "block_t", "block_y", "block_x"],
        )
        .filter("b.slot = a.slot + 1 OR (b.slot = a.slot AND node < other_node)")
    )
    return _filter_pairs_by_bounds(candidates, proximity)


def _explode_nearby_blocks(
    position: str, before: int, after: int, block_size: int
) -> str:
    """Build SQL that emits each block from `position - before` to `position + after` on an axis."""
    first_block = f"floor(({position} - {before}) / {block_size})"
    last_block = f"floor(({position} + {after}) / {block_size})"
    return f"explode(sequence({first_block}, {last_block}))"


def _expand_subcell_pairs(
    pairs: DataFrame, subcells: DataFrame, proximity: _ProximityPredicates
) -> DataFrame:
    """Expand each cell pair into up to 16 x 16 subcell pairs and keep those that may be linked."""
    parent_cell = f"""struct(complaint_type, slot,
                       cell_y div {_ZOOM_FACTOR} AS cell_y, cell_x div {_ZOOM_FACTOR} AS cell_x)"""
    subcells = subcells.drop("node").selectExpr("*", f"{parent_cell} AS whole")
    candidates = (
        pairs.select(*_EDGE_COLUMNS, "cell", "other_cell")
        .join(subcells.alias("a"), F.expr("a.whole = cell"))
        .join(subcells.alias("b"), F.expr("b.whole = other_cell"))
    )
    return _filter_pairs_by_bounds(candidates, proximity)


def _filter_pairs_by_bounds(
    candidates: DataFrame, proximity: _ProximityPredicates
) -> DataFrame:
    """Keep the cell pairs (`a`, `b`) whose bounding boxes and time ranges allow a link.

    `is_sure` flags pairs where the latest report in `a` is within the radius of the earliest in
    `b`. This resolves all pairs of single-address cells, and all pairs that lie entirely within
    each other's radius.
    """
    boxes_within_radius = proximity.within_radius(
        "greatest(a.box.south - b.box.north, b.box.south - a.box.north, 0)",
        "greatest(a.box.west - b.box.east, b.box.west - a.box.east, 0)",
    )
    max_points = "IF({0}.box.south = {0}.box.north AND {0}.box.west = {0}.box.east, 1, {0}.reports)"
    return (
        candidates.filter(
            proximity.soon_after("a.latest.created_at", "b.earliest.created_at")
        )
        .filter(boxes_within_radius)
        .selectExpr(
            *_EDGE_COLUMNS,
            "struct(a.complaint_type, a.slot, a.cell_y, a.cell_x) AS cell",
            "struct(a.complaint_type, b.slot, b.cell_y, b.cell_x) AS other_cell",
            "b.box AS other_box",
            f"least({max_points.format('a')}, {max_points.format('b')}) AS fewer_spots",
            f"{proximity.near('a.latest', 'b.earliest')} AS is_sure",
        )
    )


def _verify_cell_pairs(
    pairs: DataFrame, bucketed: DataFrame, proximity: _ProximityPredicates
) -> DataFrame:
    """Return the cell pairs where a point in one cell is linked to a point in the other.

    The semi join stops at each point's first match. Only the earliest and latest reports per point
    and time slot can affect the result.
    """
    points = (
        bucketed.groupBy(*_CELL_COLUMNS, "latitude", "longitude")
        .agg(*exprs("min(created_at) AS first_at", "max(created_at) AS last_at"))
        .selectExpr(_CELL_STRUCT, "latitude", "longitude", "first_at", "last_at")
    )
    is_near_other_box = proximity.within_radius(
        "greatest(other_box.south - latitude, latitude - other_box.north, 0)",
        "greatest(other_box.west - longitude, longitude - other_box.east, 0)",
    )
    probes = pairs.join(points, "cell").filter(is_near_other_box)
    join_condition = F.expr(
        f"probe.other_cell = spot.cell AND {proximity.near('probe', 'spot')}"
        f" AND {proximity.soon_after('probe.last_at', 'spot.first_at')}"
    )
    matched = probes.alias("probe").join(
        points.alias("spot"), join_condition, "left_semi"
    )
    return matched.select(*_EDGE_COLUMNS).distinct()
