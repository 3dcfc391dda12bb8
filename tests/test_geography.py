"""Test connected components, incident clustering and hotspots against brute-force results."""

import itertools
import random
from collections import defaultdict

import pytest

from civicline.analytics.hotspots import find_hotspot_regions
from civicline.analytics.incidents import MAX_SEARCHED_SPOTS, cluster_incidents
from civicline.functions.sql import create_small_dataframe
from civicline.operators.components import CHUNK_EDGES, connected_components
from civicline.schema import TEXT, struct_of
from tests.brute_force import find_connected_components, distance_meters
from tests.builders import (
    AS_OF,
    HOUR,
    MINUTE,
    SECOND,
    collect_multiset,
    collect_as_map,
    make_raw_rows,
    setting,
    make_staged_df,
    collect_tuples,
)

EDGE_SCHEMA = struct_of(a=TEXT, b=TEXT)


def collect_groups(df, member_col, group_col):
    groups = defaultdict(set)
    for member, group_id in collect_as_map(df, member_col, group_col).items():
        groups[group_id].add(member)
    return set(map(frozenset, groups.values()))


@pytest.mark.parametrize("chunk_edges", [0, 60, CHUNK_EDGES])
def test_connected_components_on_chain_star_and_random_graphs(spark, chunk_edges):
    rng = random.Random(4)
    edges = [(f"chain {i}", f"chain {i + 1}") for i in range(40)]
    edges += [(f"spoke {i}", "hub") for i in range(50)]
    edges += [tuple(f"node {i}" for i in rng.sample(range(150), 2)) for _ in range(80)]
    rng.shuffle(edges)
    rows = [{"a": a, "b": b} for a, b in [*edges, *edges[:9], ("alone", "alone")]]

    # Small Arrow batches keep the chunks small, which forces many iterations.
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "8"):
        result_df = connected_components(
            create_small_dataframe(spark, rows, EDGE_SCHEMA), chunk_edges
        )

    assert collect_groups(result_df, "node", "component") == find_connected_components(
        itertools.chain(*edges), edges
    )


@pytest.mark.parametrize("searched_spots", [1, MAX_SEARCHED_SPOTS])
@pytest.mark.parametrize(
    ("spread_meters", "spread_minutes"), [(1400, 300), (350, 9000)]
)
def test_incidents_match_brute_force_clustering(
    spark, monkeypatch, spread_meters, spread_minutes, searched_spots
):
    monkeypatch.setattr(
        "civicline.analytics.incidents.MAX_SEARCHED_SPOTS", searched_spots
    )
    rng = random.Random(6)
    overrides = []
    for _ in range(230):
        north, east = rng.uniform(0, spread_meters), rng.uniform(0, spread_meters)
        start_minute, complaint_type = rng.randrange(spread_minutes), rng.choice("AAB")
        overrides += [
            {
                "complaint_type": complaint_type,
                "created_date": AS_OF + (start_minute + rng.randrange(60)) * MINUTE,
                "latitude": 40.7 + (north + rng.choice((0, 0, 15, 30))) / 111_200,
                "longitude": -73.9 + (east + rng.choice((0, 0, 15, 30))) / 84_300,
            }
            for _ in range(rng.randint(1, 5))
        ]
    rows = make_raw_rows(overrides)
    edges = [
        (a["row_id"], b["row_id"])
        for a, b in itertools.combinations(rows, 2)
        if a["complaint_type"] == b["complaint_type"]
        and abs(a["created_date"] - b["created_date"]) <= 2 * HOUR
        and distance_meters(
            (a["latitude"], a["longitude"]), (b["latitude"], b["longitude"])
        )
        <= 100
    ]
    incidents = find_connected_components((row["row_id"] for row in rows), edges)
    assert len(incidents) > 30 and max(map(len, incidents)) > 12

    result_df = cluster_incidents(make_staged_df(spark, overrides))

    assert collect_multiset(result_df, "row_id", "incident_id", "incident_size") == {
        (row_id, min(incident), len(incident)): 1
        for incident in incidents
        for row_id in incident
    }


def test_requests_at_same_address_form_one_incident_until_gap_exceeds_two_hours(spark):
    timestamps = [AS_OF + 2 * (i // 20) * HOUR for i in range(4000)]
    overrides = [
        {"created_date": ts} for ts in [*timestamps, timestamps[-1] + 2 * HOUR + SECOND]
    ]
    overrides += [{"latitude": None}, {"longitude": 0}, {"complaint_type": None}]
    result_df = cluster_incidents(make_staged_df(spark, overrides))
    assert collect_multiset(
        result_df, "incident_id", "incident_size", "first_created"
    ) == {
        ("r0000", 4000, AS_OF): 4000,
        ("r4000", 1, timestamps[-1] + 2 * HOUR + SECOND): 1,
    }


def test_hotspots_merge_diagonally_but_not_across_average_cell(spark):
    cell_counts = {
        (0, 1): 3,
        (1, 0): 3,
        (2, 0): 2,
        (3, 0): 3,
        (7, 7): 1,
        (8, 8): 1,
        (9, 9): 1,
    }
    overrides = [
        {"latitude": (8140.5 + y) / 200, "longitude": (-14779.5 + x) / 200}
        for (y, x), count in cell_counts.items()
        for _ in range(count)
    ]
    assert set(
        collect_tuples(find_hotspot_regions(make_staged_df(spark, overrides)))
    ) == {
        (8140, -14779, 3, 8140, -14779, 2, 6),
        (8141, -14780, 3, 8140, -14779, 2, 6),
        (8143, -14780, 3, 8143, -14780, 1, 3),
    }
