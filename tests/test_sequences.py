"""Sequence operator results must not depend on how keys are split into time buckets."""

import itertools
import random
from collections import Counter

import pytest

from civicline.functions.sql import create_small_dataframe
from civicline.operators.sequences import (
    EVERY_KEY,
    NO_KEY,
    detect_skewed_keys,
    asof_join,
    compute_state_runs,
)
from civicline.schema import LONG, TEXT, TIME, struct_of
from tests.builders import AS_OF, HOUR, MINUTE, collect_multiset, collect_as_map

SCHEMA = struct_of(k=TEXT, time=TIME, id=LONG, state=TEXT)
SPLIT_OPTIONS = [
    {"crowded": EVERY_KEY, "slots": 150},
    {"crowded": EVERY_KEY, "slots": 20},
    {"crowded": EVERY_KEY, "slots": 1},
    {"crowded": "k <=> 'hot'"},
    {"crowded": NO_KEY},
]


def random_events(seed):
    rng = random.Random(seed)
    events = [
        {
            "k": rng.choice(["hot"] * 20 + [None] * 5 + list("abcdefghijklmno")),
            "time": AS_OF + rng.randrange(300) * MINUTE,
            "id": n,
            "state": rng.choice(["x", "x", "x", "y", None]),
        }
        for n in range(400)
    ]
    return events + [
        {"k": "steady", "time": AS_OF + n * HOUR, "id": -n - 1} for n in range(5)
    ]


@pytest.mark.parametrize("cut", SPLIT_OPTIONS)
def test_state_runs_match_sequential_reference(spark, cut):
    events = random_events(1)
    expected = Counter()
    for key in {event["k"] for event in events}:
        sorted_events = sorted(
            (e for e in events if e["k"] == key), key=lambda e: (e["time"], e["id"])
        )
        state_groups = itertools.groupby(
            sorted_events, key=lambda event: event.get("state")
        )
        ids_per_run = [[event["id"] for event in group] for _, group in state_groups]
        for run_no, (run, next_run) in enumerate(
            itertools.pairwise([*ids_per_run, [None]]), 1
        ):
            expected[key, run_no, run[0], next_run[0], len(run), max(run)] += 1

    runs_df = compute_state_runs(
        create_small_dataframe(spark, events, SCHEMA),
        key=["k"],
        order=["time", "id"],
        state=["state"],
        peaks=["id"],
        **cut,
    )
    assert (
        collect_multiset(
            runs_df, "k", "run_no", "head.id", "next_head.id", "length", "max_id"
        )
        == expected
    )


@pytest.mark.parametrize("cut", SPLIT_OPTIONS)
def test_asof_join_matches_brute_force_search(spark, cut):
    rows = random_events(2)
    candidates = random_events(3)[::3]

    def find_previous_id(row):
        earlier_candidates = (
            c for c in candidates if c["k"] == row["k"] and c["time"] < row["time"]
        )
        return max(
            ((c["time"], c["id"]) for c in earlier_candidates), default=(None, None)
        )[1]

    input_dfs = create_small_dataframe(spark, rows, SCHEMA), create_small_dataframe(
        spark, candidates, SCHEMA
    )
    joined_df = asof_join(
        input_dfs[0], "time", input_dfs[1], ["time", "id"], ["k"], **cut
    )
    assert collect_as_map(joined_df, "id", "previous.id") == {
        row["id"]: find_previous_id(row) for row in rows
    }


def test_skew_detection_flags_only_keys_reaching_min_rows(spark):
    events_df = create_small_dataframe(spark, random_events(1), SCHEMA)
    skewed_df = events_df.filter(detect_skewed_keys(events_df, ["k"], min_rows=30))
    assert set(collect_multiset(skewed_df, "k")) == {("hot",), (None,)}
    assert detect_skewed_keys(events_df, ["k"]) == NO_KEY
    assert detect_skewed_keys(events_df.limit(0), ["k"]) == NO_KEY


def test_skew_detection_finds_thousands_of_skewed_keys(spark):
    events_df = spark.range(50_000).selectExpr("id % 5000 AS k")
    assert (
        events_df.filter(detect_skewed_keys(events_df, ["k"], min_rows=10)).count()
        == 50_000
    )


def test_skew_detection_has_few_false_positives_on_large_table(spark):
    events_df = spark.range(9_000_000).selectExpr("IF(id < 500, -1, id) AS k")
    skewed_df = events_df.filter(detect_skewed_keys(events_df, ["k"], min_rows=130))
    assert skewed_df.filter("k = -1").count() == 500
    assert skewed_df.count() < 1_000
