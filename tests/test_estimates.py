"""Test approximate distinct counts against exact counts, and resolution note classification."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from civicline.analytics.themes import summarize_resolution_themes, classify_theme
from civicline.queries import analyses, audits
from civicline.queries.dataset import Dataset
from civicline.schema import SOURCE_FIELDS
from tests.awkward_data import write_edge_case_data
from tests.builders import (
    collect_as_map,
    collect_records,
    make_staged_df,
    collect_tuples,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, spark, sample, tmp_path_factory):
    is_sample = request.param == "sample"
    return Dataset(
        spark,
        sample if is_sample else write_edge_case_data(tmp_path_factory.mktemp("d")),
    )


def test_column_profile_is_exact_except_for_approximate_distinct_count(data):
    values = defaultdict(list)
    for row in collect_records(data.read("request_feed")):
        for column in SOURCE_FIELDS:
            values[row["received_at"].date().replace(day=1), column].append(row[column])

    profile = collect_tuples(audits.column_profile(data.spark, data.folder))

    assert len(profile) == len(values)
    for month, column, n_rows, n_nulls, n_blanks, n_distinct in profile:
        column_values = values[month, column]
        assert (n_rows, n_nulls) == (len(column_values), column_values.count(None))
        assert n_blanks == sum(
            isinstance(value, str) and not value.strip(" ") for value in column_values
        )
        assert n_distinct == pytest.approx(len(set(column_values) - {None}), rel=0.05)


def test_rolling_distinct_addresses_approximate_exact_counts(data):
    addresses = defaultdict(list)
    for row in collect_records(
        data.staged().filter("address != '' AND created_at IS NOT NULL")
    ):
        address = (row["zip_code"] and row["zip_code"].upper(), row["address"].upper())
        for window_end in (
            row["created_at"].date() + timedelta(days) for days in range(30)
        ):
            if date(2025, 1, 30) <= window_end <= date(2025, 6, 30):
                addresses[window_end, row["borough"]].append(address)

    windows = collect_tuples(
        analyses.rolling_distinct_addresses(data.spark, data.folder)
    )

    assert len(windows) == len(addresses)
    for window_end, borough, n_requests, n_distinct in windows:
        assert n_requests == len(addresses[window_end, borough])
        assert n_distinct == pytest.approx(
            len(set(addresses[window_end, borough])), rel=0.05
        )


def test_theme_classifier_scans_full_note_and_matches_whole_words(spark):
    # Synthetic resolution notes.
    expected = {
        "The pipe was REPAIRED.": "fixed",
        "Temporarily repaired; more work follows.": "patched or scheduled",
        "Officers could not gain\n access.": "no access",
        "Visit: 水管 checked. " * 3000 + "Referred to the landlord.": "passed on",
        "The leak could not be fixed.": "not fixed",
        "The condition wasn't corrected.": "not fixed",
        "It will be repaired in spring.": "not fixed",
        "No summons was issued.": "no order issued",
        "A summons was not served.": "no order issued",
        "Not a duplicate; no summons was needed, but the pipe was repaired.": "fixed",
        "A notice was affixed.": "other",
        "水管": "other",
        " .\t": "no note",
        None: "no note",
    }
    rows = [
        {"status": "Closed", "agency": str(i), "resolution_description": note}
        for i, note in enumerate(expected)
    ]
    rows.append({"status": "Open", "resolution_description": "Fixed."})
    themes = collect_as_map(
        summarize_resolution_themes(make_staged_df(spark, rows)), "agency", "theme"
    )
    assert themes == {str(i): theme for i, theme in enumerate(expected.values())}


def test_themes_account_for_every_closed_request(data):
    staged_rows = collect_records(data.staged())
    closed_counts = Counter(
        row["agency"] for row in staged_rows if row["status"] == "CLOSED"
    )
    themes = collect_records(analyses.resolution_themes(data.spark, data.folder))
    for agency, n_requests in closed_counts.items():
        agency_themes = [theme for theme in themes if theme["agency"] == agency]
        assert sum(theme["requests"] for theme in agency_themes) == n_requests
        assert sum(theme["share_pct"] for theme in agency_themes) == pytest.approx(
            100, abs=0.6
        )


def test_under_two_percent_of_sample_notes_are_unclassified(spark, sample):
    totals_df = (
        analyses.resolution_themes(spark, sample).groupBy("theme").sum("requests")
    )
    theme_counts = dict(collect_tuples(totals_df))
    assert theme_counts.get("other", 0) < 0.02 * sum(theme_counts.values())


def test_themes_match_manual_labels_on_held_out_notes(spark, sample):
    """Theme phrases come only from notes reviewed before March. Label noise is about 3%."""
    theme_to_label = {
        **{
            "fixed": "fixed",
            "patched or scheduled": "temporary_fix",
            "not fixed": "unresolved",
        },
        **{
            "nothing found": "not_found",
            "no access": "no_access",
            "duplicate": "duplicate",
        },
        **{
            "place not found": "bad_location",
            "order issued": "order_issued",
            "other": "other",
        },
        **{"no order issued": "no_action", "passed on": "passed_on"},
        "ended by itself": "withdrawn",
    }
    notes_df = spark.read.parquet(f"{sample}/labelled_notes.parquet").dropna()
    holdout_df = notes_df.join(
        notes_df.filter("reviewed_at < '2025-03-01'"), "note", "left_anti"
    )
    themes = collect_tuples(holdout_df, classify_theme("note"), "label")
    predictions = [(theme_to_label.get(theme), label) for theme, label in themes]
    assert sum(predicted == label for predicted, label in predictions) > 0.7 * len(
        predictions
    )
    for target_class in ("fixed", "order_issued"):
        true_labels = [
            label for predicted, label in predictions if predicted == target_class
        ]
        assert true_labels.count(target_class) > 0.9 * len(true_labels) > 0
