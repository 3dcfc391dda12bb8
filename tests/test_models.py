"""Tests that evaluate models on held-out data or against a direct reference solution."""

import math
import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from civicline.city import BOROUGHS
from civicline.models import boroughs, delays, fitting, forecast, intake, zones
from civicline.operators.marts import resolved_requests
from civicline.queries import models
from civicline.queries.catalog import get_query_sql
from civicline.queries.dataset import Dataset
from tests.brute_force import distance_meters
from tests.builders import (
    DAY,
    HOUR,
    DEFAULT_REQUEST,
    parse_utc,
    collect_as_map,
    collect_records,
    make_staged_df,
    collect_tuples,
)
from tests.comparison import connect

UNKNOWN_REQUESTS = [dict.fromkeys(DEFAULT_REQUEST), {"complaint_type": "never seen"}]


def select(data_dir, columns, view, condition):
    statement = f"SELECT {columns} FROM ({get_query_sql(view)}) WHERE {condition}"
    with connect(data_dir) as connection:
        return connection.sql(statement).fetchall()


def make_closed_request(hours, **fields):
    closed_at = DEFAULT_REQUEST["created_date"] + hours * HOUR
    return {"status": "Closed", "closed_date": closed_at, **fields}


def test_resolution_time_model_beats_median_baseline(spark, sample):
    training_filter = "complaint_date BETWEEN '2025-01-01' AND '2025-04-30'"
    ((median,),) = select(sample, "median(hours)", "resolved_requests", training_filter)
    holdout_rows = select(
        sample, "row_id, hours", "resolved_requests", "complaint_date > '2025-04-30'"
    )

    predictions = collect_tuples(models.resolution_time_model(spark, sample))

    assert sorted((row_id, hours) for row_id, _, hours, _ in predictions) == sorted(
        holdout_rows
    )
    actual, predicted = np.log1p([row[2:] for row in predictions]).T
    assert (predicted >= 0).all()
    assert (
        np.abs(actual - predicted).mean()
        <= 0.5 * np.abs(actual - math.log1p(median)).mean()
    )


def test_overdue_risk_model_meets_auc_threshold(spark, sample):
    missed_expr = "(status = 'CLOSED' AND closed_at <= due_at) IS NOT TRUE"
    holdout_filter = "created_at >= '2025-05-01' AND due_at < '2025-07-01 05:00'"
    holdout_rows = select(
        sample, f"row_id, {missed_expr}", "stage_requests", holdout_filter
    )

    predictions = collect_tuples(
        models.overdue_risk_model(spark, sample), "row_id", "missed", "risk"
    )

    assert sorted(row[:2] for row in predictions) == sorted(holdout_rows)
    pos_scores, neg_scores = (
        np.array([row[2] for row in predictions if row[1] == label])
        for label in (True, False)
    )
    area_under_curve = (np.sign(pos_scores[:, None] - neg_scores).mean() + 1) / 2
    assert area_under_curve >= 0.65


def test_saved_resolution_time_model_scores_known_and_unseen_categories(
    spark, tmp_path
):
    rows = [
        make_closed_request(2, complaint_type="quick"),
        make_closed_request(200, complaint_type="slow"),
    ] * 20
    intake.fit_resolution_time(resolved_requests(make_staged_df(spark, rows))).save(
        f"{tmp_path}/model"
    )
    known_requests = [{"complaint_type": "quick"}, {"complaint_type": "slow"}]
    new_requests = make_staged_df(spark, known_requests + UNKNOWN_REQUESTS)

    scored = intake.predict_resolution_time(
        PipelineModel.load(f"{tmp_path}/model"), new_requests
    )

    quick, slow, *unknown = collect_as_map(
        scored.orderBy("row_id"), "row_id", "predicted_hours"
    ).values()
    assert (quick, slow) == pytest.approx((2, 200), rel=0.1)
    assert all(quick < hours < slow for hours in unknown)


@pytest.mark.parametrize("missed", [False, True])
def test_overdue_risk_model_handles_single_class_training_data(spark, missed):
    due_at = DEFAULT_REQUEST["created_date"] + 5 * HOUR
    training = make_staged_df(
        spark, [make_closed_request(9 if missed else 1, due_date=due_at)] * 3
    )
    model = intake.fit_overdue_risk(intake.with_missed_deadline(training))
    scored = intake.predict_overdue_risk(model, make_staged_df(spark, UNKNOWN_REQUESTS))
    assert collect_tuples(scored, "risk") == [(float(missed),)] * 2


def test_forecast_beats_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    counts = Counter(
        select(data_dir, "borough, created_at::DATE", "stage_requests", "true")
    )
    training_days = [date(2025, 1, 1) + n * DAY for n in range(166)]
    baseline = {
        name: np.mean([counts[name, day] for day in training_days]) for name in BOROUGHS
    }

    predictions = collect_tuples(models.volume_forecast(spark, data_dir))

    assert (
        len({(borough, day) for borough, day, *_ in predictions})
        == len(predictions)
        == 70
    )
    assert all(
        actual == counts[borough, day] for borough, day, actual, _ in predictions
    )
    error = sum(abs(actual - predicted) for *_, actual, predicted in predictions)
    assert error <= 0.9 * sum(
        abs(actual - baseline[borough]) for borough, _, actual, _ in predictions
    )


def test_forecast_learns_weekly_seasonality_and_ignores_outliers_and_future_data(spark):
    start = parse_utc("2025-01-06")
    counts = [50 if day % 7 < 5 else 40 for day in range(42)] + [1] * 7
    counts[9], counts[30] = 400, 0
    rows = [
        {"created_date": start + day * DAY}
        for day, n in enumerate(counts)
        for _ in range(n)
    ]

    predictions = forecast.forecast_volume(
        make_staged_df(spark, rows), start.date(), date(2025, 2, 16), 7
    )

    forecast_rows = collect_records(predictions.orderBy("forecast_date"))
    queens_forecast = [
        row["predicted_requests"] for row in forecast_rows if row["borough"] == "QUEENS"
    ]
    assert queens_forecast == pytest.approx([50] * 5 + [40] * 2)
    assert [
        row["predicted_requests"] for row in forecast_rows if row["borough"] != "QUEENS"
    ] == [0] * 28


def test_borough_imputation_meets_holdout_accuracy_threshold(spark, sample):
    is_target = f"""latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7
                    AND (borough IN {BOROUGHS} AND created_at < '2025-05-01') IS NOT TRUE"""
    predictions = collect_records(models.borough_imputation(spark, sample))
    expected_ids = select(sample, "row_id", "stage_requests", is_target)
    assert sorted((row["row_id"],) for row in predictions) == sorted(expected_ids)
    assert {row["predicted_borough"] for row in predictions} == set(BOROUGHS)
    labeled_rows = [row for row in predictions if row["known_borough"]]
    assert (
        np.mean(
            [row["predicted_borough"] == row["known_borough"] for row in labeled_rows]
        )
        >= 0.95
    )


def test_location_far_from_training_data_is_assigned_nearest_borough(spark):
    north = {"latitude": 40.94, "borough": "bronx"}
    south = {"latitude": 40.5, "borough": "BROOKLYN"}
    training = boroughs.filter_located_requests(
        make_staged_df(spark, [north, south, south])
    )
    rows = [{"latitude": latitude, "borough": None} for latitude in (40.9, 40.4, 0.0)]
    targets = boroughs.filter_located_requests(make_staged_df(spark, rows))
    predictions = boroughs.predict_boroughs(training, targets)
    assert collect_as_map(predictions, "latitude", "predicted_borough") == {
        40.9: "BRONX",
        40.4: "BROOKLYN",
    }


def assert_valid_zones(assignments, expected_zones):
    """Validate zone assignments and return the ratio of within-zone to total sum of squares."""
    rows = collect_tuples(
        assignments,
        "latitude",
        "longitude",
        "zone_id",
        "center_latitude",
        "center_longitude",
    )
    centers = {row[2]: row[3:] for row in rows}
    assert sorted(centers) == list(range(expected_zones))
    points_by_zone = defaultdict(list)
    for *point, zone, _, _ in rows:
        points_by_zone[zone].append(point)
        min_distance = min(
            distance_meters(point, center) for center in centers.values()
        )
        assert distance_meters(point, centers[zone]) <= min_distance + 1e-6
    for zone, points in points_by_zone.items():
        assert distance_meters(np.mean(points, axis=0), centers[zone]) <= 250
    global_centroid = np.mean([row[:2] for row in rows], axis=0)
    within_sum_of_squares = sum(distance_meters(row[:2], row[3:]) ** 2 for row in rows)
    return within_sum_of_squares / sum(
        distance_meters(row[:2], global_centroid) ** 2 for row in rows
    )


def test_backlog_clusters_into_twenty_compact_zones(spark, sample):
    coordinates = (
        Dataset(spark, sample).staged().select("row_id", "latitude", "longitude")
    )
    assignments = models.service_zones(spark, sample).join(coordinates, "row_id")
    in_city = "latitude BETWEEN 40.4 AND 40.95 AND longitude BETWEEN -74.3 AND -73.7"
    assert [(assignments.count(),)] == select(
        sample, "count(*)", "open_requests", in_city
    )
    assert assert_valid_zones(assignments, 20) <= 0.05


@pytest.mark.parametrize(("locations", "expected_zones"), [(3, 3), (9, 5)])
def test_no_zone_is_empty_when_all_requests_are_on_one_block(
    spark, locations, expected_zones
):
    rows = [{"latitude": 40.7 + n * 1e-5} for n in range(locations)] * 3
    assert_valid_zones(
        zones.build_service_zones(make_staged_df(spark, rows), zones=5), expected_zones
    )


def test_delay_factors_match_least_squares_fit_per_connected_component(spark):
    rng = random.Random(8)
    chain = [(f"T{n}", f"B{n + step}") for n in range(12) for step in (0, 1)]
    components = [chain, [("ISLAND", "X"), ("ISLAND", "Y")], [("ALONE", "Z")]]
    rows, expected = [], {}
    for component in components:
        cells = [cell for cell in component for _ in range(rng.randint(1, 6))]
        hours = [rng.randrange(1, 900) for _ in cells]
        rows += [
            make_closed_request(
                value,
                complaint_type=complaint_type,
                community_board=f" {board.lower()}",
            )
            for (complaint_type, board), value in zip(cells, hours, strict=True)
        ]
        terms = sorted({term for cell in cells for term in cell})
        design_matrix = np.array(
            [[term in cell for term in terms] for cell in cells], dtype=float
        )
        effects = dict(
            zip(terms, np.linalg.lstsq(design_matrix, np.log1p(hours))[0], strict=True)
        )
        mean_effect = np.mean([effects[board] for _, board in cells])
        expected |= {
            board: math.exp(effects[board] - mean_effect) for _, board in cells
        }

    factors = delays.fit_board_delay_factors(
        make_staged_df(spark, [*rows, make_closed_request(5)])
    )

    assert collect_as_map(factors, "community_board", "delay_factor") == pytest.approx(
        expected, rel=1e-9
    )


def test_single_board_has_delay_factor_of_one(spark):
    staged = make_staged_df(spark, [make_closed_request(5, community_board="01")])
    assert collect_tuples(delays.fit_board_delay_factors(staged)) == [("01", 1, 1.0)]


def test_rare_category_in_high_cardinality_feature_affects_prediction(spark):
    common_rows = [
        make_closed_request(2, descriptor=f"common {n}") for n in range(2100)
    ] * 2
    staged = make_staged_df(
        spark, [*common_rows, make_closed_request(5000, descriptor="rare")]
    )
    model = intake.fit_resolution_time(resolved_requests(staged))
    new_requests = make_staged_df(
        spark, [{"descriptor": "rare"}, {"descriptor": "never seen"}]
    )
    hours = collect_as_map(
        intake.predict_resolution_time(model, new_requests),
        "descriptor",
        "predicted_hours",
    )
    assert hours["rare"] > 10 * hours["never seen"]


def test_fit_raises_if_not_converged_within_max_iterations(spark, monkeypatch):
    monkeypatch.setattr(fitting, "MAX_ITERATIONS", 1)
    due_fields = {"due_date": parse_utc("2025-07-01")}
    overdue_row = {"agency": "SLOW", "latitude": 40.7001, **due_fields}
    staged = make_staged_df(spark, [make_closed_request(1, **due_fields), overdue_row])
    with pytest.raises(fitting.NotConvergedError):
        intake.fit_overdue_risk(intake.with_missed_deadline(staged))
    with pytest.raises(fitting.NotConvergedError):
        zones.fit_centers(staged, zones=2, max_passes=1)
