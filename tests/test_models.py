"""Tests for model quality on held-out data and for data leakage."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from showledger.functions.geo import to_lat_lon, get_valid_locations
from showledger.plans import event_models as models
from showledger.plans.forecast import (
    FORECAST_FROM,
    city_weekly_forecast,
    forecast_weeks,
)
from showledger.plans.neighbours import venue_regions
from showledger.sources.tables import create_local_dataframe
from showledger.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_dataframe,
    great_circle_km,
    collect_rows,
    run_sql,
    version,
    drop_columns,
    write_tables,
)

EVENTS_SQL = """
SELECT id, min(effective_start_date) AS first_listed, any_value(event_type) AS label,
    coalesce(min(effective_end_date) <= first_listed + INTERVAL 672 HOURS, false) AS changed
FROM event_history LEFT JOIN event_type_labels USING (id) WHERE id IS NOT NULL GROUP BY id"""


def test_classifier_assigns_a_training_label_to_every_event(spark, tables):
    split_sql = "CASE WHEN label IS NULL THEN 'unlabelled' WHEN first_listed < '2024-01-01' THEN 'train' ELSE 'test' END"
    events = run_sql(
        f"SELECT id, label, {split_sql} AS split FROM ({EVENTS_SQL})", tables
    )
    predictions = collect_rows(models.event_type_classifier(spark, tables))
    assert_same_rows(
        drop_columns(predictions, "predicted_type", "confidence"),
        drop_columns(events, "label"),
    )
    assert {row["predicted_type"] for row in predictions} <= {
        row["label"] for row in events if row["split"] == "train"
    }
    assert all(0 < row["confidence"] <= 1 for row in predictions)


def test_classifier_is_accurate_and_calibrated_on_test_split(
    spark, medium_tables, work_dir
):
    labels = {row["id"]: row["label"] for row in run_sql(EVENTS_SQL, medium_tables)}
    test_rows = (
        models.event_type_classifier(spark, medium_tables, work_dir)
        .where("split = 'test'")
        .collect()
    )
    accuracy = mean(row.predicted_type == labels[row.id] for row in test_rows)
    assert len(test_rows) >= 300 and accuracy >= 0.75
    assert mean(row.confidence for row in test_rows) == pytest.approx(
        accuracy, abs=0.08
    )
    metrics = Warehouse(spark, medium_tables, work_dir).store("event_types").head.notes
    assert metrics == {"n_test": len(test_rows), "accuracy": pytest.approx(accuracy)}


def test_predicted_types_are_independent_of_test_labels_and_partitioning(
    spark, medium_tables
):
    warehouse = Warehouse(spark, medium_tables)
    labels_df = warehouse.table("event_type_labels")
    baseline_df = models.predict_types(
        warehouse.history(), labels_df, models.TYPE_TEST_FROM
    )
    relabelled_df = baseline_df.where("split != 'unlabelled'").selectExpr(
        "id", "if(split = 'test', '?', event_type) event_type"
    )
    result_df = models.predict_types(
        warehouse.history().repartition(5), relabelled_df, models.TYPE_TEST_FROM
    )
    assert sorted(result_df.drop("event_type").collect()) == sorted(
        baseline_df.drop("event_type").collect()
    )


def test_classifier_raises_without_training_labels(spark):
    history_df = make_dataframe(spark, "event_history", [version()])
    labels_df = make_dataframe(spark, "event_type_labels", [])
    with pytest.raises(ValueError, match="nothing to learn from"):
        models.predict_types(history_df, labels_df, models.TYPE_TEST_FROM)


def test_every_event_gets_a_risk_score(spark, tables):
    split_sql = "CASE WHEN first_listed < '2023-12-01' THEN 'train' WHEN first_listed < '2024-02-10' THEN 'test'"
    events = run_sql(
        f"SELECT id, first_listed, changed, {split_sql} ELSE 'recent' END AS split FROM ({EVENTS_SQL})",
        tables,
    )
    predictions = collect_rows(models.event_change_risk(spark, tables))
    assert_same_rows(drop_columns(predictions, "risk"), events)
    assert all(0 <= row["risk"] <= 1 for row in predictions)


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_risk_scores_meet_auc_threshold_on_test_split(spark, request, size, work_dir):
    data_dir = request.getfixturevalue(size)
    test_pdf = (
        models.event_change_risk(spark, data_dir, work_dir)
        .where("split = 'test'")
        .toPandas()
    )
    positive_scores = test_pdf.risk[test_pdf.changed].to_numpy()[:, None]
    negative_scores = test_pdf.risk[~test_pdf.changed].to_numpy()
    auc = (positive_scores > negative_scores).mean() + (
        positive_scores == negative_scores
    ).mean() / 2
    assert auc >= 0.62
    metrics = Warehouse(spark, data_dir, work_dir).store("change_risk").head.notes
    assert metrics == {"area_under_roc": pytest.approx(auc)}


def test_held_out_outcomes_do_not_leak_into_risk_scores(spark, medium_tables):
    history_df = Warehouse(spark, medium_tables).history()
    baseline_df = models.predict_changes(
        history_df, models.RISK_TEST_FROM, models.RISK_TEST_UNTIL
    )
    masked_history_df = (
        history_df.join(baseline_df.select("id", "split", "first_listed"), "id")
        .where("split = 'train' OR effective_start_date = first_listed")
        .withColumn(
            "effective_end_date",
            F.expr("if(split = 'train', effective_end_date, NULL)"),
        )
        .select(*history_df.columns)
    )
    result_df = models.predict_changes(
        masked_history_df, models.RISK_TEST_FROM, models.RISK_TEST_UNTIL
    )
    assert_same_rows(result_df.drop("changed"), baseline_df.drop("changed"))


@pytest.mark.parametrize(
    ("size", "slack"),
    [("large_tables", 1.2), ("medium_tables", 2), ("awkward_tables", 2)],
)
def test_forecast_error_is_within_tolerance_of_baseline(spark, request, size, slack):
    data_dir = request.getfixturevalue(size)
    event_weeks_sql = """SELECT DISTINCT id, city, date - CAST(dayofweek(date) AS INTEGER) AS week FROM event_history
        WHERE is_current AND id IS NOT NULL AND city IS NOT NULL AND date IS NOT NULL"""
    counts = Counter(
        (row["city"], (row["week"] - FORECAST_FROM).days // 7)
        for row in run_sql(event_weeks_sql, data_dir)
    )
    expected = [
        {
            "city": city,
            "week_start": FORECAST_FROM + timedelta(weeks=weeks_ahead),
            "actual": counts[city, weeks_ahead],
            "baseline": sum(counts[city, week] for week in range(-8, 0)) / 8,
        }
        for city in {city for city, week in counts if week < 0}
        for weeks_ahead in range(4)
    ]
    forecasts = collect_rows(city_weekly_forecast(spark, data_dir))
    assert_same_rows(drop_columns(forecasts, "forecast"), expected)
    assert all(0 <= row["forecast"] < math.inf for row in forecasts)
    forecast_error, baseline_error = (
        sum(abs(row[name] - row["actual"]) for row in forecasts)
        for name in ("forecast", "baseline")
    )
    assert forecast_error <= slack * baseline_error


def test_forecasts_follow_growth_trend_without_lookahead(spark):
    def forecast(future_rows):
        past_rows = [
            ("Overdam", FORECAST_FROM + timedelta(weeks=week), round(1000 * 1.04**week))
            for week in range(-30, 0)
        ]
        weekly_df = create_local_dataframe(
            spark,
            [*past_rows, *future_rows],
            "city string, week_start date, n_events bigint",
        )
        return [
            row.forecast
            for row in forecast_weeks(weekly_df, FORECAST_FROM)
            .orderBy("week_start")
            .collect()
        ]

    past_only_forecast = forecast([])
    assert past_only_forecast == pytest.approx(
        [1000 * 1.04**week for week in range(4)], rel=0.02
    )
    assert (
        forecast([("Overdam", FORECAST_FROM, 1), ("Nederloo", date(2024, 2, 11), 9000)])
        == past_only_forecast
    )


def spread_around_mean(spots):
    """Return the sum of squared great-circle distances from the points to their spherical centroid."""
    angles = [
        (math.radians(latitude), math.radians(longitude))
        for latitude, longitude in spots
    ]
    unit_vectors = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in angles
    ]
    centroid = to_lat_lon(*map(sum, zip(*unit_vectors)))
    return sum(great_circle_km(point, centroid) ** 2 for point in spots)


@pytest.mark.parametrize("size", ["large_tables", "awkward_tables"])
def test_region_clusters_are_compact_and_converged(spark, request, size):
    data_dir = request.getfixturevalue(size)
    clusters = defaultdict(list)
    for row in venue_regions(spark, data_dir).collect():
        clusters[row.region_id, (row.centre_latitude, row.centre_longitude)].append(
            (row.latitude, row.longitude)
        )
    points = [point for cluster in clusters.values() for point in cluster]
    assert sorted(points) == sorted(
        get_valid_locations(Warehouse(spark, data_dir).current()).collect()
    )
    assert sorted(region_id for region_id, _ in clusters) == list(
        range(1, min(12, len(points)) + 1)
    )

    cost = 0
    for (_, centroid), cluster in clusters.items():
        for point in cluster:
            assert (
                great_circle_km(point, centroid)
                <= min(great_circle_km(point, other) for _, other in clusters) + 0.001
            )
            cost += great_circle_km(point, centroid) ** 2
    assert 0.99 * cost <= sum(map(spread_around_mean, clusters.values()))
    assert cost <= spread_around_mean(points) / 4


@pytest.mark.parametrize("n_spots", [0, 3])
def test_fewer_points_than_regions_yields_singleton_clusters(spark, tmp_path, n_spots):
    history = [version(latitude=50.0 + n) for n in range(n_spots)]
    regions = venue_regions(
        spark, write_tables(tmp_path, event_history=history * 2)
    ).collect()
    assert sorted(row.region_id for row in regions) == list(range(1, n_spots + 1))
    assert all(row.centre_latitude == pytest.approx(row.latitude) for row in regions)
