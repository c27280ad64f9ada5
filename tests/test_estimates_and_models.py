"""Validate approximations against exact results and evaluate models on held-out data."""

from datetime import date, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql.functions import col, expr, lit, when

from meterlake.analytics.fleet import (
    POWER_QUANTILES,
    approx_active_meters,
    approx_power_quantiles,
)
from meterlake.analytics.trends import load_level_shifts
from meterlake.models import faults, forecast, heater
from meterlake.models.load_shapes import cluster_load_shapes, load_shape_clusters
from meterlake.plain_sql import expand_placeholders, load_statement
from meterlake.schemas import ANALYTICS_DAILY, METERS, POWER, READINGS
from meterlake.sources.inputs import read_input
from tests.building import (
    NEW_YEAR,
    make_df,
    make_reading,
    make_rollup_row,
    collect_tuples,
    write_table,
)
from tests.comparing import assert_same_rows, run_sql

MEASURED_READINGS_SQL = expand_placeholders(
    "SELECT * FROM readings WHERE NOT $is_zero_filled"
)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_power_quantiles_are_within_rank_tolerance(spark, data_dir):
    measured_pdf = run_sql(MEASURED_READINGS_SQL, data_dir).to_pandas()
    power_by_hour = dict(
        list(measured_pdf.groupby(measured_pdf.reading_ts.dt.hour)[POWER])
    )
    estimates = approx_power_quantiles(spark, data_dir).collect()
    assert {row.hour_of_day: row.samples for row in estimates} == {
        hour: len(values) for hour, values in power_by_hour.items()
    }
    for row in estimates:
        for name, quantile in POWER_QUANTILES.items():
            assert (power_by_hour[row.hour_of_day] < row[name]).sum() <= (
                quantile + 0.002
            ) * row.samples + 1
            assert (power_by_hour[row.hour_of_day] <= row[name]).sum() >= (
                quantile - 0.002
            ) * row.samples - 1


def test_active_meter_count_is_exact_at_low_cardinality(spark, data_dir):
    expected = run_sql(load_statement("exact_active_meters"), data_dir)
    assert_same_rows(approx_active_meters(spark, data_dir), expected)


def test_active_meter_estimate_ignores_duplicates_at_high_cardinality(spark, tmp_path):
    estimates = []
    for copies in (1, 3):
        meter_id = (col("id") * 7 % 100_000).alias("meter_id")
        reading_ts = lit("2007-01-01").cast("timestamp_ntz").alias("reading_ts")
        df = spark.range(100_000 * copies, numPartitions=copies**2).select(
            meter_id, reading_ts
        )
        df.write.parquet(f"{tmp_path}/{copies}/readings.parquet")
        estimates += collect_tuples(
            approx_active_meters(spark, f"{tmp_path}/{copies}"), "active_meters"
        )
    assert len(set(estimates)) == 1
    assert estimates[0][0] == pytest.approx(100_000, rel=0.05)


def segments_by_brute_force(days):
    def squared_error(segment):
        return np.var([power for _, power in segment]) * len(segment)

    costs = {
        split: squared_error(days[:split]) + squared_error(days[split:])
        for split in range(7, len(days) - 6)
    }
    if costs:
        split = min(
            split for split in costs if costs[split] <= min(costs.values()) + 1e-9
        )
        if squared_error(days) - costs[split] > max(0.3 * squared_error(days), 1e-6):
            return segments_by_brute_force(days[:split]) + segments_by_brute_force(
                days[split:]
            )
    return [
        (
            days[0][0],
            days[-1][0],
            len(days),
            pytest.approx(np.mean([p for _, p in days])),
        )
    ]


def assert_segments_match_brute_force(spark, data_dir):
    rows = collect_tuples(
        read_input(spark, data_dir, ANALYTICS_DAILY),
        "meter_id",
        "reading_day",
        "avg_power",
    )
    expected = [
        (meter_id, *segment)
        for meter_id in sorted({row[0] for row in rows})
        for segment in segments_by_brute_force(
            [row[1:] for row in rows if row[0] == meter_id]
        )
    ]
    assert collect_tuples(load_level_shifts(spark, data_dir)) == expected


def test_level_shifts_match_brute_force(spark, data_dir):
    assert_segments_match_brute_force(spark, data_dir)


def test_level_shifts_handle_tied_splits_and_flat_or_short_histories(spark, tmp_path):
    histories = [
        [1] * 7 + [3] + [5] * 7,
        [0.1] * 30,
        [1] * 6 + [9] * 7,
        [1] * 7 + [1.0001] * 7,
    ]
    rows = [
        make_rollup_row(meter_id, date(2007, 1, 1) + timedelta(2 * n), power)
        for meter_id, history in enumerate(histories)
        for n, power in enumerate(history)
    ]
    assert_segments_match_brute_force(
        spark, write_table(tmp_path, ANALYTICS_DAILY, rows)
    )


def best_multistart_cost(shapes, num_starts=200):
    rng, best_cost = np.random.default_rng(0), np.inf
    for _ in range(num_starts):
        centroids = rng.choice(shapes, 5, replace=False)
        for _ in range(20):
            squared_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [shapes[labels == n].mean(axis=0) for n in np.unique(labels)]
            )
        best_cost = min(best_cost, squared_distances.min(axis=1).sum())
    return best_cost


def test_load_shape_clusters_are_compact_and_deterministic(
    spark, sample_dir, configure
):
    shapes = np.array(
        run_sql(load_statement("load_shapes"), sample_dir)["shape"].to_pylist()
    )
    _, _, labels, distances = map(
        np.array, zip(*collect_tuples(load_shape_clusters(spark, sample_dir)))
    )
    centroids = np.array([shapes[labels == n].mean(axis=0) for n in range(5)])
    centroid_distances = np.linalg.norm(shapes[:, None] - centroids, axis=2)

    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(shapes)), labels], atol=1e-9
    )
    assert (centroid_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (distances**2).sum() <= 1.2 * best_multistart_cost(shapes)
    configure("spark.sql.shuffle.partitions", 3)
    assert [
        row[2] for row in collect_tuples(load_shape_clusters(spark, sample_dir))
    ] == list(labels)


def test_two_distinct_shapes_produce_two_saved_clusters(spark, lake):
    rows = [
        make_reading(
            meter_id,
            NEW_YEAR + timedelta(hours=hour),
            1.0 + 24 * (hour == meter_id % 2),
        )
        for meter_id in range(7)
        for hour in range(24 if meter_id else 23)
    ]
    result = cluster_load_shapes(lake, make_df(spark, READINGS, rows))
    assert collect_tuples(result, "meter_id", "centre_distance") == [
        (n, 0.0) for n in range(1, 7)
    ]
    (model_path,) = Path(lake.root).glob("*/load_shapes/*")
    assert list(pd.read_parquet(model_path).meter_count) == [3, 3]


def test_forecast_outperforms_previous_day_baseline(spark, lake, sample_dir):
    rollup = read_input(spark, sample_dir, ANALYTICS_DAILY)
    backtest = forecast.backtest_forecast(lake, rollup)
    held_out = run_sql(load_statement("held_out_days"), sample_dir)
    assert_same_rows(backtest.forecasts.drop("forecast_power"), held_out)

    forecasts_pdf = backtest.forecasts.toArrow().to_pandas()
    errors = (forecasts_pdf.forecast_power - forecasts_pdf.actual_power).abs()
    assert errors.mean() == pytest.approx(backtest.model_error)
    assert backtest.model_error <= 0.8 * backtest.naive_error
    assert LinearRegressionModel.load(backtest.model_path).numFeatures > 0


def test_forecast_has_no_target_leakage(spark, lake, awkward_dir):
    rollup = read_input(spark, awkward_dir, ANALYTICS_DAILY)
    is_last = expr("reading_day = max(reading_day) OVER (PARTITION BY meter_id)")
    is_held_out = expr("count(*) OVER (PARTITION BY meter_id) >= 21")
    power = when(is_last & is_held_out, 500.0).otherwise(col("avg_power"))
    perturbed_rollup = rollup.withColumn("avg_power", power)
    original_forecasts, perturbed_forecasts = (
        collect_tuples(forecast.backtest_forecast(lake, df).forecasts)
        for df in (rollup, perturbed_rollup)
    )
    assert [row[-1] for row in perturbed_forecasts] == pytest.approx(
        [row[-1] for row in original_forecasts]
    )


@pytest.mark.parametrize("power", [0.0, 2.5])
def test_forecast_reproduces_constant_history(spark, lake, power):
    rows = [
        make_rollup_row(1, date(2007, 1, 1) + timedelta(n), power) for n in range(21)
    ]
    backtest = forecast.backtest_forecast(lake, make_df(spark, ANALYTICS_DAILY, rows))
    assert backtest.model_error == pytest.approx(0, abs=1e-3)


def test_heater_is_detected_in_held_out_month(spark, sample_dir):
    predictions = heater.heater_disaggregation(spark, sample_dir)
    june_pdf = predictions.toArrow().to_pandas().sort_values("reading_id")
    measured_pdf = run_sql(
        f"{MEASURED_READINGS_SQL} ORDER BY reading_id", sample_dir
    ).to_pandas()
    month = measured_pdf.reading_ts.dt.strftime("%Y-%m")
    is_on = measured_pdf.sub_metering_3 >= 5
    assert list(june_pdf.reading_id) == list(
        measured_pdf.reading_id[month == "2007-06"]
    )
    assert list(june_pdf.heater_on) == list(is_on[month == "2007-06"])
    assert june_pdf.on_probability.between(0, 1).all()

    num_on = june_pdf.heater_on.sum()
    num_off = (~june_pdf.heater_on).sum()
    auc = (
        june_pdf.on_probability.rank()[june_pdf.heater_on].sum()
        - num_on * (num_on + 1) / 2
    ) / (num_on * num_off)
    base_rate = is_on[month.between("2007-01", "2007-05")].mean()
    brier_scores = [
        ((prob - june_pdf.heater_on) ** 2).mean()
        for prob in (june_pdf.on_probability, base_rate)
    ]
    assert auc >= 0.9 and brier_scores[0] <= 0.7 * brier_scores[1]
    assert list(
        vars(heater.evaluate_predictions(predictions, base_rate)).values()
    ) == pytest.approx([auc, *brier_scores])


def test_injected_faults_rank_first_with_expected_reasons(spark, lake, sample_dir):
    readings, rollup, meters = (
        read_input(spark, sample_dir, spec)
        for spec in (READINGS, ANALYTICS_DAILY, METERS)
    )
    ranking = (
        faults.faulty_meter_scores(spark, sample_dir)
        .orderBy("inspection_rank")
        .collect()
    )
    assert [row.inspection_rank for row in ranking] == list(range(1, len(ranking) + 1))
    assert all(
        (row.main_reason == "no_readings") == (row.samples == 0) for row in ranking
    )

    injected_faults = {
        ranking[-1].meter_id: ("negative_power", POWER, -col(POWER)),
        ranking[-2].meter_id: ("voltage_out_of_band", "voltage", col("voltage") * 0.8),
        ranking[-3].meter_id: ("sub_meters_exceed", "sub_metering_1", lit(500.0)),
    }
    for meter_id, (_, column, faulty_value) in injected_faults.items():
        corrupted_col = when(col("meter_id") == meter_id, faulty_value).otherwise(
            col(column)
        )
        readings = readings.withColumn(column, corrupted_col)
    top_meters = faults.score_meters(lake, readings, rollup, meters).where(
        "inspection_rank <= 3"
    )
    assert dict(collect_tuples(top_meters, "meter_id", "main_reason")) == {
        id_: fault[0] for id_, fault in injected_faults.items()
    }


def test_meter_frozen_for_three_hours_ranks_first(spark, lake):
    def simulate_power(meter_id, slot):
        return 1.0 if meter_id == 3 and 100 <= slot < 112 else 1.0 + slot % 5 / 10

    rows = [
        make_reading(
            meter_id,
            NEW_YEAR + timedelta(minutes=15 * slot),
            simulate_power(meter_id, slot),
        )
        for meter_id in range(20)
        for slot in range(7 * 96)
    ]
    empty_dfs = (make_df(spark, spec, []) for spec in (ANALYTICS_DAILY, METERS))
    ranking = faults.score_meters(lake, make_df(spark, READINGS, rows), *empty_dfs)
    assert collect_tuples(ranking, "inspection_rank", "meter_id", "main_reason")[0] == (
        1,
        3,
        "frozen",
    )
