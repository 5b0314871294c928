"""Test sketches, models and smoothing against exact results or by their holdout error."""

from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, to_date, when

from hourlake import schemas
from hourlake.feeds import SOURCE_FILE_COLUMN, MEASURES, WEATHER
from hourlake.models.day_types import FEATURE_COLUMNS, label_day_types
from hourlake.models.forecasts import forecast_poor_air, forecast_temperature
from hourlake.models.repair import INPUTS, repair_apparent_temperature
from hourlake.operators import sketches
from hourlake.operators.series import merge_hours
from hourlake.queries import estimates
from hourlake.queries.series import smoothed_pressure
from tests.builders import frame, hourly_range
from tests.compare import assert_tables_equal


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def load_merged_hourly_readings(data_dir: str) -> pd.DataFrame:
    hours = (
        table(data_dir, "hourly_history")
        .groupby(["site_id", "time"], as_index=False)
        .max()
    )
    return hours.assign(day=hours.time.dt.normalize())


def result(query, spark, data_dir: str) -> pd.DataFrame:
    pdf = query(spark, data_dir).toArrow().to_pandas()
    return pdf.sort_values(list(pdf.columns[:2]), ignore_index=True)


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    readings = table(data_dir, "hourly_history").merge(
        table(data_dir, "sites"), "left", "site_id"
    )
    unpivoted = readings.fillna({"district": ""}).melt("district", MEASURES).dropna()
    exact = {
        key: np.sort(group.value)
        for key, group in unpivoted.groupby(["district", "variable"])
    }
    actual = estimates.measure_quantiles(spark, data_dir).collect()
    assert len(actual) == len(exact)
    for row in actual:
        values = exact[row.district or "", row.measure]
        assert row.n == len(values)
        for name, fraction in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert np.abs(ranks - fraction * row.n).min() <= 0.005 * row.n + 1


def test_approximate_distinct_counts_are_within_tolerance(spark, data_dir):
    actual = {
        row[:2]: row[2:]
        for row in estimates.distinct_coverage(spark, data_dir).collect()
    }
    for feed in ("weather", "aq"):
        readings = table(data_dir, f"{feed}_hourly").dropna(subset="time")
        months = readings.groupby(readings.time.dt.strftime("%Y-%m"))
        for period, period_readings in [*months, ("all", readings)]:
            count, *estimated = actual.pop((feed, period))
            keys = ("site_id", SOURCE_FILE_COLUMN, ["site_id", "time"])
            exact = [len(period_readings.drop_duplicates(key)) for key in keys]
            assert count == len(period_readings)
            assert estimated == pytest.approx(exact, rel=0.05, abs=2)
    assert not actual


def test_detects_heavy_hitter_sites(spark, data_dir):
    actual = estimates.heavy_sites(spark, data_dir).collect()
    for feed in ("weather", "aq"):
        exact = Counter(table(data_dir, f"{feed}_hourly").site_id)
        total = exact.total()
        reported = {row.site_id: row for row in actual if row.feed == feed}
        assert {
            site for site, count in exact.items() if count >= 0.02 * total
        } <= reported.keys()
        for site, row in reported.items():
            assert exact[site] >= 0.01 * total and row.feed_readings == total
            assert abs(row.approx_readings - exact[site]) <= 0.005 * total


def test_detects_heavy_hitters_when_sites_outnumber_sketch_counters(spark):
    site = expr("CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30 = 1 THEN -2 ELSE id END")
    readings = spark.range(300_000).select(site.alias("site_id"))
    actual = {
        row[1]: row[2]
        for row in sketches.find_heavy_hitter_sites({WEATHER: readings}).collect()
    }
    assert actual == pytest.approx({-1: 100_000, -2: 10_000}, abs=1_500)


def test_smoothing_matches_reference_implementation_across_arrow_batches(
    spark, odd_dir
):
    expected = []
    for _, series in (
        load_merged_hourly_readings(odd_dir)
        .dropna(subset="surface_pressure")
        .groupby("site_id")
    ):
        gaps = series.time.diff() / pd.Timedelta(hours=1)
        expected.append((series.surface_pressure.iloc[0], np.nan))
        for pressure, gap in zip(series.surface_pressure.iloc[1:], gaps.iloc[1:]):
            level = expected[-1][0]
            step = (1 - 0.5 ** (gap / 3)) * np.clip(pressure - level, -5 * gap, 5 * gap)
            expected.append((level + step, step / gap))

    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    smoothed = result(smoothed_pressure, session, odd_dir)
    np.testing.assert_allclose(smoothed[["smoothed", "trend"]], expected, atol=1e-9)


def test_repair_matches_least_squares(spark, data_dir):
    hours = (
        load_merged_hourly_readings(data_dir)
        .dropna(subset=INPUTS)
        .query("0 <= wind_speed_10m <= 118")
    )
    design = hours[INPUTS].assign(intercept=1).to_numpy()
    target = hours.apparent_temperature
    train_mask = target.between(-20, 45).to_numpy()
    predicted = design @ np.linalg.lstsq(design[train_mask], target[train_mask])[0]

    repaired = result(estimates.repaired_apparent_temperature, spark, data_dir)
    assert list(repaired.is_training) == list(train_mask)
    np.testing.assert_allclose(repaired.predicted, predicted, atol=1e-6)
    np.testing.assert_allclose(
        repaired.repaired, np.where(train_mask, target, predicted), atol=1e-6
    )


@pytest.mark.parametrize("uv_index", [lambda t, w: 0.1, lambda t, w: 0.3 * t - w])
def test_rank_deficient_features_yield_null_predictions(spark, uv_index):
    values = np.random.default_rng(1).uniform(0, 30, (40, 4)).tolist()
    rows = [
        (
            1,
            time,
            temperature,
            humidity,
            apparent,
            wind,
            None,
            None,
            uv_index(temperature, wind),
        )
        for time, (temperature, humidity, apparent, wind) in zip(
            hourly_range("2026-05-01", 40), values
        )
    ]
    repaired = repair_apparent_temperature(frame(spark, schemas.HOURS, rows)).collect()
    assert [row.predicted for row in repaired] == [None] * 40
    assert all(row.repaired == row.apparent_temperature for row in repaired)


def test_day_types_form_compact_clusters_of_complete_days(spark, data_dir):
    days = load_merged_hourly_readings(data_dir).groupby(["site_id", "day"])[
        FEATURE_COLUMNS
    ]
    means = days.mean()[(days.count() >= 18).all(axis=1)]
    labelled = result(estimates.day_types, spark, data_dir)
    np.testing.assert_allclose(labelled[FEATURE_COLUMNS], means, atol=1e-9)
    assert set(labelled.day_type) == set(range(6))

    points = ((means - means.mean()) / means.std()).to_numpy()
    labels = labelled.day_type.to_numpy()
    centroids = np.array(
        [points[labels == day_type].mean(axis=0) for day_type in range(6)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert ((points - centroids[labels]) ** 2).sum() <= 0.6 * (points**2).sum()


def test_assigns_labels_with_fewer_days_than_clusters(spark, scratch):
    rows = [
        (1, time, *[1.0] * len(MEASURES))
        for time in hourly_range("2026-05-01", 24 + 17)
    ]
    labelled = label_day_types(frame(spark, schemas.HOURS, rows), scratch).collect()
    assert [(row.day, row.day_type) for row in labelled] == [(date(2026, 5, 1), 0)]


def build_temperature_examples(data_dir: str) -> pd.DataFrame:
    hours = load_merged_hourly_readings(data_dir)
    observed = hours.dropna(subset="temperature_2m")
    lagged = observed.assign(
        time=observed.time + pd.Timedelta(days=1), day_before=observed.temperature_2m
    )
    examples = observed.merge(lagged[["site_id", "time", "day_before"]])
    return examples[examples.day > hours.day.max() - pd.Timedelta(days=21)]


def build_air_quality_examples(data_dir: str) -> pd.DataFrame:
    hours = load_merged_hourly_readings(data_dir)
    flagged_hours = hours.dropna(subset="european_aqi").assign(
        poor=hours.european_aqi > 25
    )
    days = (
        flagged_hours.groupby(["site_id", "day"])
        .poor.agg(["size", "mean"])
        .query("size >= 18")
    )
    labelled = days.assign(is_poor=days["mean"] > 0.5).reset_index()
    examples = labelled.merge(
        labelled[["site_id"]].assign(day=labelled.day + pd.Timedelta(days=1))
    )
    return examples.assign(
        held_out=examples.day > hours.day.max() - pd.Timedelta(days=21)
    )


def test_every_holdout_example_has_a_forecast(spark, odd_dir):
    columns = ["site_id", "time", "temperature_2m", "day_before"]
    temperatures = result(estimates.temperature_forecast, spark, odd_dir)
    np.testing.assert_array_equal(
        temperatures[columns], build_temperature_examples(odd_dir)[columns]
    )
    assert np.isfinite(temperatures.predicted).all()

    air_quality = result(estimates.poor_air_forecast, spark, odd_dir)
    assert (
        list(air_quality.is_poor)
        == list(build_air_quality_examples(odd_dir).query("held_out").is_poor)
        != []
    )
    assert air_quality.probability.between(0, 1).all()


def test_temperature_forecast_beats_previous_day_baseline(spark, sample_dir):
    forecast = result(estimates.temperature_forecast, spark, sample_dir)
    assert len(forecast) == len(build_temperature_examples(sample_dir))
    errors = forecast[["predicted", "day_before"]].sub(forecast.temperature_2m, axis=0)
    rmse = np.sqrt((errors**2).mean())
    assert rmse.predicted <= 0.95 * rmse.day_before


def test_air_quality_forecast_beats_base_rate(spark, sample_dir):
    examples = build_air_quality_examples(sample_dir)
    base_rate = examples.query("not held_out").is_poor.mean()
    forecast = result(estimates.poor_air_forecast, spark, sample_dir)
    assert len(forecast) == examples.held_out.sum()
    brier_score = ((forecast.probability - forecast.is_poor) ** 2).mean()
    assert brier_score <= 0.9 * ((base_rate - forecast.is_poor) ** 2).mean()


@pytest.mark.parametrize(
    "forecast, columns",
    [
        (forecast_temperature, ["time", "predicted"]),
        (forecast_poor_air, ["day", "probability"]),
    ],
)
def test_forecasts_do_not_leak_same_day_or_future_data(
    spark, scratch, forecast, columns
):
    def predict(df):
        predicted = forecast(merge_hours(df), lit(date(2026, 12, 1)), scratch)
        return predicted.select("site_id", *columns, to_date(columns[0]).alias("date"))

    rng = np.random.default_rng(1)
    rows = [
        (
            site,
            time,
            *(25 + 10 * np.sin(step / 50 + site) + rng.normal(size=len(MEASURES))),
        )
        for site in range(3)
        for step, time in enumerate(hourly_range("2026-11-01", 35 * 24))
    ]
    history = frame(spark, schemas.HOURS, rows)
    baseline = predict(history)
    cutoff = baseline.agg(F.min("date")).first()[0]
    shift = when(to_date("time") >= cutoff, 50).otherwise(0)
    perturbed = predict(
        history.withColumns({name: col(name) + shift for name in MEASURES})
    )
    assert_tables_equal(
        perturbed.where(col("date") == cutoff), baseline.where(col("date") == cutoff)
    )
    with pytest.raises(AssertionError):
        assert_tables_equal(perturbed, baseline)
