"""Tests that approximate and model-based jobs meet their error bounds or beat their baselines, and are deterministic."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hazeline import plans
from hazeline.operators.holidays import FEATURES, TARGET
from hazeline.schema import DAY_KEY
from tests.awkward import generate_edge_case_tables
from tests.compare import (
    assert_frames_equal,
    connect_duckdb,
    to_pandas,
    run_reference_query,
    values,
)
from tests.least_squares import filter_complete_days
from tests.rows import (
    DAY,
    HOUR,
    air,
    make_archive_row,
    parse_local_time,
    read_csv_rows,
    weather,
)

CUTOFF = date(2024, 10, 1)


def test_quantile_rank_error_is_within_half_a_percent(spark, any_dir):
    provinces = dict(
        connect_duckdb(any_dir)
        .sql("SELECT station_id, province FROM stations")
        .fetchall()
    )
    valid_readings = run_reference_query("valid_pm", any_dir)
    month = valid_readings.local_time.dt.to_period("M").dt.start_time.dt.date
    groups = dict(
        list(
            valid_readings.pm2_5.groupby(
                [valid_readings.station_id.map(provinces).fillna("unknown"), month]
            )
        )
    )
    estimates = to_pandas(plans.approx_pm_quantiles(spark, any_dir))
    assert len(estimates) == 3 * len(groups)
    for row in estimates.itertuples():
        group = groups[row.province, row.month_start]
        assert row.readings == len(group) and (group == row.estimate).any()
        assert (group < row.estimate).mean() <= row.percent_point / 100 + 0.005
        assert (group <= row.estimate).mean() >= row.percent_point / 100 - 0.005


def test_review_sample_is_uniform_and_stratified_by_rule(spark, any_dir):
    flagged = (
        run_reference_query("flagged_readings", any_dir)
        .explode("flags")
        .query("flags != ''")
    )
    samples = dict(
        list(
            to_pandas(plans.flagged_review_sample(spark, any_dir)).groupby(
                ["dataset", "rule_id"]
            )
        )
    )
    strata = dict(list(flagged.groupby(["dataset", "flags"])))
    assert samples.keys() == strata.keys()
    for key, stratum in strata.items():
        sample = (
            samples[key]
            .merge(stratum, on=["seq", "station_id", "obs_time"])
            .sort_values("seq")
        )
        assert (
            list(sample.draw_no) == list(range(1, min(len(stratum), 100) + 1))
            and sample.seq.is_unique
        )
        assert set(sample.population) == {len(stratum)}
        assert (
            len(stratum) <= 100
            or 25 <= (sample.seq <= stratum.seq.median()).sum() <= 75
        )


def test_confidence_band_is_close_to_reference_bootstrap(spark, any_dir):
    rainy_days = (
        run_reference_query("archive_days", any_dir)
        .query("precipitation_sum > 0")
        .dropna(subset=TARGET)
    )
    days_by_station = {
        key: group
        for key, group in rainy_days.groupby("station_id")
        if group.precipitation_sum.nunique() >= 10
    }
    bands = to_pandas(plans.rain_pm_trend_band(spark, any_dir)).sort_values("point_no")
    assert set(bands.station_id) == set(days_by_station)
    within_tolerance = []
    for station_id, band in bands.groupby("station_id"):
        x, y = days_by_station[station_id][["precipitation_sum", TARGET]].to_numpy().T
        np.testing.assert_allclose(band.rain, np.linspace(x.min(), x.max(), 100))
        np.testing.assert_allclose(
            band.fitted, np.polyval(np.polyfit(x, y, 1), band.rain), atol=1e-8
        )
        weights = np.random.default_rng(1).multinomial(
            len(x), np.full(len(x), 1 / len(x)), 10_000
        ) / len(x)
        slopes = (weights @ (x * y) - (weights @ x) * (weights @ y)) / (
            weights @ x**2 - (weights @ x) ** 2
        )
        bootstrap_fits = weights @ y + slopes * (
            band.rain.to_numpy()[:, None] - weights @ x
        )
        low, high = np.percentile(bootstrap_fits, [2.5, 97.5], axis=1)
        within_tolerance += list(
            np.maximum(abs(band.band_low - low), abs(band.band_high - high))
            <= 0.15 * (high - low)
        )
    assert np.mean(within_tolerance) >= 0.9


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids, labels = (
        np.random.default_rng(seed).choice(points, 6, replace=False),
        None,
    )
    while True:
        squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
        if np.array_equal(labels, labels := squared_distances.argmin(axis=1)):
            return squared_distances.min(axis=1).sum()
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )


def test_regime_clustering_cost_is_close_to_best_of_ten_kmeans_runs(
    spark, any_dir, output_dir
):
    days = run_reference_query("archive_days", any_dir).dropna(subset=FEATURES)
    clustered = to_pandas(plans.weather_regimes(spark, any_dir, output_dir)).merge(
        days, on=[*DAY_KEY, TARGET]
    )
    assert len(clustered) == len(days)
    features = clustered[list(FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [points[clustered.regime == regime].mean(axis=0) for regime in range(6)]
    )
    distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        clustered.distance, distances[clustered.index, clustered.regime], atol=1e-7
    )
    assert (distances.argmin(axis=1) == clustered.regime).mean() >= 0.95
    assert (clustered.distance**2).sum() <= 1.1 * min(
        reference_kmeans_cost(points, seed) for seed in range(10)
    )
    profiles = (
        pd.DataFrame(read_csv_rows(output_dir, "weather_regimes/regimes"))
        .astype(float)
        .sort_values("regime")
    )
    assert list(profiles.day_count) == list(clustered.groupby("regime").size())
    np.testing.assert_allclose(
        profiles[[*FEATURES, TARGET]],
        clustered.groupby("regime")[[*FEATURES, TARGET]].mean(),
    )


@pytest.mark.parametrize(
    ("pressures", "regimes"),
    [
        ([1000], 1),
        ([1000, 1001, 1002], 3),
        ([1000, 1000.01, 1000.02, 1000.03, 1000.04, 0], 6),
    ],
)
def test_regime_count_matches_distinct_feature_vector_count(
    spark, tables, pressures, regimes
):
    days = [
        make_archive_row(
            date(2024, 1, 1) + offset * DAY,
            **dict.fromkeys(FEATURES, 0.1) | {"air_pressure": pressure},
        )
        for offset, pressure in enumerate(pressures * 3)
    ]
    regimes_df = plans.weather_regimes(spark, tables(daily_archive=days))
    assert set(values(regimes_df, "regime")) == set(range(regimes))


def test_classifier_beats_base_rate_baseline(spark, any_dir, output_dir):
    days = filter_complete_days(run_reference_query("archive_days", any_dir)).eval(
        "polluted = pm2_5_mean > 50"
    )
    predictions = to_pandas(plans.polluted_day_classifier(spark, any_dir, output_dir))
    assert_frames_equal(
        predictions.drop(columns="probability"),
        days[days.obs_date >= CUTOFF][[*DAY_KEY, "polluted"]],
    )
    assert predictions.probability.between(0, 1).all()
    base_rate = days[days.obs_date < CUTOFF].polluted.mean()
    model_error, baseline_error = (
        np.square(predicted - predictions.polluted).mean()
        for predicted in (predictions.probability, base_rate)
    )
    assert model_error <= 0.9 * baseline_error
    (score,) = read_csv_rows(output_dir, "polluted_day_classifier/score")
    assert [
        float(score["model_error"]),
        float(score["baseline_error"]),
    ] == pytest.approx([model_error, baseline_error])


def test_forecast_beats_persistence_baseline(spark, any_dir, output_dir):
    daily = run_reference_query("archive_days", any_dir)
    lagged = daily.assign(obs_date=daily.obs_date + DAY, previous=daily[TARGET])[
        [*DAY_KEY, "previous"]
    ].dropna()
    days = filter_complete_days(daily).merge(lagged).rename(columns={TARGET: "actual"})
    forecasts = to_pandas(plans.pm_next_day_forecast(spark, any_dir, output_dir))
    assert_frames_equal(
        forecasts.drop(columns="forecast"),
        days[days.obs_date >= CUTOFF][[*DAY_KEY, "actual", "previous"]],
    )
    assert (forecasts.forecast >= 0).all()
    model_error, baseline_error = (
        (forecasts[column] - forecasts.actual).abs().mean()
        for column in ("forecast", "previous")
    )
    assert model_error <= 0.9 * baseline_error
    (score,) = read_csv_rows(output_dir, "pm_next_day_forecast/score")
    assert [
        float(score["model_error"]),
        float(score["baseline_error"]),
    ] == pytest.approx([model_error, baseline_error])


@pytest.mark.parametrize(
    ("name", "column", "unaffected_until"),
    [
        ("polluted_day_classifier", "probability", date.max),
        ("pm_next_day_forecast", "forecast", date(2024, 10, 5)),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, awkward_dir, tables, name, column, unaffected_until
):
    perturbed_days = [
        (
            day | {TARGET: day[TARGET] * 3}
            if day["obs_date"] >= date(2024, 10, 5) and day[TARGET]
            else day
        )
        for day in generate_edge_case_tables()["daily_archive"]
    ]
    results = [
        to_pandas(getattr(plans, name)(spark, data_dir))
        for data_dir in (awkward_dir, tables(daily_archive=perturbed_days))
    ]
    assert_frames_equal(
        *(
            result[result.obs_date <= unaffected_until][[*DAY_KEY, column]]
            for result in results
        )
    )


def test_forecast_falls_back_to_previous_day_without_training_data(spark, tables):
    days = [
        make_archive_row(
            CUTOFF + offset * DAY, pm2_5_mean=30 + offset, **dict.fromkeys(FEATURES, 1)
        )
        for offset in (0, 1)
    ]
    data_dir = tables(daily_archive=days)
    assert values(plans.pm_next_day_forecast(spark, data_dir), "forecast") == [30]
    assert plans.polluted_day_classifier(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    "name",
    [
        "flagged_review_sample",
        "rain_pm_trend_band",
        "weather_regimes",
        "polluted_day_classifier",
        "robust_pm_model",
    ],
)
def test_results_are_independent_of_row_order(spark, awkward_dir, tables, name):
    reversed_dir = tables(
        **{table: rows[::-1] for table, rows in generate_edge_case_tables().items()}
    )
    assert_frames_equal(
        *(
            getattr(plans, name)(spark, data_dir)
            for data_dir in (awkward_dir, reversed_dir)
        )
    )


def test_weather_normalisation_recovers_synthetic_activity_signal(spark, tables):
    rng = np.random.default_rng(3)
    hours = np.arange(90 * 24)
    wind_speed = rng.gamma(3, 2, len(hours))
    wind_direction = rng.uniform(0, 360, len(hours))
    rain = np.where(rng.random(len(hours)) < 0.06, rng.exponential(4, len(hours)), 0)
    activity = (
        30
        * np.where(np.isin(hours % 24, [7, 8, 17, 18]), 1.6, 1)
        * np.where(hours // 24 == 40, 0.5, 1)
    )
    weather_effect = (
        (0.4 + 3 / (1 + wind_speed))
        * np.exp(0.3 * np.cos(np.radians(wind_direction - 40)))
        / (1 + 0.2 * rain)
    )
    times = [parse_local_time("2024-01-01 00:00") + int(hour) * HOUR for hour in hours]
    unmatched_reading = air(times[-1] + DAY)
    holiday = {
        "holiday_id": 1,
        "holiday_name": "Rest",
        "start_date": date(2024, 2, 10),
        "end_date": date(2024, 2, 10),
    }
    data_dir = tables(
        weather_hourly=[
            weather(
                times[hour],
                wspd=wind_speed[hour],
                wdir=wind_direction[hour],
                prcp=rain[hour],
            )
            for hour in hours
        ],
        air_hourly=[
            air(time, pm2_5=level)
            for time, level in zip(times, activity * weather_effect)
        ]
        + [unmatched_reading],
        holidays=[holiday],
    )
    actual = (
        to_pandas(plans.weather_normalised_pm(spark, data_dir))
        .sort_values("obs_time")
        .normalised_pm2_5.to_numpy()
    )
    assert np.isnan(actual[-1])
    expected = activity * weather_effect.mean()
    assert (
        np.abs(actual[:-1] - expected).mean()
        < 0.1 * np.abs(activity * weather_effect - expected).mean()
    )


def test_weather_normalisation_uses_lagged_rain_from_hours_without_pm(spark, tables):
    rain_mask = np.random.default_rng(4).random(60 * 24) < 0.03
    washout_mask = np.convolve(rain_mask, [0, 1, 1, 1, 1])[: len(rain_mask)] > 0
    times = [
        parse_local_time("2024-01-01 00:00") + hour * HOUR
        for hour in range(len(rain_mask))
    ]
    data_dir = tables(
        weather_hourly=[
            weather(time, prcp=20 * is_raining)
            for time, is_raining in zip(times, rain_mask)
        ],
        air_hourly=[
            air(times[hour], pm2_5=15 if washout_mask[hour] else 40)
            for hour in np.flatnonzero(~rain_mask)
        ],
        holidays=[],
    )
    normalised = to_pandas(plans.weather_normalised_pm(spark, data_dir))
    means = normalised.groupby("pm2_5").normalised_pm2_5.mean()
    assert (
        means[15] == pytest.approx(means[40], rel=0.1)
        and normalised.explained_share.min() > 0.9
    )
