"""Tests that compare the regression jobs with brute-force reference implementations."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from hazeline import plans
from hazeline.operators.holidays import COEFFICIENT_COLUMNS, FEATURES, TARGET, Period
from hazeline.operators.levels import estimate_area_levels
from hazeline.plans.models.weather import score_days
from hazeline.sources.tables import read_archive
from tests.compare import (
    assert_frames_equal,
    connect_duckdb,
    to_pandas,
    run_reference_query,
)
from tests.least_squares import (
    filter_complete_days,
    fit,
    expected_holiday_effects,
    score,
    iter_scored_stations,
)
from tests.rows import DAY, make_archive_row, read_csv_rows

TOLERANCE = 1e-7


@pytest.fixture
def days(any_dir) -> pd.DataFrame:
    return filter_complete_days(run_reference_query("archive_days", any_dir))


def assert_rows_equal(actual_df, expected_rows: list[tuple]) -> None:
    assert expected_rows
    assert_frames_equal(
        actual_df, pd.DataFrame(expected_rows, columns=actual_df.columns), TOLERANCE
    )


def generate_synthetic_days(
    num_days: int, station_id: int = 1, noise: float = 0
) -> list[dict]:
    rng = np.random.default_rng(station_id)
    features = rng.normal([5, 8, 28, 1008], [2, 2, 3, 2], (num_days, 4)).round(2)
    targets = -450 + features @ [-0.4, -1.5, 0.2, 0.5] + rng.normal(0, noise, num_days)
    return [
        make_archive_row(
            date(2024, 1, 1) + offset * DAY,
            station_id=station_id,
            pm2_5_mean=target,
            **dict(zip(FEATURES, row)),
        )
        for offset, (row, target) in enumerate(zip(features, targets))
    ]


def test_station_models_match_reference(spark, any_dir, days):
    expected = [
        (station_id, (~station_days.is_holiday).sum(), *model)
        for station_id, model, station_days in iter_scored_stations(days)
    ]
    assert_rows_equal(plans.pm_weather_model(spark, any_dir), expected)


def test_underdetermined_fit_returns_minimum_norm_coefficients(spark, tables):
    data_dir = tables(
        daily_archive=[
            day
            for key in range(120)
            for day in generate_synthetic_days(key % 6 + 1, key, noise=5)
        ]
    )
    stations = iter_scored_stations(
        filter_complete_days(run_reference_query("archive_days", data_dir))
    )
    assert_rows_equal(
        plans.pm_weather_model(spark, data_dir),
        [(key, len(group), *model) for key, model, group in stations],
    )


def test_saved_coefficients_predict_held_out_days(spark, tables, output_dir):
    daily_rows = generate_synthetic_days(366)
    plans.pm_weather_model(spark, tables(daily_archive=daily_rows[:100]), output_dir)
    coefficients_df = spark.read.parquet(f"{output_dir}/pm_weather_model/coefficients")
    scored = to_pandas(
        score_days(
            read_archive(spark, tables(daily_archive=daily_rows[100:])), coefficients_df
        )
    )
    np.testing.assert_allclose(scored.predicted, scored.pm2_5_mean, atol=1e-8)


def test_holiday_effects_match_reference(spark, any_dir, days):
    assert_frames_equal(
        plans.holiday_effect_analysis(spark, any_dir),
        expected_holiday_effects(days),
        TOLERANCE,
    )


def test_recovers_injected_holiday_effect_and_writes_series(spark, tables, output_dir):
    holiday = Period(date(2024, 6, 10), date(2024, 6, 12))
    analysis_period = Period(date(2024, 6, 1), date(2024, 6, 30))
    daily_rows = generate_synthetic_days(366)
    for day in daily_rows:
        day[TARGET] -= 5 * (holiday.first <= day["obs_date"] <= holiday.last)
    actual_df = plans.holiday_effect_analysis(
        spark, tables(daily_archive=daily_rows), output_dir, holiday, analysis_period
    )
    assert_rows_equal(actual_df, [(1, 363, -0.4, 30, 15 / 30, 3, 5.0)])
    series = read_csv_rows(output_dir, "holiday_effect_analysis/series")
    assert [row["obs_date"] for row in series] == [
        f"2024-06-{day:02}" for day in range(1, 31)
    ]


def test_counterfactual_matches_reference(spark, any_dir, days):
    scored = (
        pd.concat(group for *_, group in iter_scored_stations(days))
        .query("is_analysed")
        .rename(columns={TARGET: "actual"})
    )
    actual_df = plans.holiday_counterfactual(spark, any_dir)
    assert_frames_equal(actual_df, scored[actual_df.columns], TOLERANCE)


def test_pooled_model_matches_reference(spark, any_dir, days):
    model = fit(days[~days.is_holiday])
    train_days = score(days[~days.is_holiday], model)
    holiday_days = score(days[days.is_holiday], model)
    r_squared = 1 - train_days.excess.var() / train_days[TARGET].var()
    expected = (
        train_days.station_id.nunique(),
        len(train_days),
        *model,
        r_squared,
        holiday_days.excess.mean(),
    )
    assert_rows_equal(plans.pooled_pm_model(spark, any_dir), [expected])


def test_calendar_effects_match_reference(spark, any_dir, days):
    holidays = connect_duckdb(any_dir).sql("FROM holidays").fetchall()
    is_holiday = np.any(
        [days.obs_date.between(start, end) for *_, start, end in holidays], axis=0
    )
    expected = [
        (
            station_id,
            holiday_id,
            name,
            len(holiday_days),
            *holiday_days[[TARGET, "predicted", "excess"]].mean(),
        )
        for station_id, _, station_days in iter_scored_stations(
            days.assign(is_holiday=is_holiday)
        )
        for holiday_id, name, start, end in holidays
        if len(holiday_days := station_days[station_days.obs_date.between(start, end)])
    ]
    assert_rows_equal(plans.holiday_calendar_effects(spark, any_dir), expected)


def test_placebo_weeks_match_reference(spark, any_dir, days):
    expected = []
    for station_id, _, station_days in iter_scored_stations(days):
        non_holiday_excess = (
            station_days[~station_days.is_holiday]
            .set_index("obs_date")
            .excess.to_dict()
        )
        if len(non_holiday_excess) >= 30 and station_days.is_holiday.any():
            effect = station_days.excess[station_days.is_holiday].mean()
            weeks = [
                [non_holiday_excess.get(start + offset * DAY) for offset in range(7)]
                for start in non_holiday_excess
            ]
            placebo_effects = [np.mean(week) for week in weeks if None not in week]
            num_extreme = sum(
                round(placebo, 6) >= round(effect, 6) for placebo in placebo_effects
            )
            expected.append(
                (
                    station_id,
                    effect,
                    len(placebo_effects),
                    num_extreme,
                    (num_extreme + 1) / (len(placebo_effects) + 1),
                )
            )
    assert_rows_equal(plans.holiday_placebo_test(spark, any_dir), expected)


def test_cross_validation_matches_reference(spark, any_dir, days):
    expected = []
    for station_id, station_days in days[~days.is_holiday].groupby("station_id"):
        for month, test_days in station_days.groupby("month_start"):
            train_days = station_days.drop(test_days.index)
            if len(train_days) >= 30:
                errors = score(test_days, fit(train_days)).excess
                baseline_mae = (
                    (test_days[TARGET] - train_days[TARGET].mean()).abs().mean()
                )
                metrics = errors.abs().mean(), np.sqrt((errors**2).mean()), baseline_mae
                expected.append(
                    (station_id, month, len(train_days), len(test_days), *metrics)
                )
    assert_rows_equal(plans.pm_model_cross_validation(spark, any_dir), expected)


def test_robust_models_minimise_huber_loss(spark, any_dir, days):
    models = to_pandas(plans.robust_pm_model(spark, any_dir)).set_index("station_id")
    train_sets = {
        key: group
        for key, group in days[~days.is_holiday].groupby("station_id")
        if len(group) >= 30
    }
    assert models.train_days.to_dict() == {
        key: len(group) for key, group in train_sets.items()
    }
    for station_id, train_days in train_sets.items():
        excess = score(
            train_days,
            models.loc[
                station_id, ["intercept", *COEFFICIENT_COLUMNS.values()]
            ].to_numpy(),
        ).excess
        loss = np.where(
            excess.abs() <= 10, excess**2 / 2, 10 * (excess.abs() - 5)
        ).mean()
        assert loss == pytest.approx(models.mean_loss[station_id])
        # The Huber loss is convex, so a zero gradient implies a global minimum.
        design_matrix = (
            train_days[list(FEATURES)] - train_days[list(FEATURES)].mean()
        ).assign(constant=1)
        np.testing.assert_allclose(
            design_matrix.T @ excess.clip(-10, 10) / len(train_days), 0, atol=1e-5
        )


def test_province_levels_match_penalised_least_squares(spark, any_dir):
    expected = []
    for province, province_days in run_reference_query(
        "province_days", any_dir
    ).groupby("province"):
        date_dummies = pd.get_dummies(province_days.obs_date)
        station_dummies = pd.get_dummies(province_days.station_id)
        num_stations = station_dummies.shape[1]
        design_matrix = np.block(
            [
                [date_dummies.to_numpy(), station_dummies.to_numpy()],
                [np.zeros((num_stations, date_dummies.shape[1])), np.eye(num_stations)],
            ]
        )
        levels = np.linalg.lstsq(
            design_matrix, [*province_days[TARGET], *np.zeros(num_stations)]
        )[0]
        unadjusted = province_days.groupby("obs_date")[TARGET].agg(["size", "mean"])
        expected += [
            (province, *row, level)
            for row, level in zip(unadjusted.itertuples(), levels)
        ]
    assert_rows_equal(plans.adjusted_province_pm(spark, any_dir), expected)


def test_estimate_area_levels_raises_if_not_converged(spark, awkward_dir):
    daily_df = (
        read_archive(spark, awkward_dir)
        .where("pm2_5_mean IS NOT NULL")
        .selectExpr("*", "'all' AS province")
    )
    with pytest.raises(ArithmeticError, match="converge"):
        estimate_area_levels(daily_df, "province", TARGET, max_steps=1)
