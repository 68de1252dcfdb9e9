"""Jobs that fit and validate weather models for PM2.5 and normalise PM2.5 for weather effects."""

from pyspark.sql import DataFrame, SparkSession

from hazeline.folders import checkpointed, resolve_job_dir
from hazeline.functions.localtime import month_start
from hazeline.functions.sql import array_of, to_columns
from hazeline.operators.cleaning import clean_readings, select_valid_values
from hazeline.operators.clustering import kmeans
from hazeline.operators.holidays import (
    COEFFICIENT_COLUMNS,
    FEATURES,
    HOLIDAY_PERIOD,
    COEFFICIENT_EXPRS,
    PREDICTION_EXPR,
    TARGET,
    Period,
    filter_complete_days,
    fit_station_models,
    filter_training_days,
)
from hazeline.operators.normalisation import normalise_for_weather
from hazeline.operators.regression import (
    fit_leave_one_fold_out,
    compute_moments,
    fit_from_moments,
)
from hazeline.operators.robust import fit_huber
from hazeline.rules import AIR, Limits, build_weather_feed
from hazeline.schema import DAY_KEY, STATION_KEY
from hazeline.sources.exports import write_csv, write_table
from hazeline.sources.tables import read_archive, read_holiday_dates, read_readings


def pm_weather_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    holiday: Period = HOLIDAY_PERIOD,
) -> DataFrame:
    """Regress each station's daily PM2.5 on rain, wind, temperature and pressure, excluding the holiday period.

    Writes the `coefficients` table, which `score_days` uses to predict later days.
    """
    models = fit_station_models(
        filter_training_days(read_archive(spark, data_dir), holiday)
    )
    coefficients = models.selectExpr(
        "station_id", "samples AS train_days", "intercept", *COEFFICIENT_EXPRS
    )
    return write_table(
        coefficients,
        f"{resolve_job_dir(spark, output_dir, 'pm_weather_model')}/coefficients",
    )


def score_days(daily: DataFrame, coefficients: DataFrame) -> DataFrame:
    """Add `predicted` PM2.5 from a coefficients table; null if the station has no model or a feature is missing."""
    models = coefficients.selectExpr(
        "station_id", "intercept", f"{array_of(COEFFICIENT_COLUMNS.values())} AS slopes"
    )
    return daily.join(models, "station_id", "left").selectExpr(
        *daily.columns, f"{PREDICTION_EXPR} AS predicted"
    )


def pooled_pm_model(
    spark: SparkSession, data_dir: str, holiday: Period = HOLIDAY_PERIOD
) -> DataFrame:
    """Fit a pooled weather model across all stations and estimate the network-wide holiday effect.

    The model is linear, so the mean holiday prediction equals the prediction at the holiday's feature means. This
    allows both to be computed in a single pass.
    """
    columns = (*FEATURES, TARGET)
    days = filter_complete_days(read_archive(spark, data_dir)).selectExpr(
        "*",
        *(
            f"if({holiday.covers()}, NULL, {name}) AS train_{name}"
            for name in ("station_id", *columns)
        ),
    )
    extra_aggs = [
        f"avg(if({holiday.covers()}, {name}, NULL)) AS {name}" for name in columns
    ]
    extra_aggs.append("count(DISTINCT train_station_id) AS station_count")
    model = fit_from_moments(
        compute_moments(
            days,
            [],
            [f"train_{name}" for name in FEATURES],
            f"train_{TARGET}",
            extra_aggs,
        )
    )
    effect_expr = f"{PREDICTION_EXPR} - {TARGET} AS holiday_effect"
    return model.selectExpr(
        "station_count",
        "samples AS train_days",
        "intercept",
        *COEFFICIENT_EXPRS,
        "r_squared",
        effect_expr,
    )


def pm_model_cross_validation(
    spark: SparkSession,
    data_dir: str,
    holiday: Period = HOLIDAY_PERIOD,
    min_train_days: int = 30,
) -> DataFrame:
    """Run leave-one-month-out cross-validation of each station's weather model against a training-mean baseline."""
    days = filter_training_days(read_archive(spark, data_dir), holiday).selectExpr(
        "*", f"{month_start()} AS month_start"
    )
    models = fit_leave_one_fold_out(days, STATION_KEY, "month_start", FEATURES, TARGET)
    return (
        days.join(
            models.filter(f"samples >= {min_train_days}"), ["station_id", "month_start"]
        )
        .selectExpr("*", f"{PREDICTION_EXPR} - {TARGET} AS error")
        .groupBy("station_id", "month_start", *to_columns("samples AS train_days"))
        .agg(
            *to_columns(
                "count(*) AS test_days",
                "avg(abs(error)) AS mae",
                "sqrt(avg(error * error)) AS rmse",
                f"avg(abs(target_mean - {TARGET})) AS baseline_mae",
            )
        )
    )


def robust_pm_model(
    spark: SparkSession,
    data_dir: str,
    holiday: Period = HOLIDAY_PERIOD,
    threshold: float = 10,
    min_train_days: int = 30,
) -> DataFrame:
    """Fit each station's weather model with Huber loss, downweighting days whose residual exceeds `threshold`."""
    models = fit_huber(
        filter_training_days(read_archive(spark, data_dir), holiday),
        FEATURES,
        TARGET,
        threshold,
    )
    columns = (
        "station_id",
        "samples AS train_days",
        "mean_loss",
        "intercept",
        *COEFFICIENT_EXPRS,
    )
    return models.filter(f"samples >= {min_train_days}").selectExpr(*columns)


def weather_regimes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regimes: int = 6,
    seed: int = 0,
) -> DataFrame:
    """Cluster station-days by weather with k-means, so that PM2.5 can be compared under similar conditions.

    Writes each regime's centroid in the original units, its size and its mean PM2.5 to `regimes`.
    """
    days = checkpointed(
        read_archive(spark, data_dir)
        .select(*DAY_KEY, *FEATURES, TARGET)
        .dropna(subset=FEATURES)
    )
    clustered = kmeans(days, FEATURES, regimes, seed).withColumnRenamed(
        "cluster", "regime"
    )
    mean_exprs = (f"avg({name}) AS {name}" for name in (*FEATURES, TARGET))
    profiles = clustered.groupBy("regime").agg(
        *to_columns("count(*) AS day_count", *mean_exprs)
    )
    write_csv(
        profiles, f"{resolve_job_dir(spark, output_dir, 'weather_regimes')}/regimes"
    )
    return clustered.select(*DAY_KEY, "regime", "distance", TARGET)


def weather_normalised_pm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove nonlinear weather effects from hourly PM2.5 to isolate the contribution of human activity."""
    feed = build_weather_feed(Limits(repair_pres=True))
    weather = clean_readings(read_readings(spark, data_dir, feed), feed)
    pm = select_valid_values(read_readings(spark, data_dir, AIR), AIR, "pm2_5")
    return normalise_for_weather(pm, weather, read_holiday_dates(spark, data_dir))
