"""Hourly demand forecast: calendar features, chronological split, boosted trees, error reports.

The series is departures per clock hour, so it is bounded by the length of
the history (about 8,800 rows per year) however many trips there are: the
distributed work is the aggregation of the trip log, and the model is fitted on
the small aggregate (see :mod:`rodada.operators.boosting`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rodada.functions.timefn import calendar_columns
from rodada.operators.counting import top_k
from rodada.operators.boosting import fit_series, importances, predict_series
from rodada.operators.forecast import PRESETS, rmse, time_split
from rodada.operators.stats import box_stats
from rodada.plans.common import write_table
from rodada.plans.trips import HOURLY_DEMAND_SERIES_SQL, hourly_demand_series
from rodada.session import checkpoint_dir

FEATURES = ["dayofyear", "hour", "dayofweek", "quarter", "month", "year"]
CALENDAR = ["hour", "dayofweek", "quarter", "month", "year", "dayofyear", "dayofmonth", "weekofyear", "date"]
# Split bounds (ISO dates): validation from VALID_START, test from TEST_START.
VALID_START = "2023-12-02"
TEST_START = "2024-01-01"
# The second model learns from 2023 alone and foresees the series from December on.
RETRAIN_START, RETRAIN_VALID_START, RETRAIN_TEST_START = "2023-01-01", "2023-11-01", "2023-12-01"

_MODELS: dict[tuple, DataFrame] = {}


def with_calendar(series: DataFrame) -> DataFrame:
    cal = calendar_columns("ts")
    return series.withColumns({name: cal[name].cast("int") if name != "date" else cal[name] for name in CALENDAR})


def demand_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar features of every hour of the demand series (Monday = 0, ISO weeks)."""
    return with_calendar(hourly_demand_series(spark, data_dir)).select(
        "ts", F.col("n_trips").cast("bigint"), *CALENDAR
    )


def demand_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How hourly departures spread at each hour of the day and in each month of the year."""
    calendar = calendar_columns("ts")
    series = hourly_demand_series(spark, data_dir).select(
        F.explode(F.array(*(F.struct(F.lit(name).alias("feature"), calendar[name].cast("int").alias("value")) for name in ("hour", "month")))).alias("at"),
        "n_trips",
    )
    stats = box_stats(series, "n_trips", "at")
    return stats.select("at.feature", "at.value", *(c for c in stats.columns if c != "at"))


DEMAND_BOX_STATS_SQL = f"""
WITH series AS ({HOURLY_DEMAND_SERIES_SQL}),
v AS (
  SELECT 'hour' AS feature, CAST(hour(ts) AS INTEGER) AS value, n_trips AS v FROM series
  UNION ALL SELECT 'month', CAST(month(ts) AS INTEGER), n_trips FROM series
),
q AS (
  SELECT feature, value, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
         quantile_cont(v, 0.75) AS q3 FROM v GROUP BY ALL
)
SELECT feature, value, n, q1, median, q3,
       least(q1, min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       greatest(q3, max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM v JOIN q USING (feature, value) GROUP BY feature, value, n, q1, median, q3
"""


def split_label(ts: str = "ts"):
    """``train`` before the validation start, ``valid`` until the test start, ``test`` after."""
    return time_split(ts, train_end=TEST_START, valid_start=VALID_START)


def demand_time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hour of the demand series labelled train, valid or test by the fixed date bounds."""
    return hourly_demand_series(spark, data_dir).select("ts", F.col("n_trips").cast("bigint"), split_label().alias("split"))


def _prepared(series: DataFrame, split: Column) -> DataFrame:
    return with_calendar(series).withColumns({"n_trips": F.col("n_trips").cast("bigint"), "split": split, "series": F.lit("all")})


def fit_forecaster(prepared: DataFrame, preset: str = "shallow") -> DataFrame:
    """Squared-error boosted trees, one row a round; training stops when the validation hours gain nothing for long."""
    checkpoint_dir(prepared.sparkSession)
    return fit_series(prepared, "series", FEATURES, "n_trips", "split", PRESETS[preset]).checkpoint()


def demand_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The fitted forecaster and the hourly series with features and split.

    Reports on the same series share one model: what the series holds names the model, so new
    trips always lead to a new one. Both are small tables in the checkpoint folder.
    """
    checkpoint_dir(spark)
    prepared = _prepared(hourly_demand_series(spark, data_dir), split_label()).checkpoint()
    key = (spark.sparkContext.applicationId, *prepared.agg(F.count("*"), F.bit_xor(F.xxhash64("ts", "n_trips"))).first())
    if key not in _MODELS:
        _MODELS[key] = fit_forecaster(prepared)
    return _MODELS[key], prepared


def forecast(model: DataFrame, prepared: DataFrame) -> DataFrame:
    """``ts``, ``n_trips``, ``prediction`` for every test hour."""
    return predict_series(prepared.where("split = 'test'"), model, "series", FEATURES).select("ts", "n_trips", "prediction")


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast of departures for every test hour (from 2024-01-01), beside the actual count."""
    return forecast(*demand_model(spark, data_dir))


def demand_retrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series from 2023 on beside a forecast of its hours from December, learnt from that year alone with deep trees."""
    checkpoint_dir(spark)
    split = time_split("ts", train_end=RETRAIN_TEST_START, train_start=RETRAIN_START, valid_start=RETRAIN_VALID_START)
    prepared = _prepared(hourly_demand_series(spark, data_dir), split).where("split IS NOT NULL").checkpoint()
    foreseen = forecast(fit_forecaster(prepared, "deep"), prepared).select("ts", "prediction")
    return prepared.join(foreseen, "ts", "left").select("ts", "split", "n_trips", "prediction")


def run_demand_forecast(
    spark: SparkSession, data_dir: str, model_path: str, output: str, mode: str = "errorifexists"
) -> None:
    """Fit, save the model's trees, and write the series with predictions joined by hour.

    An existing model or table is replaced only with ``mode="overwrite"``.
    """
    model, prepared = demand_model(spark, data_dir)
    write_table(model.where("kept"), model_path, mode=mode)
    joined = prepared.select("ts", "n_trips", "split").join(forecast(model, prepared).select("ts", "prediction"), "ts", "left")
    write_table(joined.withColumn("date", F.to_date("ts")), output, ["date"], mode)


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-hour RMSE of the forecast and of always predicting the training mean."""
    model, prepared = demand_model(spark, data_dir)
    mean = prepared.where("split <> 'test'").select(F.avg("n_trips")).scalar()
    preds = forecast(model, prepared).withColumn("_mean", mean)
    return preds.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_test"),
        rmse(preds, "n_trips", "prediction").alias("rmse"),
        rmse(preds, "n_trips", "_mean").alias("baseline_rmse"),
    )


def forecast_worst_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten test days with the largest mean absolute hourly error."""
    preds = demand_forecast(spark, data_dir)
    days = preds.groupBy(F.to_date("ts").alias("date")).agg(
        F.avg(F.abs(F.col("n_trips") - F.col("prediction"))).alias("mean_abs_error"),
        F.count(F.lit(1)).cast("bigint").alias("n_hours"),
    )
    ranked = top_k(days, [F.col("mean_abs_error").desc(), F.col("date").asc()], 10)
    return ranked.select("rank", "date", "mean_abs_error", "n_hours")


def forecast_training_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation RMSE after each boosting round (0: the mean alone), with the best round marked."""
    model, _ = demand_model(spark, data_dir)
    best = model.where("kept").select(F.max("round")).scalar()
    return model.select("round", "train_rmse", "valid_rmse", (F.col("round") == best).alias("is_best"))


def forecast_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised importance of each calendar feature in the fitted forecaster, largest first."""
    model, _ = demand_model(spark, data_dir)
    ranked = top_k(importances(model, FEATURES), [F.col("importance").desc(), F.col("feature").asc()], len(FEATURES))
    return ranked.select("rank", "feature", "importance")
