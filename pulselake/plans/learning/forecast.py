"""Forecast a repository's star count on its next observed day.

A linear model over a few growth features predicts the change in ``ln(1 + stars)``. It minimises absolute
error, so that outliers such as viral days don't bias every forecast upwards.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    expm1,
    expr,
    first,
    greatest,
    lag,
    lit,
    unix_date,
    when,
)

from pulselake.functions.times import DAY_US, day_of, epoch_micros
from pulselake.operators.filters import filter_not_null
from pulselake.session import materialize
from pulselake.sources.inputs import OBSERVATIONS

# Growth features. ``gap`` is the number of days from the previous observation to noon of the forecast day.
FEATURES = {
    "bias": "1D",
    "youth": "ln(1 + gap / days_known)",
    "recent_pace": "nvl(ln(1 + gap * recent_rate / (1D + previous_stars)), 0)",
    "overall_pace": "ln(1 + gap * greatest(previous_stars - first_stars, 0) / days_known / (1D + previous_stars))",
    "no_pace_yet": "IF(recent_rate IS NULL, ln(1 + gap), 0)",
}

_FITTING_PASSES = 3
_MIN_RESIDUAL = 0.01
_RIDGE_PENALTY = 1e-3
# Natural log of the maximum bigint. Clamping to it keeps every forecast finite.
_MAX_LOG_STARS = 43.7


def build_growth_examples(observations: DataFrame) -> DataFrame:
    """Build the ``growth`` target and features for each repository-day with history. Features use prior days only."""
    daily = (
        filter_not_null(observations, "repo_id", "_insert_time")
        .filter("stars >= 0")
        .groupBy("repo_id", day_of("_insert_time").alias("stat_date"))
        .agg(
            F.max("stars").alias("actual_stars"),
            F.min("stars").alias("lowest_stars"),
            (epoch_micros(F.max("_insert_time")) / DAY_US).alias("last_seen"),
        )
    )
    window = Window.partitionBy("repo_id").orderBy("stat_date")
    star_lags, time_lags = (
        [lag(name, n).over(window) for n in (1, 2)]
        for name in ("actual_stars", "last_seen")
    )
    recent_gain = when(
        star_lags[1].isNotNull(), greatest(star_lags[0] - star_lags[1], lit(0))
    )
    lagged = daily.withColumns(
        {
            "previous_date": lag("stat_date").over(window),
            "previous_stars": star_lags[0],
            "gap": unix_date("stat_date") + 0.5 - time_lags[0],
            "recent_rate": recent_gain
            / greatest(time_lags[0] - time_lags[1], lit(0.25)),
            "first_date": first("stat_date").over(window),
            "first_stars": first("lowest_stars").over(window),
        }
    )
    return (
        filter_not_null(lagged, "previous_date")
        .withColumn("days_known", datediff("previous_date", "first_date") + 1)
        .selectExpr(
            "repo_id",
            "stat_date",
            "previous_date",
            "previous_stars",
            "actual_stars",
            "log1p(actual_stars) - log1p(previous_stars) AS growth",
            *(f"{sql} AS {name}" for name, sql in FEATURES.items()),
        )
    )


def _predicted_growth_sql(weights: Sequence[float]) -> str:
    return " + ".join(
        f"double('{weight}') * {name}"
        for weight, name in zip(weights, FEATURES, strict=True)
    )


def fit_growth_model(examples: DataFrame) -> list[float]:
    """Fit feature weights by iteratively reweighted least squares. All weights are 0 for empty input.

    Each iteration runs one aggregation to collect the normal equations, a few dozen values regardless of data size.
    """
    sample_weight_sql = "1D"
    for _ in range(_FITTING_PASSES):
        sum_exprs = [
            f"nvl(sum(importance * {a} * {b}), 0)"
            for a in FEATURES
            for b in (*FEATURES, "growth")
        ]
        sums = (
            examples.withColumn("importance", expr(sample_weight_sql))
            .selectExpr(*sum_exprs)
            .first()
        )
        equations = np.reshape(sums, (len(FEATURES), -1))
        weights = np.linalg.solve(
            equations[:, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)), equations[:, -1]
        ).tolist()
        sample_weight_sql = f"1 / greatest(abs(growth - ({_predicted_growth_sql(weights)})), {_MIN_RESIDUAL}D)"
    return weights


def forecast_stars(examples: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Score the examples, adding ``predicted_stars`` rounded to two decimal places."""
    log_stars = f"least(greatest(log1p(previous_stars) + {_predicted_growth_sql(weights)}, 0), {_MAX_LOG_STARS}D)"
    return examples.withColumn(
        "predicted_stars", F.round(expm1(expr(log_stars)), 2)
    ).drop("growth", *FEATURES)


def star_count_forecast(
    spark: SparkSession, data_dir: str, train_before: date = date(2026, 6, 15)
) -> DataFrame:
    """Train on the days before ``train_before``, and forecast stars for every repository-day from that date on.

    Returns one row per repository-day with prior history, with the previous, actual and predicted star counts. To
    avoid leakage, a forecast uses no data from its own day or later.
    """
    examples = materialize(build_growth_examples(OBSERVATIONS.read(spark, data_dir)))
    is_training = col("stat_date") < lit(train_before)
    return forecast_stars(
        examples.filter(~is_training), fit_growth_model(examples.filter(is_training))
    )
