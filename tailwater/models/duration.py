"""Predict the duration of a discharge at its start time.

Durations are approximately log-normal around a per-outfall mean. The model is a linear regression
of ln(1 + minutes) on the outfall's smoothed historical mean (``level``) and the log duration of its
previous discharge. Outfalls with no history fall back to the mean across outfalls.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import instant
from tailwater.operators.periods import DURATION_MIN
from tailwater.operators.sequences import Sequences, lag, preceding_sum
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize

# Weight of the global mean, in discharges, when smoothing each outfall's mean.
PRIOR_WEIGHT = 2


def predict_durations(intervals: DataFrame, train_before: datetime) -> DataFrame:
    """Return actual and predicted minutes for completed discharges from ``train_before`` onward.

    If no discharge ended before the cutoff, there is no training data and ``level`` is used as
    the prediction.
    """
    completed = materialize(
        intervals.where("state = 'discharging' AND stop_ts IS NOT NULL").select(
            *MONITOR_KEY,
            "seq",
            "start_ts",
            *aliased_exprs(
                duration_min=DURATION_MIN, trains=f"stop_ts < {instant(train_before)}"
            ),
        )
    ).selectExpr("*", "log1p(duration_min) AS label")
    global_mean, n_training = (
        completed.where("trains")
        .groupBy(*MONITOR_KEY)
        .agg(*aliased_exprs(level="avg(label)", n="count(*)"))
        .selectExpr("round(avg(level), 6)", "sum(n)")
        .fillna(0)
        .first()
    )
    prior = f"{PRIOR_WEIGHT * global_mean}D"
    discharges = materialize(
        Sequences.of(completed, MONITOR_KEY, ["start_ts", "seq"])
        .scan(_total=preceding_sum("label"), _n=preceding_sum("1"), _last=lag("label"))
        .derive(
            level=f"coalesce((_total + {prior}) / (_n + {PRIOR_WEIGHT}), {global_mean}D)",
            last_length=f"coalesce(_last, {global_mean}D)",
        )
        .rows()
    )
    prediction_expr = _fit(discharges.where("trains")) if n_training else "level"
    minutes_expr = f"expm1(greatest({prediction_expr}, 0))"
    return discharges.where(f"start_ts >= {instant(train_before)}").selectExpr(
        *MONITOR_KEY,
        "seq",
        "start_ts",
        "duration_min",
        f"{minutes_expr} AS predicted_min",
    )


def _fit(train_df: DataFrame) -> str:
    """Fit the linear regression and return it as a SQL expression."""
    features = ["level", "last_length"]
    assembled = VectorAssembler(inputCols=features, outputCol="features").transform(
        train_df
    )
    model = LinearRegression(regParam=1e-3, solver="normal").fit(assembled)
    terms = (
        f"{weight:.6f}D * {name}" for name, weight in zip(features, model.coefficients)
    )
    return " + ".join([f"{model.intercept:.6f}D", *terms])
