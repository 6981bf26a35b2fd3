"""Predict the probability that each outfall starts discharging on a given day.

The model is a logistic regression on features available by the end of the previous day: the
outfall's historical start frequency, days since its last start, and the previous day's start rate
for its provider and across all providers.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from tailwater.functions.columns import aliased_exprs
from tailwater.functions.times import DAY, epoch_day, to_micros
from tailwater.operators.periods import filter_usable_alerts
from tailwater.schemas import MONITOR_KEY
from tailwater.session import materialize, materialize_lookup

FEATURES = {
    "own_odds": "ln((n_days_started + 1) / (day - first_day - n_days_started + 9))",
    "days_dry": "ln(least(day - last_start_day, 4))",
    "provider_wetness": "ln(coalesce(provider_share, 0) + 0.05)",
    "overall_wetness": "ln(coalesce(overall_share, 0) + 0.05)",
}
# Training rows are binned at this resolution and counted, which bounds the solver's input size.
STEPS_PER_UNIT = 4


def predict_next_day(
    alerts: DataFrame, train_before: datetime, until: datetime
) -> DataFrame:
    """Return the outcome and start probability per monitor and day from ``train_before`` onward.

    Only monitors that logged an alert before the training cutoff are included.
    """
    first_day = to_micros(train_before) // DAY
    end_day = to_micros(until) // DAY
    daily_features = _build_daily_features(alerts, first_day, end_day)
    intercept, weights = _fit(daily_features.where(f"day < {first_day}"))
    log_odds = " + ".join(
        [f"{intercept}D", *(f"{w}D * {name}" for name, w in weights.items())]
    )
    return daily_features.where(f"day >= {first_day}").selectExpr(
        *MONITOR_KEY,
        "date_from_unix_date(day) AS utc_day",
        "started",
        f"1 / (1 + exp(-({log_odds}))) AS probability",
    )


def _build_daily_features(
    alerts: DataFrame, cutoff_day: int, end_day: int
) -> DataFrame:
    """Build the ``started`` label per monitor and day, with ``FEATURES`` from prior days only."""
    monitors = materialize(
        filter_usable_alerts(alerts)
        .selectExpr(*MONITOR_KEY, "kind", f"{epoch_day('unix_micros(ts)')} AS day")
        .where(f"day < {end_day}")
        .groupBy(*MONITOR_KEY, "day")
        .agg(*aliased_exprs(started="max(kind = 'start')"))
        .groupBy(*MONITOR_KEY)
        .agg(
            *aliased_exprs(
                first_day="min(day)",
                starts="sort_array(collect_list(IF(started, day, NULL)))",
            )
        )
        .where(f"first_day < {cutoff_day}")
    )
    # All days after one start, up to and including the next, have the same start history.
    monitor_days = (
        monitors.selectExpr(
            "*",
            f"posexplode(array_append(starts, {end_day})) AS (n_days_started, next)",
        )
        .selectExpr(
            "* EXCEPT (starts)", "get(starts, n_days_started - 1) AS last_start_day"
        )
        .selectExpr(
            "*",
            "explode(sequence(coalesce(last_start_day + 1, first_day), next)) AS day",
        )
        .where(f"day < {end_day}")
    )
    provider_rates, overall_rates = _previous_day_start_rates(monitors)
    return (
        monitor_days.join(provider_rates, ["provider", "day"], "left")
        .join(overall_rates, "day", "left")
        .select(*MONITOR_KEY, "day", *aliased_exprs(started="day = next", **FEATURES))
    )


def _previous_day_start_rates(monitors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the fraction of monitors with a start the previous day, per provider and overall."""
    monitor_counts = monitors.groupBy("provider").agg(
        *aliased_exprs(n_monitors="count(*)")
    )
    start_counts = materialize_lookup(
        monitors.selectExpr("provider", "explode(starts) AS yesterday")
        .groupBy("provider", *aliased_exprs(day="yesterday + 1"))
        .count()
        .join(monitor_counts, "provider")
    )
    overall_rates = start_counts.groupBy("day").agg(
        *aliased_exprs(overall_share=f"sum(count) / {monitors.count()}")
    )
    provider_rates = start_counts.selectExpr(
        "provider", "day", "count / n_monitors AS provider_share"
    )
    return provider_rates, materialize_lookup(overall_rates)


def _fit(train_df: DataFrame) -> tuple[float, dict[str, float]]:
    """Fit the intercept and weights, or return only a base-rate intercept if a class is missing."""
    binned_features = {
        name: f"rint({name} * {STEPS_PER_UNIT}) / {STEPS_PER_UNIT}" for name in FEATURES
    }
    bin_counts = train_df.groupBy(
        *aliased_exprs(label="double(started)", **binned_features)
    ).count()
    # A fixed row order makes the fit bitwise reproducible regardless of input partitioning.
    bin_counts = materialize(
        bin_counts.repartition(1).sortWithinPartitions(*bin_counts.columns)
    )
    n_started, n_days = (
        bin_counts.selectExpr("sum(label * count)", "sum(count)").fillna(0).first()
    )
    if n_started in (0, n_days):
        return math.log((n_started + 1) / (n_days - n_started + 1)), {}
    assembled = VectorAssembler(
        inputCols=list(FEATURES), outputCol="features"
    ).transform(bin_counts)
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        assembled
    )
    return model.intercept, dict(
        zip(FEATURES, map(float, model.coefficients), strict=True)
    )
