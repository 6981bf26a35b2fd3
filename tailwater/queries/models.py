"""Predictions and scores from models trained on the alert history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tailwater.functions.times import utc
from tailwater.models import behaviour, duration, faults, next_day, unseen
from tailwater.operators.periods import state_intervals
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.schemas import STATES

TRAIN_BEFORE = utc("2023-11-01 00:00")


def predict_next_day_discharge(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Return the discharge start probability and actual outcome per outfall and holdout day."""
    return next_day.predict_next_day(
        Inputs(spark, tables).alerts(), train_before, as_of
    )


def predict_discharge_duration(
    spark: SparkSession,
    tables: str,
    as_of: datetime = AS_OF,
    train_before: datetime = TRAIN_BEFORE,
) -> DataFrame:
    """Return each holdout discharge's actual duration and the prediction made at its start."""
    intervals = state_intervals(Inputs(spark, tables).alerts(), as_of)
    return duration.predict_durations(intervals, train_before)


def cluster_monitor_behaviour(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Group outfalls into five clusters by discharge behaviour and offline time."""
    return behaviour.cluster_monitors(
        Inputs(spark, tables, as_of).spans("discharging", "offline")
    )


def score_faulty_monitors(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Score each monitor for anomalies against its peers and history, and infer a likely fault."""
    inputs = Inputs(spark, tables)
    return faults.score_monitors(inputs.alerts(), inputs.status(), as_of)


def estimate_unseen_discharge(
    spark: SparkSession, tables: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the unobserved discharge hours during each outage."""
    inputs = Inputs(spark, tables, as_of)
    return unseen.estimate_unobserved_discharge(
        inputs.spans(*STATES), inputs.positions()
    )
