"""Tests for the models, using held-out data and injected faults and outages."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from tailwater.functions.times import DAY, HOUR, instant, utc
from tailwater.models import behaviour, duration, faults, next_day, peers, unseen
from tailwater.operators.periods import state_intervals
from tailwater.operators.reports import split_at_midnight
from tailwater.queries import models
from tailwater.queries.inputs import AS_OF, Inputs
from tailwater.queries.models import TRAIN_BEFORE
from tailwater.schemas import MONITOR_KEY, STATES
from tailwater.session import materialize
from tailwater.sources.tables import create_local_df
from tests.building import (
    POSITION_SCHEMA,
    WEST,
    ago,
    make_alert_row,
    make_status_row,
    rows_of,
    table,
)

CHANGE_AT = utc("2023-12-10")


def frame(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_next_day_predictions_meet_auc_threshold_without_data_leakage(
    spark, medium_tables
):
    predictions = frame(models.predict_next_day_discharge(spark, medium_tables))
    assert set(predictions.groupby(MONITOR_KEY).size()) == {91}
    ranks = predictions.probability.rank()[predictions.started]
    n_started = predictions.started.sum()
    assert (ranks.mean() - (n_started + 1) / 2) / (len(predictions) - n_started) > 0.66

    truncated_df = (
        Inputs(spark, medium_tables).alerts().where(f"ts < {instant(CHANGE_AT)}")
    )
    truncated_predictions = frame(
        next_day.predict_next_day(truncated_df.repartition(3), TRAIN_BEFORE, AS_OF)
    )
    merged = predictions.merge(truncated_predictions, on=[*MONITOR_KEY, "utc_day"])
    is_equal = merged.probability_x == merged.probability_y
    is_after_cutoff = merged.utc_day > CHANGE_AT.date()
    assert is_equal[~is_after_cutoff].all() and not is_equal[is_after_cutoff].all()


def test_duration_predictions_beat_median_baseline_without_data_leakage(
    spark, medium_tables
):
    inputs = Inputs(spark, medium_tables)
    predictions = frame(models.predict_discharge_duration(spark, medium_tables))
    train_df = inputs.periods("discharging").where(f"stop_ts < {instant(TRAIN_BEFORE)}")
    log_actual = np.log1p(predictions.duration_min)
    median = frame(train_df).duration_min.median()
    log_mae = (log_actual - np.log1p(predictions.predicted_min)).abs().mean()
    assert log_mae < 0.5 * (log_actual - np.log1p(median)).abs().mean()

    extended_df = state_intervals(inputs.alerts(), CHANGE_AT).selectExpr(
        "* EXCEPT (stop_ts)", f"coalesce(stop_ts, {instant(AS_OF)}) AS stop_ts"
    )
    merged = predictions.merge(
        frame(duration.predict_durations(extended_df, TRAIN_BEFORE)), on="seq"
    )
    assert (merged.duration_min_x != merged.duration_min_y).any()
    np.testing.assert_allclose(
        merged.predicted_min_x, merged.predicted_min_y, rtol=1e-9
    )


def test_clustering_converges_with_low_within_cluster_variance(spark, medium_tables):
    monitors = frame(models.cluster_monitor_behaviour(spark, medium_tables))
    log_features = np.log1p(monitors[list(behaviour.CLUSTER_FEATURES)])
    features = (log_features - log_features.mean()) / log_features.std()
    centroids = features.groupby(monitors.cluster_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == monitors.cluster_no).mean() >= 0.98
    inertia = squared_distances[np.arange(len(monitors)), monitors.cluster_no].sum()
    assert inertia <= 0.5 * (features**2).to_numpy().sum()


def test_five_distinct_monitor_profiles_produce_five_clusters(spark):
    spans = [("a", f"m{n}", "discharging", 0, HOUR * min(n + 1, 5)) for n in range(40)]
    schema = (
        "provider string, monitor_id string, state string, start bigint, stop bigint"
    )
    clustered_df = behaviour.cluster_monitors(create_local_df(spark, spans, schema))
    assert rows_of(clustered_df.groupBy("cluster_no").count(), "count") == [
        (1,)
    ] * 4 + [(36,)]


def test_empty_cluster_is_reseeded_at_farthest_point(spark):
    points_df = create_local_df(
        spark, [([x],) for x in (0, 1, 5, 20)], "point array<double>"
    )
    assert sorted(
        behaviour.reseed_empty_clusters(points_df, [[1.0], [99.0], [-99.0]], 3)
    ) == [[1], [5], [20]]


def test_peer_weight_shifts_to_grid_square_as_monitor_count_grows(spark):
    group_sizes = (1, 19, 20, 21)
    position_rows = [
        ("a", f"{n} {i}", n * 1e4, 1) for n in group_sizes for i in range(n)
    ]
    positions_df = create_local_df(spark, position_rows, POSITION_SCHEMA)
    groups_df = peers.explode_peer_groups(
        peers.with_peer_groups(positions_df.select(*MONITOR_KEY), positions_df)
    )
    weights = rows_of(groups_df.where("area = '*'").select("weight").distinct())
    assert [weight for (weight,) in weights] == pytest.approx(
        [20 / 40, 20 / 39, 20 / 38, 1]
    )


def test_unobserved_discharge_estimates_recover_held_out_days(spark, medium_tables):
    inputs = Inputs(spark, medium_tables)
    daily_df = materialize(split_at_midnight(inputs.spans(*STATES)))
    is_held_out = "pmod(hash(provider, monitor_id, day), 20) = 0"
    held_out_df = daily_df.where(is_held_out).selectExpr(
        *MONITOR_KEY,
        "-day AS seq",
        f"IF(state = 'discharging', stop - start, 0) / {HOUR} AS hours",
    )
    outages_df = held_out_df.selectExpr(
        *MONITOR_KEY, "seq", "'offline'", "-seq", f"{DAY} - seq"
    ).distinct()
    timeline_df = daily_df.where(f"NOT {is_held_out}").drop("day").union(outages_df)

    estimates = frame(
        unseen.estimate_unobserved_discharge(timeline_df, inputs.positions())
    )
    assert estimates.unseen_hours.between(0, estimates.outage_hours).all()
    merged = estimates.merge(
        frame(held_out_df).groupby([*MONITOR_KEY, "seq"], as_index=False).sum()
    )
    assert merged.unseen_hours.sum() == pytest.approx(merged.hours.sum(), rel=0.15)
    peer_mse, baseline_mse = (
        ((merged[c] - merged.hours) ** 2).mean()
        for c in ("unseen_hours", "usual_hours")
    )
    assert peer_mse < 0.95 * baseline_mse


def test_classifies_injected_faults_without_flagging_healthy_monitors(spark):
    names = [f"sound {n}" for n in range(8)] + [
        "dead",
        "stuck",
        "frozen feed",
        "chattering",
        "far",
    ]
    events = []
    for name in [*names, "nowhere"]:
        for days in range(2, 200, 4):
            if name == "dead" and days < 80:
                continue
            for repeat in range(30 if name == "chattering" else 1):
                events.append((ago(days=days, minutes=-20 * repeat), "start", name))
                if name != "stuck" or days > 2:
                    events.append(
                        (ago(days=days, minutes=-20 * repeat - 10), "stop", name)
                    )
    alerts_df = table(
        spark,
        "monitor_alerts",
        [make_alert_row(seq, *event) for seq, event in enumerate(events)],
    )
    status_rows = [
        make_status_row(
            name,
            i % 12,
            "discharging" if name in ("stuck", "frozen feed") else "idle",
            poll=ago(hours=hours),
            east_m={"far": 90_000, "nowhere": -2 * WEST}.get(name, 0),
        )
        for i, name in enumerate([*names, "nowhere"])
        for hours in range(12)
    ]
    scores_df = faults.score_monitors(
        alerts_df, table(spark, "monitor_status", status_rows), AS_OF
    )
    assert dict(rows_of(scores_df, "monitor_id", "likely_fault")) == dict.fromkeys(
        names
    ) | {
        "dead": "dead",
        "stuck": "stuck",
        "frozen feed": "stuck",
        "chattering": "chattering",
        "far": "misplaced",
        "nowhere": "misplaced",
    }


@pytest.mark.parametrize(
    "query",
    [
        models.predict_next_day_discharge,
        models.predict_discharge_duration,
        models.cluster_monitor_behaviour,
        models.score_faulty_monitors,
        models.estimate_unseen_discharge,
    ],
)
def test_models_handle_edge_case_and_empty_inputs(
    spark, awkward_tables, empty_tables, query
):
    values = frame(query(spark, awkward_tables)).select_dtypes("number").to_numpy()
    assert values.size and np.isfinite(values).all() and (values >= 0).all()
    assert query(spark, empty_tables).isEmpty()
