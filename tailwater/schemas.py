"""Schemas of the stored tables, plus the key columns and constants shared by all jobs."""

TABLE_SCHEMAS = {
    "providers": "provider string, feed_layout string",
    "grid_meta": "provider string, x0 double, y0 double, cell_m int, n_rows int, n_cols int",
    "flow_cells": "provider string, r int, c int, direction int",
    "monitor_status": (
        "record_id bigint, provider string, monitor_id string, snapshot_ts timestamp, "
        "name string, permit string, x double, y double, state string, "
        "last_discharge_stop timestamp, landed_ts timestamp"
    ),
    "monitor_alerts": (
        "seq bigint, provider string, monitor_id string, ts timestamp, kind string, "
        "received_ts timestamp"
    ),
    "status_lines": "line_id bigint, provider string, snapshot_ts timestamp, payload string",
    "alert_pages": "page_id bigint, provider string, fetched_ts timestamp, payload string",
    "geo_collections": "collection_id bigint, provider string, payload string",
    "run_manifest": (
        "run_id bigint, provider string, product string, snapshot_ts timestamp, "
        "run_ts timestamp, n_rows bigint"
    ),
}

MONITOR_KEY = ["provider", "monitor_id"]
SNAPSHOT_KEY = ["provider", "snapshot_ts"]
NODE_KEY = ["provider", "node_id"]
STEM_KEY = ["provider", "stem"]
FEATURE_KEY = ["collection_id", "feature_idx"]

STATES = ("discharging", "idle", "offline")
ALERT_KINDS = ("start", "stop", "offline_start", "offline_stop")

# Map scenarios: active discharges only, or active discharges plus those of the last 48 hours.
CURRENT_SCENARIO = "excl_48hrs"
RECENT_SCENARIO = "incl_48hrs"
SCENARIOS = (RECENT_SCENARIO, CURRENT_SCENARIO)
LOOK_BACK_HOURS = 48

# Jobs enforce this limit because they hold a few values per provider in memory.
MAX_PROVIDERS = 10_000
