"""Physical plans stay in the JVM, avoid Cartesian products and prune scans."""

import pytest

from jobs import job

LAZY_JOBS = [
    "user_activity_bitmask", "user_browser_bitmask", "active_user_counts",
    "user_retention_by_cohort", "metric_array_length_profile", "metric_array_slot_sums",
    "metric_array_daily_totals", "metric_array_reconcile", "host_monthly_hits",
    "host_daily_visitors", "actor_quality_transitions", "actor_career_summary",
    "game_details_dedup", "web_events_dedup", "devices_dedup", "player_season_stats",
    "team_season_records", "home_win_rate_by_season", "top_scorers_by_season",
    "graph_edge_integrity", "key_violations", "domain_violations", "source_null_profile",
    "approx_host_daily_visitors", "approx_monthly_active_users",
    "approx_user_daily_hits_quantiles", "approx_top_hosts_per_day",
]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct",
             "BroadcastNestedLoopJoin", "FlatMapGroupsInPandas"]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_python_or_cartesian_step(spark, sf001, name):
    text = plan_text(job(name)(spark, sf001))
    for bad in FORBIDDEN:
        assert bad not in text, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, sf001):
    text = plan_text(job("user_activity_bitmask")(spark, sf001))
    assert "ReadSchema: struct<user_id:decimal(38,0),event_time:string>" in text


def test_partition_reads_prune_folders(spark, sf001, tmp_path):
    from cumulus.plans import actors
    root = str(tmp_path)
    actors.actors_backfill(spark, sf001, warehouse=root)
    snap = actors.actors_snapshot_at_year(spark, sf001, 2000, warehouse=root)
    files = snap.inputFiles()
    assert files and all("current_year=2000" in f for f in files)
