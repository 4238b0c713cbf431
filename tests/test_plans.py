"""Physical plans: JVM-only expressions, filters at the scan, pruned columns."""

from __future__ import annotations

import pytest

from conftest import data_dir

from courtlog import reports

BATCH_REPORTS = [
    "top_teams", "avg_points_per_period", "best_period_per_team", "top_scorer", "high_scorer_share",
    "losses_per_team", "ingest_event_lines", "game_final_scores", "player_season_totals", "lead_changes",
    "scoring_runs", "team_standings", "line_score_pivot", "rejects_by_file", "event_versions",
    "read_staged_subtotals", "best_period_from_subtotals", "merge_feed_into_events",
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_REPORTS)
def test_no_python_in_batch_plans(spark, name):
    plan = plan_text(getattr(reports, name)(spark, data_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "ExistingRDD"):
        assert marker not in plan, f"{name}: {marker}"


def test_event_filters_reach_the_scan_and_columns_are_pruned(spark):
    plan = plan_text(reports.top_teams(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(eventid), IsNotNull(eventnum), IsNotNull(period), IsNotNull(game_id)" in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    for unused in ("player2_name", "player3_team_city", "scoremargin"):
        assert unused not in read_schema


def test_feed_lines_are_split_once(spark):
    plan = plan_text(reports.ingest_event_lines(spark, data_dir("sf0.001")))
    assert plan.count("regexp_extract_all") == 1
