"""Ready-to-run reports over a folder of stored tables.

Each function takes a SparkSession and the folder holding ``game_events``,
``event_lines`` and ``subtotal_lines`` (one Parquet dataset each) and returns a
DataFrame. Reports over the event table use its valid rows; reports over the
live feed first build the current event log from the raw lines.

Reports that declare tables or run streams keep their files (table data,
stream checkpoints and sinks) in fresh folders under the session's
``spark.checkpoint.dir``, the shared folder of the cluster.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.plans import analyses, approx, boxscore, build_ups, calendar, changelog, events, flow, games, intervals, models, players, ratings, rosters, season, staged, stints
from courtlog.session import checkpoint_dir
from courtlog.sources import event_store, event_table, feed, tables
from courtlog.streaming import closed_games, feed_stream


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return events.valid_events(tables.read_game_events(spark, folder))


def _distinct_events(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events once each, however often a file was loaded."""
    return events.distinct_events(tables.read_game_events(spark, folder))


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return feed.current_log(tables.read_event_lines(spark, folder))


# --- the six season questions -------------------------------------------------

def top_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Five highest-scoring teams by final scores; ties at rank five give more rows."""
    return analyses.top_teams(_events(spark, folder))


def avg_points_per_period(spark: SparkSession, folder: str) -> DataFrame:
    """Average points of both teams per period, over games with a score in it."""
    return analyses.avg_points_per_period(_events(spark, folder))


def best_period_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's best quarter by points at the quarter-end clock (feed log)."""
    return analyses.best_period_per_team(_log(spark, folder))


def top_scorer(spark: SparkSession, folder: str) -> DataFrame:
    """Player name with the most points over the season (feed log)."""
    return analyses.top_scorer(_log(spark, folder))


def high_scorer_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of players who reached 40 points in some game (feed log)."""
    return analyses.high_scorer_share(_log(spark, folder))


def losses_per_team(spark: SparkSession, folder: str) -> DataFrame:
    """Games lost per team from each game's last whole-number margin (feed log)."""
    return analyses.losses_per_team(_log(spark, folder))


# --- tables behind them: event table -------------------------------------------

def team_totals_ranked(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.team_totals_ranked(_events(spark, folder))


def period_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analyses.period_totals(_events(spark, folder))


def game_teams(spark: SparkSession, folder: str) -> DataFrame:
    return games.game_teams(_events(spark, folder))


def game_final_scores(spark: SparkSession, folder: str) -> DataFrame:
    return games.game_final_scores(_events(spark, folder))


def last_score_per_period(spark: SparkSession, folder: str) -> DataFrame:
    return games.last_score_per_period(_events(spark, folder))


def period_points_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return games.period_points_per_game(_events(spark, folder))


def player_game_points(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_game_points(_events(spark, folder))


def player_season_totals(spark: SparkSession, folder: str) -> DataFrame:
    return players.player_season_totals(_events(spark, folder))


def assist_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return players.assist_pairs(events.distinct_events(tables.read_game_events(spark, folder)))


def clean_event_table(spark: SparkSession, folder: str) -> DataFrame:
    return events.clean_event_table(tables.read_game_events(spark, folder))


def shifted_row_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return events.shifted_row_quarantine(tables.read_game_events(spark, folder))


def eventid_order_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return events.eventid_order_conflicts(tables.read_game_events(spark, folder))


def id_name_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return events.id_name_conflicts(tables.read_game_events(spark, folder))


def scoring_plays(spark: SparkSession, folder: str) -> DataFrame:
    return events.scoring_plays(tables.read_game_events(spark, folder))


# --- tables behind them: feed log ----------------------------------------------

def ingest_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    return _log(spark, folder)


def period_end_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return games.period_end_deltas(_log(spark, folder))


def team_period_points(spark: SparkSession, folder: str) -> DataFrame:
    return games.team_period_points(_log(spark, folder))


def first_opposing_pair(spark: SparkSession, folder: str) -> DataFrame:
    return games.first_opposing_pair(_log(spark, folder))


def game_matchups(spark: SparkSession, folder: str) -> DataFrame:
    return games.game_matchups(_log(spark, folder))


def last_margin_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return games.last_margin_per_game(_log(spark, folder))


def game_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return games.game_outcomes(_log(spark, folder))


def latest_points_per_player_id(spark: SparkSession, folder: str) -> DataFrame:
    return players.latest_points_per_player_id(_log(spark, folder))


def high_scorer_games(spark: SparkSession, folder: str) -> DataFrame:
    return players.high_scorer_games(_log(spark, folder))


def distinct_participants(spark: SparkSession, folder: str) -> DataFrame:
    return players.distinct_participants(_log(spark, folder))


def clutch_scoring(spark: SparkSession, folder: str) -> DataFrame:
    return players.clutch_scoring(_log(spark, folder))


# --- feed quality ---------------------------------------------------------------

def rejects_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return feed.rejects_by_file(tables.read_event_lines(spark, folder))


def event_versions(spark: SparkSession, folder: str) -> DataFrame:
    return feed.event_versions(tables.read_event_lines(spark, folder))


def duplicate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return feed.duplicate_deliveries(tables.read_event_lines(spark, folder))


# --- season tables ------------------------------------------------------------------

def team_standings(spark: SparkSession, folder: str) -> DataFrame:
    return season.team_standings(_events(spark, folder))


def head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return season.head_to_head(_events(spark, folder))


def home_court_advantage(spark: SparkSession, folder: str) -> DataFrame:
    return season.home_court_advantage(_events(spark, folder))


def margin_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return season.margin_distribution(_events(spark, folder))


def line_score_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return season.line_score_pivot(_events(spark, folder))


def team_quarter_averages(spark: SparkSession, folder: str) -> DataFrame:
    return season.team_quarter_averages(_log(spark, folder))


# --- the calendar and box scores ---------------------------------------------------------

def _schedule(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_table(spark, folder, "game_schedule")


def game_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Which scheduled games never arrived, are unfinished or were not scheduled."""
    return calendar.game_delivery_audit(_schedule(spark, folder), tables.read_game_events(spark, folder), _log(spark, folder))


def rest_days_effect(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.rest_days_effect(_events(spark, folder), _schedule(spark, folder))


def team_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return calendar.team_streaks(_events(spark, folder), _schedule(spark, folder))


def player_box_scores(spark: SparkSession, folder: str) -> DataFrame:
    return boxscore.player_box_scores(_distinct_events(spark, folder))


def game_points_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Final scores against players' points; mismatching sides also go to a review table."""
    base = _scratch(spark, "points-reconciliation")
    boxscore.game_points_reconciliation(_events(spark, folder)).write.parquet(f"{base}/all")
    compared = spark.read.parquet(f"{base}/all")
    compared.where("status = 'mismatch'").write.parquet(f"{base}/review")
    return compared


# --- game flow ------------------------------------------------------------------------

def lead_changes(spark: SparkSession, folder: str) -> DataFrame:
    return flow.lead_changes(_log(spark, folder))


def largest_lead(spark: SparkSession, folder: str) -> DataFrame:
    return flow.largest_lead(_log(spark, folder))


def scoring_runs(spark: SparkSession, folder: str) -> DataFrame:
    return flow.scoring_runs(_log(spark, folder))


def comeback_wins(spark: SparkSession, folder: str) -> DataFrame:
    return flow.comeback_wins(_log(spark, folder))


def possession_segmentation(spark: SparkSession, folder: str) -> DataFrame:
    return flow.possession_segmentation(_distinct_events(spark, folder))


# --- ratings, sketches and models ----------------------------------------------------

def massey_team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.massey_team_ratings(spark, _events(spark, folder))


def team_strength_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.team_strength_pagerank(spark, _events(spark, folder))


def final_margin_regression(spark: SparkSession, folder: str) -> DataFrame:
    return ratings.final_margin_regression(_events(spark, folder))


def approx_distinct_players(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_players(_events(spark, folder))


def approx_team_points_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_team_points_quantiles(_events(spark, folder))


def approx_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_top_scorers(_events(spark, folder))


def approx_period_average_sample(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_period_average_sample(_events(spark, folder))


def win_probability_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.win_probability_model(_distinct_events(spark, folder))


def player_scoring_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.player_scoring_clusters(_distinct_events(spark, folder))


# --- staged subtotals and text reports ---------------------------------------------

def team_quarter_subtotals_export(spark: SparkSession, folder: str) -> DataFrame:
    return staged.team_quarter_subtotals(_log(spark, folder))


def player_subtotals_export(spark: SparkSession, folder: str) -> DataFrame:
    return staged.player_subtotals(_log(spark, folder))


def read_staged_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return staged.read_staged_subtotals(tables.read_subtotal_lines(spark, folder))


def best_period_from_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return staged.best_period_from_subtotals(tables.read_subtotal_lines(spark, folder))


def top_scorer_from_subtotals(spark: SparkSession, folder: str) -> DataFrame:
    return staged.top_scorer_from_subtotals(tables.read_subtotal_lines(spark, folder))


def incomplete_runs(spark: SparkSession, folder: str) -> DataFrame:
    return staged.incomplete_runs(tables.read_subtotal_lines(spark, folder))


def result_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """The best quarters and the top scorer as sentences, both from one parse of the feed."""
    path = _scratch(spark, "event-log")
    _log(spark, folder).write.parquet(path)
    return staged.result_text_report(spark.read.parquet(path))


def high_scorer_share_text(spark: SparkSession, folder: str) -> DataFrame:
    """The 40-point share as its three labelled result lines."""
    return staged.share_lines(high_scorer_share(spark, folder))


# --- the event table -------------------------------------------------------------------

def _scratch(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/courtlog-{name}-{uuid.uuid4().hex}"


def create_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Declare the empty event table (replacing an earlier declaration) and list its columns.

    The stored files' own schema must match the declared one, so that a drift
    between the two fails loudly.
    """
    columns = event_table.create_event_table(
        spark, "courtlog", _scratch(spark, "event-table"), replace=True
    )
    stored = tables.read_table(spark, folder, "game_events").schema
    declared = spark.table("courtlog.game_events").schema
    if [(f.name, f.dataType) for f in stored] != [(f.name, f.dataType) for f in declared]:
        raise ValueError("declared event table schema differs from the stored table")
    return columns


def load_events_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append every feed file's events to a freshly declared event table; per-file counts."""
    event_table.create_event_table(spark, "courtlog", _scratch(spark, "event-table"), table="loaded_events", replace=True)
    return event_table.load_events_append(
        spark,
        tables.read_event_lines(spark, folder),
        "courtlog.loaded_events",
        rejects_path=_scratch(spark, "rejects"),
        staging_path=_scratch(spark, "load-staging"),
    )


def merge_feed_into_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the feed into the stored events; the table ``upserted_events`` then holds the result."""
    merged = event_table.merge_feed_into_events(tables.read_game_events(spark, folder), _log(spark, folder))
    location = event_table.replace_table_data(spark, merged, "courtlog", "upserted_events", _scratch(spark, "upsert"))
    return spark.read.parquet(location)


def merge_feed_by_game_day(spark: SparkSession, folder: str) -> DataFrame:
    """Store the events by game day and merge the feed into them: per day, what came new or changed and whether it was rewritten."""
    root, table = _scratch(spark, "event-store"), f"courtlog.events_by_day_{uuid.uuid4().hex}"
    schedule = tables.read_table(spark, folder, "game_schedule")
    spark.sql("CREATE DATABASE IF NOT EXISTS courtlog")
    event_store.create_event_store(spark, table, tables.read_game_events(spark, folder), schedule, root)
    merged = event_store.merge_by_day(spark, table, _log(spark, folder), schedule, root)
    day = F.when(F.col("game_day") != event_store.NO_DAY, F.col("game_day")).cast("date")
    return merged.select(day.alias("game_date"), "games", "events", "new_events", "changed_events", "rewritten")


# --- live feed streams -----------------------------------------------------------------

def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.read_feed_stream(spark, tables.table_path(folder, "event_lines"))


def _run_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = _scratch(spark, name)
    return f"{base}/sink", f"{base}/checkpoint"


def live_scoreboard_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _run_dirs(spark, "scoreboard")
    return feed_stream.live_scoreboard(spark, _stream(spark, folder), sink, ckpt)


def player_points_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _run_dirs(spark, "player-points")
    return feed_stream.player_points(spark, _stream(spark, folder), sink, ckpt)


def standings_stream(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _run_dirs(spark, "standings")
    return feed_stream.standings(spark, _stream(spark, folder), sink, ckpt)


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    sink, ckpt = _run_dirs(spark, "feed-archive")
    return feed_stream.archive_lines(spark, _stream(spark, folder), sink, ckpt)


def feed_volume_windows(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.volume_windows(_archive(spark, folder))


def feed_sessions_per_game(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.feed_sessions(_archive(spark, folder))


def late_event_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return feed_stream.late_alerts(_archive(spark, folder))


def closed_game_results_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each game's result, published once when its feed has gone quiet."""
    return closed_games.closed_game_results(spark, _stream(spark, folder), _scratch(spark, "closed-games"))


# --- data-quality companions ---------------------------------------------------------

def skipped_lines_per_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per complete saved run: lines read, valid and skipped by the subtotal reader."""
    return staged.skipped_lines_per_run(tables.read_subtotal_lines(spark, folder))


def rejected_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected feed line (once per file and line number) with its reason."""
    return feed.rejected_lines(tables.read_event_lines(spark, folder))


# --- who played ------------------------------------------------------------------------

def similar_player_names(spark: SparkSession, folder: str) -> DataFrame:
    """Player names that differ by one or two characters."""
    return rosters.similar_player_names(tables.read_game_events(spark, folder))


def active_players_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated players seen in the last 1, 7 and 28 days, from saved daily sketches."""
    path = _scratch(spark, "player-sketches")
    rosters.daily_player_sketches(tables.read_game_events(spark, folder), tables.read_table(spark, folder, "game_schedule")).write.parquet(path)
    return rosters.active_players(spark.read.parquet(path))


def player_stints(spark: SparkSession, folder: str) -> DataFrame:
    """When each player was on the floor, with both teams' points meanwhile (feed log, parsed once)."""
    path = _scratch(spark, "event-log")
    _log(spark, folder).write.parquet(path)
    return stints.player_stints(spark.read.parquet(path))


# --- how points came about ---------------------------------------------------------------

def basket_build_ups(spark: SparkSession, folder: str) -> DataFrame:
    """Baskets after a steal or a rebound of the team's own miss."""
    return build_ups.basket_build_ups(_distinct_events(spark, folder))


def team_average_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Average points per game of each team with a 95% confidence interval."""
    return intervals.team_average_intervals(_events(spark, folder))


def player_totals_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """What each feed delivery changed in the players' season totals.

    Appends the changes to the table ``player_total_changes`` and writes the
    totals that follow from them to ``player_totals``, in a folder of this run.
    """
    base = _scratch(spark, "player-totals")
    changelog.player_totals_changes(tables.read_event_lines(spark, folder)).write.mode("append").parquet(f"{base}/player_total_changes")
    changes = spark.read.parquet(f"{base}/player_total_changes")
    changelog.season_totals(changes).write.parquet(f"{base}/player_totals")
    return changes
