"""Batch jobs that write their results, and a command line to run them.

Each job reads a folder of stored tables and writes to folders that must not
exist yet (Spark's ``errorifexists`` mode), so a job never overwrites earlier
output; Spark's committer marks a finished folder with ``_SUCCESS``.

    python -m courtlog.jobs ingest      --tables DIR --out DIR
    python -m courtlog.jobs load-files  --tables DIR --out DIR
    python -m courtlog.jobs season      --tables DIR --out DIR
    python -m courtlog.jobs season-from-files --tables DIR --out DIR
    python -m courtlog.jobs clean       --tables DIR --out DIR
    python -m courtlog.jobs best-period --tables DIR --out DIR
    python -m courtlog.jobs top-scorer  --tables DIR --out DIR
    python -m courtlog.jobs merge       --tables DIR --out DIR
    python -m courtlog.jobs restart-best-period --tables DIR --out DIR
    python -m courtlog.jobs restart-top-scorer  --tables DIR --out DIR
    python -m courtlog.jobs text-report --tables DIR --out DIR
    python -m courtlog.jobs report NAME --tables DIR [--out DIR]
"""

from __future__ import annotations

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog import reports
from courtlog.plans import analyses, events, flow, games, players, season as season_plans, staged
from courtlog.session import build_session
from courtlog.sources import event_table, feed, feed_folder, tables


def write_table(df: DataFrame, path: str) -> None:
    """Write a result as Parquet into a new folder."""
    df.write.mode("errorifexists").parquet(path)


def print_rows(df: DataFrame) -> None:
    """Print every row as tab-separated values under a header, one partition in memory at a time."""
    print("\t".join(df.columns))
    for row in df.toLocalIterator():
        print("\t".join("NULL" if value is None else str(value) for value in row))


def ingest(spark: SparkSession, folder: str, out: str) -> None:
    """Typed current event log to ``out/event_log``, rejected lines to ``out/rejects``.

    Every non-blank, non-header line ends up in exactly one of the two.
    """
    lines = tables.read_event_lines(spark, folder)
    write_table(feed.current_log(lines), os.path.join(out, "event_log"))
    write_table(feed.rejected_lines(lines), os.path.join(out, "rejects"))


def load_files(spark: SparkSession, folder: str, out: str) -> None:
    """Load a folder of feed text files by their headers: events and rejected lines to ``out``."""
    feed_folder.load_feed_folder(spark, folder, out)


# Reports answered from the feed's current log by the season job, by output folder name.
LOG_REPORTS = {
    "best_period_per_team": analyses.best_period_per_team,
    "top_scorer": analyses.top_scorer,
    "high_scorer_share": analyses.high_scorer_share,
    "losses_per_team": analyses.losses_per_team,
    "team_period_points": games.team_period_points,
    "game_outcomes": games.game_outcomes,
    "high_scorer_games": players.high_scorer_games,
    "clutch_scoring": players.clutch_scoring,
    "team_quarter_averages": season_plans.team_quarter_averages,
    "lead_changes": flow.lead_changes,
    "largest_lead": flow.largest_lead,
    "scoring_runs": flow.scoring_runs,
    "comeback_wins": flow.comeback_wins,
}


def season(spark: SparkSession, folder: str, out: str) -> None:
    """Parse the feed once, then answer every season question from the stored log.

    Parsing the raw lines is the costliest step of every feed report, so the
    current log is written to ``out/event_log`` first and each report in
    ``LOG_REPORTS`` reads that table into ``out/<report>``. The written log
    also ends the lineage: a lost executor in a later report re-reads the
    table instead of parsing the feed again.
    """
    log_path = os.path.join(out, "event_log")
    write_table(feed.current_log(tables.read_event_lines(spark, folder)), log_path)
    log = spark.read.parquet(log_path)
    for name, plan in LOG_REPORTS.items():
        write_table(plan(log), os.path.join(out, name))


def answer_files(spark: SparkSession, path: str, out: str, arrivals: DataFrame | None = None, by_source: bool = False) -> DataFrame:
    """Answer the season's six questions from a folder of feed text files.

    Writes the parsed lines and rejects to ``out/lines``, the log to
    ``out/event_log``, its scored plays to ``out/scored_plays`` and the answers to ``out/answer_table`` and, as
    tab-separated text, to ``out/answers``; returns the stored answers, so that
    they are worked out once. ``arrivals`` tells when each file arrived, by
    default when it was last written.
    """
    lines = feed_folder.parse_feed_folder(spark, path, os.path.join(out, "lines"), by_source)
    log_path = os.path.join(out, "event_log")
    write_table(feed_folder.log_of_files(lines, arrivals or feed_folder.file_times(spark, path)), log_path)
    log, plays_path = spark.read.parquet(log_path), os.path.join(out, "scored_plays")
    write_table(analyses.scored_plays(log), plays_path)
    answers_path = os.path.join(out, "answer_table")
    write_table(analyses.season_answers(log, spark.read.parquet(plays_path)), answers_path)
    answers = spark.read.parquet(answers_path)
    fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in answers.columns]
    staged.write_lines(answers.select(F.concat_ws("\t", *fields).alias("line"), "question", "subject", "period"),
                       os.path.join(out, "answers"), ["question", "subject", "period"])
    return answers


def season_from_files(spark: SparkSession, folder: str, out: str) -> None:
    """The season's six answers from a folder of feed files, as text in ``out/answers``."""
    answer_files(spark, folder, out)


def clean(spark: SparkSession, folder: str, out: str) -> None:
    """Cleaned event table to ``out/clean_events``, flagged rows to ``out/quarantine``."""
    game_events = tables.read_game_events(spark, folder)
    write_table(events.clean_event_table(game_events), os.path.join(out, "clean_events"))
    write_table(events.shifted_row_quarantine(game_events), os.path.join(out, "quarantine"))


def best_period(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Two-stage best-quarter job: subtotals to ``out/subtotals``, sentences to ``out/result``."""
    log = feed.current_log(tables.read_event_lines(spark, folder))
    return staged.run_best_period_job(spark, log, os.path.join(out, "subtotals"), os.path.join(out, "result"))


def top_scorer(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Two-stage top-scorer job: subtotals to ``out/subtotals``, the sentence to ``out/result``."""
    log = feed.current_log(tables.read_event_lines(spark, folder))
    return staged.run_top_scorer_job(spark, log, os.path.join(out, "subtotals"), os.path.join(out, "result"))


def merge(spark: SparkSession, folder: str, out: str, database: str = "courtlog") -> str:
    """Upsert the feed into the catalog table ``merged_events`` in place.

    The first run starts from the stored event table, later ones from the
    merged table itself. The merged rows go to a new folder under
    ``out/versions`` and only then is the table pointed at it. Returns the location.
    """
    name = f"{database}.merged_events"
    target = spark.table(name) if spark.catalog.tableExists(name) else tables.read_game_events(spark, folder)
    merged = event_table.merge_feed_into_events(target, feed.current_log(tables.read_event_lines(spark, folder)))
    return event_table.replace_table_data(spark, merged, database, "merged_events", os.path.join(out, "versions"))


def restart_best_period(spark: SparkSession, folder: str, out: str) -> None:
    """Second stage of the best-quarter job from saved subtotals of complete runs.

    Writes ``run_id<TAB>team<TAB>quarter<TAB>points`` lines to ``out``.
    """
    saved = tables.read_subtotal_lines(spark, folder)
    best = staged.best_period_from_subtotals(saved)
    staged.write_lines(
        best.select(F.concat_ws("\t", "run_id", "team", F.col("quarter").cast("string"), F.col("points").cast("string")).alias("line"), "run_id", "team"),
        out,
        ["run_id", "team"],
    )


def restart_top_scorer(spark: SparkSession, folder: str, out: str) -> None:
    """Second stage of the top-scorer job from saved subtotals: one line per complete run."""
    top = staged.top_scorer_from_subtotals(tables.read_subtotal_lines(spark, folder))
    staged.write_lines(
        top.select(F.concat_ws("\t", "run_id", "player_name", F.col("total_points").cast("string")).alias("line"), "run_id"),
        out,
        ["run_id"],
    )


def text_report(spark: SparkSession, folder: str, out: str) -> None:
    """The best-quarter and top-scorer sentences and the 40-point share as text in ``out/text``.

    The feed is parsed once, into ``out/event_log``.
    """
    log_path = os.path.join(out, "event_log")
    write_table(feed.current_log(tables.read_event_lines(spark, folder)), log_path)
    log = spark.read.parquet(log_path)
    share = staged.share_lines(analyses.high_scorer_share(log)).where("line IS NOT NULL").select(
        F.lit("high_scorer_share").alias("report"), F.col("position").cast("string").alias("subject"), "line")
    staged.write_lines(staged.result_text_report(log).unionByName(share), os.path.join(out, "text"), ["report", "subject"])


JOBS = {
    "ingest": ingest,
    "load-files": load_files,
    "season": season,
    "season-from-files": season_from_files,
    "clean": clean,
    "best-period": best_period,
    "top-scorer": top_scorer,
    "merge": merge,
    "restart-best-period": restart_best_period,
    "restart-top-scorer": restart_top_scorer,
    "text-report": text_report,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="courtlog.jobs", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=[*JOBS, "report"])
    parser.add_argument("name", nargs="?", help="report name, for the report job")
    parser.add_argument("--tables", required=True, help="folder of the stored tables; for load-files and season-from-files, of the feed files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job == "report":
        df = getattr(reports, args.name)(spark, args.tables)
        if args.out:
            write_table(df, args.out)
        else:
            print_rows(df)
    else:
        JOBS[args.job](spark, args.tables, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
