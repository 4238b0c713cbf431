"""Two-stage season jobs that stage subtotals as tab-separated text.

The best-quarter and top-scorer jobs run in two stages: the first writes
subtotals as ``key<TAB>points`` text files, the second reads them back and
picks the maximum. Staging lets a second stage be re-run, or restarted from
subtotals saved by earlier runs, without re-reading the event log.

* ``team_quarter`` lines: ``<team>_<quarter><TAB><points>``, season totals.
* ``player`` lines: ``<player name><TAB><points>``, one per game and player.

A run is complete when it wrote its ``_SUCCESS`` marker; runs without it are
ignored by the readers and listed by ``incomplete_runs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtlog.operators import argmax_label
from courtlog.plans import analyses, games, players
from courtlog.sources.feed import FEED_LOG_CTE

SUCCESS = "_SUCCESS"
STAGES = ("team_quarter", "player")


# --- first stage: subtotal lines ------------------------------------------------

def team_quarter_subtotals(events: DataFrame) -> DataFrame:
    """Season points per (team, quarter) with its staged text line."""
    rows = games.team_period_points(events).where(F.col("points").isNotNull())
    totals = rows.groupBy("team", "period").agg(F.sum("points").alias("points"))
    line = F.concat(F.col("team"), F.lit("_"), F.col("period").cast("string"), F.lit("\t"), F.col("points").cast("string"))
    return totals.select("team", "period", "points", line.alias("line"))


def player_subtotals(events: DataFrame) -> DataFrame:
    """Points per (game, player name) with its staged text line; names kept whole."""
    rows = players.player_name_game_points(events)
    line = F.concat(F.col("player_name"), F.lit("\t"), F.col("points").cast("string"))
    return rows.select("game_id", "player_name", "points", line.alias("line"))


def write_lines(df: DataFrame, path: str, sort_key: list[str] | None = None) -> None:
    """Write the ``line`` column as text files into ``path``, which must not exist.

    Spark's file committer writes ``_SUCCESS`` only after every part file is
    in place, so a reader can tell a finished folder from an interrupted one.
    With ``sort_key`` the lines of each file are sorted by those columns
    (string order is byte order of the UTF-8 text).
    """
    if sort_key:
        df = df.sortWithinPartitions(*sort_key)
    df.select("line").write.mode("errorifexists").text(path)


def read_lines_folder(spark: SparkSession, path: str, stage: str, run_id: str = "local") -> DataFrame:
    """Read a folder written by ``write_lines`` in the subtotal-lines layout.

    Output columns: run_id, stage, part_file, line_no, written_at, line --
    the layout of saved subtotal tables, so the same reader serves both.
    """
    raw = spark.read.text(path).select(
        F.lit(run_id).alias("run_id"),
        F.lit(stage).alias("stage"),
        F.regexp_extract(F.input_file_name(), r"(part-[0-9]+)", 1).alias("part_file"),
        F.monotonically_increasing_id().alias("line_no"),
        F.current_timestamp().alias("written_at"),
        F.col("value").alias("line"),
    )
    if not _has_success_marker(spark, path):
        return raw
    marker = spark.createDataFrame(
        [(run_id, stage, SUCCESS, 0, "")], "run_id string, stage string, part_file string, line_no bigint, line string"
    ).select("run_id", "stage", "part_file", "line_no", F.current_timestamp().alias("written_at"), "line")
    return raw.unionByName(marker)


def _has_success_marker(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    marker = jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{SUCCESS}")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


# --- reading saved subtotals ----------------------------------------------------

def complete_run_lines(subtotal_lines: DataFrame) -> DataFrame:
    """Lines of runs that wrote their completion marker, the marker itself excluded."""
    complete = subtotal_lines.where(F.col("part_file") == SUCCESS).select("run_id").distinct()
    return subtotal_lines.join(complete, "run_id", "left_semi").where(F.col("part_file") != SUCCESS)


def parse_subtotal_lines(lines: DataFrame) -> DataFrame:
    """Parse subtotal lines; ``valid`` tells whether the line is usable.

    A line is valid with exactly one tab, a non-empty key before it (after
    trimming spaces) and an integer after it (optional minus and digits).
    Team-quarter keys must end in ``_`` and a quarter 1-4; the team is the
    text before that last ``_``.
    """
    text = F.regexp_replace(F.col("line"), r"\r\z", "")
    parts = F.split(text, "\t", -1)
    key = F.trim(F.get(parts, 0))
    value = F.trim(F.get(parts, 1))
    quarter_key = F.regexp_extract(key, r"^(.*)_([1-4])$", 2)
    is_team = F.col("stage") == "team_quarter"
    parsed = lines.select(
        "run_id",
        "stage",
        "part_file",
        "line_no",
        F.when(is_team, F.regexp_extract(key, r"^(.*)_([1-4])$", 1)).otherwise(key).alias("name"),
        F.when(is_team & (quarter_key != ""), quarter_key.cast("int")).alias("quarter"),
        F.when(value.rlike(r"^-?[0-9]+$"), value.try_cast("long")).alias("points"),
        ((F.size(parts) == 2) & (key != "")).alias("_shape_ok"),
    )
    valid = (
        F.col("_shape_ok")
        & F.col("points").isNotNull()
        & (~is_team | F.col("quarter").isNotNull())
        & F.col("stage").isin(*STAGES)
    )
    return parsed.withColumn("valid", valid).drop("_shape_ok")


def read_staged_subtotals(subtotal_lines: DataFrame) -> DataFrame:
    """Valid subtotal rows of complete runs: run, part file, line, name, quarter, points."""
    return (
        parse_subtotal_lines(complete_run_lines(subtotal_lines))
        .where(F.col("valid"))
        .drop("valid")
    )


def skipped_lines_per_run(subtotal_lines: DataFrame) -> DataFrame:
    """Per complete run: lines read, valid and skipped."""
    parsed = parse_subtotal_lines(complete_run_lines(subtotal_lines))
    return parsed.groupBy("run_id", "stage").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("valid").cast("long")).alias("valid_lines"),
        F.sum((~F.col("valid")).cast("long")).alias("skipped_lines"),
    )


def incomplete_runs(subtotal_lines: DataFrame) -> DataFrame:
    """Runs without a completion marker: stage, part files, lines, last write time."""
    per_part = subtotal_lines.groupBy("run_id", "part_file").agg(
        F.max("stage").alias("stage"),
        F.count(F.lit(1)).alias("lines"),
        F.max("written_at").alias("last_written"),
    )
    per_run = per_part.groupBy("run_id").agg(
        F.max("stage").alias("stage"),
        F.count(F.lit(1)).alias("part_files"),
        F.sum("lines").alias("lines"),
        F.max("last_written").alias("last_written"),
        F.max((F.col("part_file") == SUCCESS).cast("int")).alias("_done"),
    )
    return per_run.where(F.col("_done") == 0).drop("_done")


# --- second stage ---------------------------------------------------------------

def best_period_from_subtotals(subtotal_lines: DataFrame) -> DataFrame:
    """Per complete run and team: the quarter with the most points, earliest on ties."""
    rows = read_staged_subtotals(subtotal_lines).where(F.col("stage") == "team_quarter")
    sums = rows.groupBy("run_id", F.col("name").alias("team"), "quarter").agg(F.sum("points").alias("points"))
    return argmax_label(sums, ["run_id", "team"], "quarter", "points")


def top_scorer_from_subtotals(subtotal_lines: DataFrame) -> DataFrame:
    """Per complete run: the player name with the greatest positive total, smallest on ties."""
    rows = read_staged_subtotals(subtotal_lines).where(F.col("stage") == "player")
    totals = rows.groupBy("run_id", F.col("name").alias("player_name")).agg(
        F.sum("points").alias("total_points")
    )
    best = F.min_by(
        F.struct("player_name", "total_points"),
        F.struct(-F.col("total_points"), F.col("player_name")),
    )
    return (
        totals.where(F.col("total_points") > 0)
        .groupBy("run_id")
        .agg(best.alias("_b"))
        .select("run_id", F.col("_b.player_name").alias("player_name"), F.col("_b.total_points").alias("total_points"))
    )


# --- reports --------------------------------------------------------------------

def best_period_sentences(best: DataFrame) -> DataFrame:
    line = F.concat(
        F.col("team"), F.lit("\tscored most of the points in the "), F.col("period").cast("string"), F.lit(" quarter.")
    )
    return best.select(F.lit("best_period").alias("report"), F.col("team").alias("subject"), line.alias("line"))


def top_scorer_sentence(top: DataFrame) -> DataFrame:
    line = F.concat(
        F.col("player_name"),
        F.lit(" has scored highest in the full tournament and the score is \t"),
        F.col("total_points").cast("string"),
    )
    return top.select(F.lit("top_scorer").alias("report"), F.col("player_name").alias("subject"), line.alias("line"))


def share_sentence(share: DataFrame, threshold: int = 40) -> DataFrame:
    """The 40-point share as a sentence, the percentage with two decimals and a percent sign."""
    line = F.format_string(
        "%d of %d players scored %d points in a game: %.2f%%",
        F.col("qualifying_players"), F.col("total_players"), F.lit(threshold), F.col("percentage"),
    )
    return share.select(F.lit("high_scorer_share").alias("report"), F.lit("all").alias("subject"), line.alias("line"))


def result_text_report(events: DataFrame) -> DataFrame:
    """The best-quarter and top-scorer results rendered as the jobs' sentences."""
    return best_period_sentences(analyses.best_period_per_team(events)).unionByName(
        top_scorer_sentence(analyses.top_scorer(events))
    )


def share_lines(share: DataFrame, threshold: int = 40) -> DataFrame:
    """The 40-point share as three labelled lines, ``position`` 1 to 3; no third line without a percentage."""
    found = f"Players with {threshold} or more points: "
    lines = [
        F.concat(F.lit("Total Number of Players: "), F.col("total_players").cast("string")),
        F.concat(F.lit(found), F.col("qualifying_players").cast("string")),
        F.concat(F.lit("Percentage of " + found), F.col("percentage").cast("decimal(38,2)").cast("string"), F.lit("%")),
    ]
    return share.select(F.posexplode(F.array(*lines)).alias("position", "line")).select((F.col("position") + 1).alias("position"), "line")


# --- whole jobs with their files ----------------------------------------------------

def run_best_period_job(spark: SparkSession, events: DataFrame, staging_dir: str, output_dir: str) -> DataFrame:
    """Best quarter per team in two stages through staged text.

    Stage one writes team-quarter subtotals to ``staging_dir``; stage two
    reads them back, picks each team's best quarter and writes
    ``team<TAB>sentence`` lines to ``output_dir``. Both folders must not
    exist. Returns the result read back from ``output_dir``.
    """
    write_lines(team_quarter_subtotals(events), staging_dir, ["line"])
    staged = read_lines_folder(spark, staging_dir, "team_quarter")
    best = best_period_from_subtotals(staged).select(
        "team", F.col("quarter").alias("period"), "points"
    )
    write_lines(best_period_sentences(best), output_dir, ["subject"])
    return spark.read.text(output_dir)


def run_top_scorer_job(spark: SparkSession, events: DataFrame, staging_dir: str, output_dir: str) -> DataFrame:
    """Top scorer in two stages: per-game player subtotals, then the season maximum."""
    write_lines(player_subtotals(events), staging_dir, ["player_name"])
    staged = read_lines_folder(spark, staging_dir, "player")
    top = top_scorer_from_subtotals(staged).select("player_name", "total_points")
    write_lines(top_scorer_sentence(top), output_dir)
    return spark.read.text(output_dir)


# --- SQL statements of the same results, for DuckDB ---------------------------------

READ_STAGED_SUBTOTALS_SQL = r"""WITH complete AS (SELECT DISTINCT run_id FROM subtotal_lines WHERE part_file = '_SUCCESS'),
l AS (
  SELECT run_id, stage, part_file, line_no, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
  FROM subtotal_lines WHERE run_id IN (SELECT run_id FROM complete) AND part_file <> '_SUCCESS'
),
q AS (SELECT run_id, stage, part_file, line_no, len(parts) AS n, trim(parts[1]) AS k, trim(parts[2]) AS val FROM l)
SELECT run_id, stage, part_file, line_no,
  CASE WHEN stage = 'team_quarter' THEN regexp_extract(k, '^(.*)_([1-4])$', 1) ELSE k END AS name,
  CASE WHEN stage = 'team_quarter' THEN CAST(regexp_extract(k, '^(.*)_([1-4])$', 2) AS INTEGER) END AS quarter,
  CAST(val AS BIGINT) AS points
FROM q
WHERE n = 2 AND k <> '' AND regexp_full_match(val, '-?[0-9]+') AND TRY_CAST(val AS BIGINT) IS NOT NULL
  AND (stage = 'player' OR (stage = 'team_quarter' AND regexp_matches(k, '^(.*)_([1-4])$')))"""

BEST_PERIOD_FROM_SUBTOTALS_SQL = f"""WITH r AS ({READ_STAGED_SUBTOTALS_SQL}),
s AS (SELECT run_id, name AS team, quarter, sum(points)::BIGINT AS points FROM r WHERE stage = 'team_quarter' GROUP BY ALL)
SELECT run_id, team, quarter, points FROM s
QUALIFY row_number() OVER (PARTITION BY run_id, team ORDER BY points DESC, quarter) = 1"""

TOP_SCORER_FROM_SUBTOTALS_SQL = f"""WITH r AS ({READ_STAGED_SUBTOTALS_SQL}),
s AS (SELECT run_id, name AS player_name, sum(points)::BIGINT AS total_points FROM r WHERE stage = 'player' GROUP BY ALL)
SELECT run_id, player_name, total_points FROM s WHERE total_points > 0
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY total_points DESC, player_name) = 1"""

INCOMPLETE_RUNS_SQL = """SELECT run_id, max(stage) AS stage, count(DISTINCT part_file) AS part_files, count(*) AS lines,
  max(written_at) AS last_written
FROM subtotal_lines GROUP BY run_id HAVING NOT bool_or(part_file = '_SUCCESS')"""

_TEAM_QUARTER = f"""SELECT team, period, sum(points)::BIGINT AS points
  FROM ({games.sql_team_period_points("feed_log")}) WHERE points IS NOT NULL GROUP BY team, period"""

TEAM_QUARTER_SUBTOTALS_EXPORT_SQL = FEED_LOG_CTE + f"""
SELECT team, period, points, team || '_' || period || chr(9) || points AS line FROM ({_TEAM_QUARTER})"""

_PLAYER_NAME_POINTS = f"""SELECT game_id, player_name, points FROM (
    SELECT game_id, player1_name AS player_name, {players.SQL_STRICT_POINTS} AS points, eventid, eventnum
    FROM feed_log WHERE {players.SQL_SCORING})
  WHERE points IS NOT NULL AND player_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY game_id, player_name ORDER BY eventid DESC, eventnum DESC, points DESC) = 1"""

PLAYER_SUBTOTALS_EXPORT_SQL = FEED_LOG_CTE + f"""
SELECT game_id, player_name, points, player_name || chr(9) || points AS line FROM ({_PLAYER_NAME_POINTS})"""

RESULT_TEXT_REPORT_SQL = FEED_LOG_CTE + f""",
best AS (
  SELECT team, period FROM ({_TEAM_QUARTER})
  QUALIFY row_number() OVER (PARTITION BY team ORDER BY points DESC, period) = 1
), top AS (
  SELECT player_name, sum(points)::BIGINT AS total_points FROM ({_PLAYER_NAME_POINTS}) GROUP BY player_name
  HAVING sum(points) > 0 ORDER BY total_points DESC, player_name LIMIT 1
)
SELECT 'best_period' AS report, team AS subject,
  team || chr(9) || 'scored most of the points in the ' || period || ' quarter.' AS line FROM best
UNION ALL
SELECT 'top_scorer', player_name,
  player_name || ' has scored highest in the full tournament and the score is ' || chr(9) || total_points FROM top"""

SKIPPED_LINES_PER_RUN_SQL = r"""WITH complete AS (SELECT DISTINCT run_id FROM subtotal_lines WHERE part_file = '_SUCCESS'),
l AS (
  SELECT run_id, stage, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS parts
  FROM subtotal_lines WHERE run_id IN (SELECT run_id FROM complete) AND part_file <> '_SUCCESS'
),
q AS (SELECT run_id, stage, len(parts) AS n, trim(parts[1]) AS k, trim(parts[2]) AS val FROM l),
v AS (
  SELECT run_id, stage,
    coalesce(n = 2 AND k <> '' AND regexp_full_match(val, '-?[0-9]+') AND TRY_CAST(val AS BIGINT) IS NOT NULL
      AND (stage = 'player' OR (stage = 'team_quarter' AND regexp_matches(k, '^(.*)_([1-4])$'))), false) AS ok
  FROM q
)
SELECT run_id, stage, count(*) AS lines, sum(ok::BIGINT)::BIGINT AS valid_lines, sum((NOT ok)::BIGINT)::BIGINT AS skipped_lines
FROM v GROUP BY run_id, stage"""
