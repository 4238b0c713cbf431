"""Confidence intervals for season averages, from resampled games."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtlog.operators import unpivot_sides
from courtlog.plans import games

RESAMPLES = 4000
BLOCK = 500  # resamples drawn at once


def _interval(seed: int, level: float):
    def run(scores: pd.DataFrame) -> pd.DataFrame:
        scores = scores.sort_values("points")
        points, counts = scores["points"].to_numpy(), scores["games"].to_numpy()
        team, total = scores["team"].iloc[0], int(counts.sum())
        rng = np.random.default_rng([seed, zlib.crc32(team.encode())])
        means = np.concatenate([rng.multinomial(total, counts / total, BLOCK) @ points / total for _ in range(RESAMPLES // BLOCK)])
        average = float(counts @ points / total)
        tail = (1 - level) / 2
        low, high = np.quantile(means, tail, method="lower"), np.quantile(means, 1 - tail, method="higher")
        return pd.DataFrame({"team": [team], "games": [total], "avg_points": [average], "low": [min(low, average)], "high": [max(high, average)]})
    return run


def team_average_intervals(events: DataFrame, level: float = 0.95, seed: int = 42) -> DataFrame:
    """Each team's average points per game, with the interval that holds ``level`` of the resampled averages.

    A resample draws as many of the team's games as it has, with replacement.
    That depends only on how often the team scored each number of points, so
    Spark counts those and one task per team draws from the counts: its rows
    are the different scores of a team, however many games it played.
    The same games give the same interval again.
    """
    sides = unpivot_sides(games.game_final_scores(events), [], [("visitor_team", "visitor_points"), ("home_team", "home_points")], ("team", "points"))
    scores = sides.where("team IS NOT NULL AND points IS NOT NULL").groupBy("team", "points").agg(F.count(F.lit(1)).alias("games"))
    return scores.groupBy("team").applyInPandas(_interval(seed, level), "team string, games long, avg_points double, low double, high double")
