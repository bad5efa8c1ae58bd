"""Recency and frequency scoring rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rank_to_score(rank: Column | str) -> Column:
    """Ranks 1, 2, 3, 4, 5 score 5, 4, 3, 2, 1; any other rank scores 0."""
    rank = F.col(rank) if isinstance(rank, str) else rank
    return F.when(rank.between(1, 5), F.lit(6) - rank).otherwise(F.lit(0)).cast("int")


def quintile_score(ahead: Column | str, population: Column | str) -> Column:
    """5 for the first fifth of the population, down to 1 for the last fifth.

    ``ahead`` is how many members rank strictly better; members with equal values
    have equal ``ahead`` and therefore equal scores.
    """
    ahead = F.col(ahead) if isinstance(ahead, str) else ahead
    population = F.col(population) if isinstance(population, str) else population
    return (F.lit(5) - F.floor(F.lit(5) * ahead / population)).cast("int")
