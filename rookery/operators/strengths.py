"""Strengths of all players together, from whom they beat.

A player's strength is 1500 plus 400 for every point won beyond what the strengths of
both sides let expect, so each strength depends on those of all opponents.  The
solution is found by Newton's method, whose linear equations are solved by conjugate
gradients.  Every step is one join and one sum over the pairs of players who met; the
players' values stay in tables, and only a few totals reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEAN, SCALE = 1500.0, 400.0


def results(games: DataFrame) -> DataFrame:
    """``Name, opponent, games, points`` for each player and each opponent with a decided or drawn game between them."""
    points = F.when(F.col("Result") == "1-0", 1.0).when(F.col("Result") == "0-1", 0.0).when(F.col("Result") == "1/2-1/2", 0.5)
    played = games.where(F.col("White") != F.col("Black")).select("White", "Black", points.alias("points")).dropna()
    sides = played.select(F.inline(F.array(
        F.struct(F.col("White").alias("Name"), F.col("Black").alias("opponent"), F.col("points")),
        F.struct(F.col("Black").alias("Name"), F.col("White").alias("opponent"), (1 - F.col("points")).alias("points")))))
    return sides.groupBy("Name", "opponent").agg(F.count(F.lit(1)).alias("games"), F.sum("points").alias("points"))


def _largest(rows: DataFrame, value: str) -> float:
    return rows.agg(F.max(F.abs(value))).first()[0] or 0.0


def player_strengths(games: DataFrame, written: Callable[[DataFrame], DataFrame], tolerance: float = 0.05) -> DataFrame:
    """``Name, games, points, strength`` of every player in ``games``; strengths are at most ``tolerance`` off.

    No strength is farther from the solution than the largest ``miss``, the difference
    between a strength and what the results ask for, so that is when to stop.  ``written``
    stores a table and returns it read back.
    """
    found = written(results(games))
    # Every step below moves the pairs, so numbers stand for the names in them.
    named = written(found.groupBy("Name").agg(F.sum("games").alias("games"), F.sum("points").alias("points")).withColumn(
        "player", F.monotonically_increasing_id()))
    rivals = named.select(F.col("Name").alias("rival"), F.col("player").alias("opponent"))
    pairs = written(found.select("Name", F.col("opponent").alias("rival"), "games").join(named.select("Name", "player"), "Name").join(
        rivals, "rival").select("player", "opponent", "games"))
    players = named.select("player", "games", "points")

    def judged(rated: DataFrame) -> tuple[DataFrame, DataFrame, float]:
        """Pairs with their weight in the linear equations; players with their miss and total weight."""
        other = rated.select(F.col("player").alias("opponent"), F.col("strength").alias("theirs"))
        expected = 1 / (1 + F.pow(F.lit(10.0), (F.col("theirs") - F.col("strength")) / SCALE))
        met = pairs.select("player", "opponent", "games").join(other, "opponent").join(rated.select("player", "strength"), "player")
        met = written(met.select("player", "opponent", (F.col("games") * expected).alias("expected"),
                                 (math.log(10) * F.col("games") * expected * (1 - expected)).alias("weight")))
        sums = met.groupBy("player").agg(F.sum("expected").alias("expected"), F.sum("weight").alias("weight"))
        miss = MEAN + SCALE * (F.col("points") - F.col("expected")) - F.col("strength")
        rated = written(rated.select("player", "games", "points", "strength").join(sums, "player").select(
            "player", "games", "points", "strength", "weight", miss.alias("miss")))
        return met, rated, _largest(rated, "miss")

    met, rated, off = judged(players.withColumn("strength", F.lit(MEAN)))
    while off > tolerance:
        change = _solved(met, rated.select("player", "weight", "miss"), max(off / 20, tolerance / 2), written)
        moved = written(rated.select("player", "games", "points", "strength").join(change, "player"))
        share = 1.0
        while True:
            tried = moved.withColumn("strength", F.col("strength") + share * F.col("change"))
            new_met, new_rated, new_off = judged(tried)
            if new_off < off or share < 0.01:
                break
            share /= 2
        met, rated, off = new_met, new_rated, new_off
    return named.select("Name", "player").join(rated, "player").select("Name", "games", "points", "strength")


def _solved(met: DataFrame, rated: DataFrame, enough: float, written: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``player`` and the ``change`` that would remove every miss if expectations were linear, but for ``enough``."""
    size: Column = 1 + F.col("weight")
    state = rated.select("player", "weight", F.lit(0.0).alias("change"), F.col("miss").alias("rest"), (F.col("miss") / size).alias("way"))
    while True:
        pull = met.select("player", "opponent", F.col("weight").alias("w")).join(
            state.select(F.col("player").alias("opponent"), F.col("way").alias("theirs")), "opponent"
        ).groupBy("player").agg(F.sum(F.col("w") * F.col("theirs")).alias("pull"))
        state = written(state.join(pull, "player").withColumn("push", size * F.col("way") - F.col("pull")).drop("pull"))
        t = state.agg(
            F.sum(F.col("way") * F.col("push")).alias("curve"), F.sum(F.col("rest") ** 2 / size).alias("old"),
            F.sum(F.col("rest") * F.col("push") / size).alias("mixed"), F.sum(F.col("push") ** 2 / size).alias("square"),
            F.max(F.abs("rest")).alias("most")).first()
        if t["most"] <= enough or not t["curve"]:
            return state.select("player", "change")
        step = t["old"] / t["curve"]
        turn = max(0.0, t["old"] - 2 * step * t["mixed"] + step**2 * t["square"]) / t["old"]
        rest = F.col("rest") - step * F.col("push")
        state = state.withColumns({
            "change": F.col("change") + step * F.col("way"), "rest": rest, "way": rest / size + turn * F.col("way")}).drop("push")
