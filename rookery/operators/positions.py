"""Position analysis as Spark jobs: material score, move check and suggestions.

The built-in analysis (material balance, move legality) is a set of native
expressions evaluated per row, which is cheaper than shuffling positions to
deduplicate them.  Suggestions come from a candidate table joined on the
position; the candidates are first reduced to two rows per position with a
per-group top-k, so the join side is small and bounded per position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rookery.functions.chess import material_balance, with_move_check


def score_positions(moves: DataFrame, on: str = "prev_fen", out: str = "evaluation") -> DataFrame:
    """Add the material balance of position ``on`` (White minus Black, centipawns)."""
    return moves.withColumn(out, material_balance(F.col(on)))


def audit_moves(moves: DataFrame, on: str = "prev_fen", move: str = "lm") -> DataFrame:
    """Add ``is_correct``: can the move be played from position ``on``."""
    return with_move_check(moves, on, move, "is_correct")


def best_two(candidates: DataFrame) -> DataFrame:
    """Per position: the two best candidate moves by score, ties by move text.

    A move listed twice counts with its highest score; NULL scores are ignored.
    """
    scored = candidates.where(F.col("score").isNotNull()).groupBy("fen", "move").agg(F.max("score").alias("score"))
    w = Window.partitionBy("fen").orderBy(F.col("score").desc(), F.col("move"))
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 2)
    return top.groupBy("fen").agg(
        F.max(F.when(F.col("rank") == 1, F.col("move"))).alias("next_best1"),
        F.max(F.when(F.col("rank") == 2, F.col("move"))).alias("next_best2"),
    )


def suggest_moves(moves: DataFrame, candidates: DataFrame, on: str = "prev_fen") -> DataFrame:
    """Add ``next_best1`` and ``next_best2`` for position ``on`` from a candidate table."""
    top = best_two(candidates).withColumnRenamed("fen", "_cand_fen")
    joined = moves.join(top, F.col(on) == F.col("_cand_fen"), "left")
    return joined.drop("_cand_fen")


def material_swings(moves: DataFrame, threshold: int = 300) -> DataFrame:
    """Moves that change the material balance by at least ``threshold`` centipawns."""
    scored = moves.select(
        "feed_id", "seq", "game_id", "lm",
        material_balance(F.col("prev_fen")).alias("before"),
        material_balance(F.col("fen")).alias("after"),
    )
    return scored.where(F.col("before").isNotNull() & (F.abs(F.col("after") - F.col("before")) >= threshold))


def position_workload(moves: DataFrame, candidates: DataFrame) -> DataFrame:
    """Distinct positions moves were played from, with moves, games and candidate coverage."""
    played = moves.where(F.col("prev_fen").isNotNull()).groupBy(F.col("prev_fen").alias("fen")).agg(
        F.count(F.lit(1)).alias("moves"),
        F.count_distinct("game_id").alias("games"),
    )
    covered = candidates.where(F.col("score").isNotNull()).select("fen").distinct().withColumn("_covered", F.lit(True))
    out = played.join(covered, "fen", "left")
    return out.select("fen", "moves", "games", F.coalesce("_covered", F.lit(False)).alias("has_candidates"))


def mine_candidates(log_with_prev: DataFrame) -> DataFrame:
    """Candidate moves mined from a move log: possible moves per position, scored by frequency.

    Takes rows with ``prev_fen`` (the game's previous stored position) and ``lm``.
    """
    checked = audit_moves(log_with_prev.where(F.col("lm").isNotNull() & F.col("prev_fen").isNotNull()))
    ok = checked.where("is_correct")
    return ok.groupBy(F.col("prev_fen").alias("fen"), F.col("lm").alias("move")).agg(
        F.count(F.lit(1)).cast("double").alias("score")
    )


def analyze_positions(moves: DataFrame, analyzer, schema: str, on: str = "prev_fen") -> DataFrame:
    """Apply a caller's position analyzer (for example a chess engine) to each distinct position.

    ``analyzer`` maps an iterator of pandas frames with a ``fen`` column to
    frames with ``fen`` plus the columns in ``schema`` (a DDL string such as
    ``"engine_eval int, engine_best string"``); it runs in ``mapInPandas`` over
    the distinct positions only, and the results are joined back by position.
    """
    positions = moves.where(F.col(on).isNotNull()).select(F.col(on).alias("fen")).distinct()
    analyzed = positions.mapInPandas(analyzer, f"fen string, {schema}")
    joined = moves.join(analyzed.withColumnRenamed("fen", "_analyzed_fen"), F.col(on) == F.col("_analyzed_fen"), "left")
    return joined.drop("_analyzed_fen")
