"""Single moves out of the archive's move texts, and the lines of play that many games share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A comment, also one that is never closed, or a word.
_TOKEN = r"(?s)\{[^}]*\}?|[^\s{]+"
_NUMBER = r"^[0-9]+\.+"
_RESULTS = ["1-0", "0-1", "1/2-1/2", "*"]
#: Parts the moves while they are one text.
_MARK = "\u0001"


def noted_moves(text: Column) -> Column:
    """The moves of a move text in order, each followed by the comments on it.

    Time grows in proportion to the text: its words are joined again with a mark before
    each move, and one split gives every move with what follows it.  The mark's own
    character counts as white space.
    """
    def kept(token: Column) -> Column:
        word = F.regexp_replace(token, _NUMBER, "")
        move = F.when((word != "") & ~word.isin(*_RESULTS), F.concat(F.lit(_MARK), word)).otherwise("")
        return F.when(token.startswith("{"), token).otherwise(move)

    tokens = F.regexp_extract_all(F.translate(text, _MARK, " "), F.lit(_TOKEN), F.lit(0))
    pieces = F.split(F.array_join(F.transform(tokens, kept), ""), _MARK)
    # The first piece is what stands before the first move.
    return F.slice(pieces, F.lit(2), F.size(pieces))


def _without_comments(noted: Column) -> Column:
    return F.substring_index(noted, "{", 1)


def archive_moves(games: DataFrame) -> DataFrame:
    """One row per move of each game, with the evaluation and the clock first noted on it.

    ``evaluation`` and ``clock`` (seconds) are NULL when missing or written in another form.
    """
    rows = games.select("GameID", F.posexplode(noted_moves(F.col("AN"))).alias("at", "noted"))

    def value(name: str) -> Column:
        return F.regexp_extract("noted", rf"%{name}\s*([^\s\]}}]*)", 1)

    clock = F.regexp_extract_all(value("clk"), F.lit(r"^([0-9]+):([0-9]{2}):([0-9]{2})$"), F.lit(0))
    parts = F.split(F.get(clock, F.lit(0)), ":").cast("array<int>")
    evaluation = F.when(value("eval").rlike(r"^[+-]?[0-9]*\.?[0-9]+$"), value("eval").cast("double"))
    return rows.select(
        "GameID", (F.col("at") + 1).alias("ply"), _without_comments(F.col("noted")).alias("move"), evaluation.alias("evaluation"),
        (parts[0] * 3600 + parts[1] * 60 + parts[2]).alias("clock"))


def bare_moves(text: Column) -> Column:
    """The moves of ``noted_moves`` without comments and marks for check and quality.

    The text is cleaned as a whole, which is several times faster than word by word.
    """
    words = F.regexp_replace(F.translate(text, _MARK, " "), r"\{[^}]*\}?", " ")
    for dropped in (r"(?<!\S)[0-9]+\.+", r"(?<!\S)(?:1-0|0-1|1/2-1/2|\*)(?!\S)"):
        words = F.regexp_replace(words, dropped, "")
    line = F.nullif(F.trim(F.regexp_replace(words, r"\s+", " ")), F.lit(""))
    return F.coalesce(F.split(F.regexp_replace(line, "[+#!?]+(?= |$)", ""), " "), F.array().cast("array<string>"))


def played_lines(games: DataFrame) -> DataFrame:
    """Each game's number, result and bare moves, without marks for check and comment."""
    return games.select(F.xxhash64("GameID").alias("game"), "Result", bare_moves(F.col("AN")).alias("moves"))


def opening_explorer(lines: DataFrame, written: Callable[[DataFrame], DataFrame], min_games: int = 10) -> DataFrame:
    """Every line of play that at least ``min_games`` games begin with, how often it was played and how it scored.

    Lines are counted a few moves at a time.  Only games that are still on a common line
    go on to the next moves, so rare lines, which are nearly all of them, are never listed
    in full.  Lines are told apart by hashes; the text of a common one comes from one of
    its games.  ``written`` stores a table and returns it read back.
    """
    alive = lines.withColumn("line", F.lit(0).cast("long"))
    found, first, step = [], 1, 8
    while True:
        last = first + step - 1
        here = F.least(F.size("moves"), F.lit(last))
        ply = F.explode(F.when(here >= first, F.sequence(F.lit(first), here)))
        key = F.xxhash64("line", F.slice("moves", F.lit(first), F.col("ply") - first + 1))
        begun = alive.select("game", "Result", "line", "moves", ply.alias("ply")).select("game", "Result", "ply", key.alias("key"))
        common = written(begun.groupBy("ply", "key").agg(
            F.count(F.lit(1)).alias("games"), F.count_if(F.col("Result") == "1-0").alias("white_wins"),
            F.count_if(F.col("Result") == "0-1").alias("black_wins"), F.count_if(F.col("Result") == "1/2-1/2").alias("draw_count"),
            F.min("game").alias("game")).where(F.col("games") >= min_games))
        # Only games that give a line its text are moved, with no more moves than that.  Two with the same number would list it twice.
        told = alive.select("game", F.slice("moves", 1, last).alias("moves")).join(common.select("game").distinct(), "game", "left_semi")
        texts = common.join(told.dropDuplicates(["game"]), "game")
        found.append(texts.select(
            F.array_join(F.slice("moves", F.lit(1), F.col("ply")), " ").alias("line"), "ply", F.get("moves", F.col("ply") - 1).alias("move"),
            "games", "white_wins", "black_wins", "draw_count"))
        ends = common.where(F.col("ply") == last).select(F.col("key").alias("line"))
        if ends.isEmpty():
            break
        on = alive.where(F.size("moves") > last).withColumn("line", F.xxhash64("line", F.slice("moves", first, step)))
        alive = written(on.join(ends, "line", "left_semi").select("game", "Result", "moves", "line"))
        first, step = last + 1, 2 * step
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    return rows.withColumns({
        "white_success_rate": F.col("white_wins") / F.col("games"), "black_success_rate": F.col("black_wins") / F.col("games")})
