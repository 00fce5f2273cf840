"""Board expressions over FEN text, built from Spark's own functions.

A position is FEN's placement field plus the side to move (``w`` or ``b``).
The placement is expanded to a 64-character board (a8..h8, a7..h7, ..., a1..h1,
a space for an empty square), so a square is one ``substring`` away and a move
check is a handful of comparisons and one ``forall`` over the squares between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Piece values in centipawns for the material balance; kings count 0.
PIECE_VALUES = {"p": 100, "n": 300, "b": 300, "r": 500, "q": 900, "k": 0}

MOVE_PATTERN = r"^[a-h][1-8][a-h][1-8][qrbn]?$"


def placement(fen: Column) -> Column:
    """The placement field of a FEN: the text before the first space."""
    return F.substring_index(fen, " ", 1)


def side_to_move(fen: Column) -> Column:
    """The second FEN field, 'w' or 'b' in a well-formed position; NULL if there is none."""
    return F.get(F.split(fen, " "), F.lit(1))


def material_balance(fen: Column) -> Column:
    """White's material minus Black's in centipawns; NULL for a NULL position."""
    board = placement(fen)
    size = F.length(board)

    def count(letter: str) -> Column:
        return size - F.length(F.replace(board, F.lit(letter), F.lit("")))

    total = F.lit(0)
    for piece, value in PIECE_VALUES.items():
        if value:
            total = total + (count(piece.upper()) - count(piece)) * value
    return F.when(fen.isNotNull(), total.cast("int"))


def expanded_board(fen: Column) -> Column:
    """64-character board: digits become that many spaces, rank separators vanish."""
    board = F.replace(placement(fen), F.lit("/"), F.lit(""))
    for n in range(8, 0, -1):
        board = F.replace(board, F.lit(str(n)), F.lit(" " * n))
    return board


def _square(board: Column, file0: Column, rank: Column) -> Column:
    """The piece letter (or space) on a square given 0-based file and 1-based rank."""
    return F.substring(board, (F.lit(8) - rank) * 8 + file0 + 1, 1)


def with_move_check(df: DataFrame, prev_fen: str, lm: str, out: str = "is_correct") -> DataFrame:
    """Add ``out``: can move ``lm`` (coordinates) be played from position ``prev_fen``?

    Checks the notation, that the mover belongs to the side to move, that the
    target holds no own piece, and the piece's geometry: pawn pushes, double
    steps, captures, en passant and promotion; knight and king steps; castling
    with the rook at home and clear squares between; sliders along clear
    lines.  King safety is not checked.  A missing move or position gives false.
    """
    tmp = {
        "board": "_mv_board", "side": "_mv_side", "ff": "_mv_ff", "fr": "_mv_fr", "tf": "_mv_tf",
        "tr": "_mv_tr", "promo": "_mv_promo", "piece": "_mv_piece", "target": "_mv_target",
    }
    fen_c, lm_c = F.col(prev_fen), F.col(lm)
    staged = df.withColumns({
        tmp["board"]: expanded_board(fen_c),
        tmp["side"]: side_to_move(fen_c),
        tmp["ff"]: F.ascii(F.substring(lm_c, 1, 1)) - 97,
        tmp["fr"]: F.substring(lm_c, 2, 1).try_cast("int"),
        tmp["tf"]: F.ascii(F.substring(lm_c, 3, 1)) - 97,
        tmp["tr"]: F.substring(lm_c, 4, 1).try_cast("int"),
        tmp["promo"]: F.substring(lm_c, 5, 1),
    })
    board, side = F.col(tmp["board"]), F.col(tmp["side"])
    ff, fr, tf, tr = F.col(tmp["ff"]), F.col(tmp["fr"]), F.col(tmp["tf"]), F.col(tmp["tr"])
    staged = staged.withColumns({
        tmp["piece"]: _square(board, ff, fr),
        tmp["target"]: _square(board, tf, tr),
    })
    piece, target, promo = F.col(tmp["piece"]), F.col(tmp["target"]), F.col(tmp["promo"])

    white = side == "w"
    own_letters = F.when(white, F.lit("PNBRQK")).otherwise(F.lit("pnbrqk"))
    enemy_letters = F.when(white, F.lit("pnbrqk")).otherwise(F.lit("PNBRQK"))

    def is_own(sq: Column) -> Column:
        return (F.length(sq) == 1) & (F.instr(own_letters, sq) > 0)

    def is_enemy(sq: Column) -> Column:
        return (F.length(sq) == 1) & (F.instr(enemy_letters, sq) > 0)

    def empty(sq: Column) -> Column:
        return sq == F.lit(" ")

    dx, dy = tf - ff, tr - fr
    adx, ady = F.abs(dx), F.abs(dy)
    fwd = F.when(white, F.lit(1)).otherwise(F.lit(-1))
    kind = F.lower(piece)
    has_promo = F.length(promo) > 0

    steps = F.greatest(adx, ady)
    b, f0, r0, f1, r1 = (tmp[k] for k in ("board", "ff", "fr", "tf", "tr"))
    between_clear = F.expr(
        f"""{b} IS NOT NULL AND {f0} BETWEEN 0 AND 7 AND {f1} BETWEEN 0 AND 7
        AND {r0} BETWEEN 1 AND 8 AND {r1} BETWEEN 1 AND 8
        AND (greatest(abs({f1} - {f0}), abs({r1} - {r0})) <= 1
             OR forall(sequence(1, greatest(abs({f1} - {f0}), abs({r1} - {r0})) - 1),
                       i -> substring({b},
                              (8 - ({r0} + i * CAST(sign({r1} - {r0}) AS INT))) * 8
                              + ({f0} + i * CAST(sign({f1} - {f0}) AS INT)) + 1, 1) = ' '))"""
    )

    last_rank = F.when(white, F.lit(8)).otherwise(F.lit(1))
    start_rank = F.when(white, F.lit(2)).otherwise(F.lit(7))
    passant_rank = F.when(white, F.lit(5)).otherwise(F.lit(4))
    enemy_pawn = F.when(white, F.lit("p")).otherwise(F.lit("P"))
    pawn_promotes_right = F.when(tr == last_rank, has_promo).otherwise(~has_promo)
    pawn_ok = pawn_promotes_right & (
        ((dx == 0) & (dy == fwd) & empty(target))
        | ((dx == 0) & (dy == fwd * 2) & (fr == start_rank) & empty(target)
           & empty(_square(board, ff, fr + fwd)))
        | ((adx == 1) & (dy == fwd) & is_enemy(target))
        | ((adx == 1) & (dy == fwd) & (fr == passant_rank) & empty(target)
           & (_square(board, tf, fr) == enemy_pawn))
    )
    home_rank = F.when(white, F.lit(1)).otherwise(F.lit(8))
    own_rook = F.when(white, F.lit("R")).otherwise(F.lit("r"))
    castle_ok = (
        (ff == 4) & (fr == home_rank) & (dy == 0) & (adx == 2)
        & F.when(dx > 0, (_square(board, F.lit(7), fr) == own_rook)
                 & empty(_square(board, F.lit(5), fr)) & empty(_square(board, F.lit(6), fr)))
        .otherwise((_square(board, F.lit(0), fr) == own_rook)
                   & empty(_square(board, F.lit(1), fr)) & empty(_square(board, F.lit(2), fr))
                   & empty(_square(board, F.lit(3), fr)))
    )
    straight = ((dx == 0) | (dy == 0)) & (steps > 0)
    diagonal = (adx == ady) & (steps > 0)
    geometry = (
        F.when(kind == "p", pawn_ok)
        .when(kind == "n", ~has_promo & (((adx == 1) & (ady == 2)) | ((adx == 2) & (ady == 1))))
        .when(kind == "k", ~has_promo & ((steps == 1) | castle_ok))
        .when(kind == "b", ~has_promo & diagonal & between_clear)
        .when(kind == "r", ~has_promo & straight & between_clear)
        .when(kind == "q", ~has_promo & (straight | diagonal) & between_clear)
        .otherwise(F.lit(False))
    )
    check = (
        lm_c.rlike(MOVE_PATTERN)
        & (F.length(board) == 64)
        & side.isin("w", "b")
        & is_own(piece)
        & ~is_own(target)
        & geometry
    )
    return staged.withColumn(out, F.coalesce(check, F.lit(False))).drop(*tmp.values())
