"""Board expressions against a plain-Python rule check on random positions and moves."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from rookery.functions.chess import material_balance, with_move_check

VALUES = {"p": 100, "n": 300, "b": 300, "r": 500, "q": 900, "k": 0}


def board_of(placement: str) -> dict[tuple[int, int], str]:
    squares = {}
    for r_idx, rank_text in enumerate(placement.split("/")):
        f = 0
        for ch in rank_text:
            if ch.isdigit():
                f += int(ch)
            else:
                squares[(f, 8 - r_idx)] = ch
                f += 1
    return squares


def legal(fen: str | None, lm: str | None) -> bool:
    """Move rules as the check states them: geometry, clear paths, castling, en passant, promotion."""
    if fen is None or lm is None or len(lm) not in (4, 5):
        return False
    if lm[0] not in "abcdefgh" or lm[2] not in "abcdefgh" or lm[1] not in "12345678" or lm[3] not in "12345678":
        return False
    if len(lm) == 5 and lm[4] not in "qrbn":
        return False
    parts = fen.split(" ")
    if len(parts) < 2 or parts[1] not in ("w", "b"):
        return False
    sq = board_of(parts[0])
    white = parts[1] == "w"
    ff, fr, tf, tr = ord(lm[0]) - 97, int(lm[1]), ord(lm[2]) - 97, int(lm[3])
    piece, target = sq.get((ff, fr)), sq.get((tf, tr))
    own = (lambda p: p is not None and p.isupper() == white)
    enemy = (lambda p: p is not None and p.isupper() != white)
    if not own(piece) or own(target):
        return False
    promo = len(lm) == 5
    dx, dy = tf - ff, tr - fr
    kind = piece.lower()
    if kind != "p" and promo:
        return False

    def clear():
        n = max(abs(dx), abs(dy))
        sx, sy = (dx > 0) - (dx < 0), (dy > 0) - (dy < 0)
        return all((ff + i * sx, fr + i * sy) not in sq for i in range(1, n))

    if kind == "p":
        fwd = 1 if white else -1
        if (tr == (8 if white else 1)) != promo:
            return False
        if dx == 0 and dy == fwd and target is None:
            return True
        if dx == 0 and dy == 2 * fwd and fr == (2 if white else 7) and target is None and (ff, fr + fwd) not in sq:
            return True
        if abs(dx) == 1 and dy == fwd and enemy(target):
            return True
        if (abs(dx) == 1 and dy == fwd and fr == (5 if white else 4) and target is None
                and sq.get((tf, fr)) == ("p" if white else "P")):
            return True
        return False
    if kind == "n":
        return {abs(dx), abs(dy)} == {1, 2}
    if kind == "k":
        if max(abs(dx), abs(dy)) == 1:
            return True
        home = 1 if white else 8
        if ff == 4 and fr == home and dy == 0 and abs(dx) == 2:
            rook = "R" if white else "r"
            if dx > 0:
                return sq.get((7, home)) == rook and (5, home) not in sq and (6, home) not in sq
            return sq.get((0, home)) == rook and all((f, home) not in sq for f in (1, 2, 3))
        return False
    straight = (dx == 0) != (dy == 0)
    diagonal = abs(dx) == abs(dy) and dx != 0
    if kind == "b":
        return diagonal and clear()
    if kind == "r":
        return straight and clear()
    if kind == "q":
        return (straight or diagonal) and clear()
    return False


def random_fen(rng: random.Random) -> str:
    cells = [[None] * 8 for _ in range(8)]
    pieces = "KkQqRRrrBBbbNNnn" + "P" * 8 + "p" * 8
    for p in pieces:
        if rng.random() < 0.6:
            cells[rng.randrange(8)][rng.randrange(8)] = p
    if rng.random() < 0.3:
        cells[7][4], cells[7][7], cells[7][0] = "K", "R", "R"
        cells[7][5] = cells[7][6] = None if rng.random() < 0.7 else cells[7][5]
    ranks = []
    for row in cells:
        text, empty = "", 0
        for c in row:
            if c is None:
                empty += 1
            else:
                text += (str(empty) if empty else "") + c
                empty = 0
        ranks.append(text + (str(empty) if empty else ""))
    return "/".join(ranks) + " " + rng.choice("wb")


def random_move(rng: random.Random, fen: str) -> str:
    sq = board_of(fen.split(" ")[0])
    if sq and rng.random() < 0.8:
        f, r = rng.choice(list(sq))
    else:
        f, r = rng.randrange(8), rng.randint(1, 8)
    df, dr = rng.choice([(0, 1), (0, 2), (1, 1), (1, 2), (2, 0), (0, -1), (0, -2), (-1, -1), (3, 3), (0, 5), (-2, 0)])
    tf, tr = min(7, max(0, f + df)), min(8, max(1, r + dr))
    promo = rng.choice(["", "", "", "q", "n", "k"])
    return f"{chr(97 + f)}{r}{chr(97 + tf)}{tr}{promo}"


def test_move_check_matches_rules(spark):
    rng = random.Random(11)
    rows = []
    for _ in range(3000):
        fen = random_fen(rng)
        rows.append((fen, random_move(rng, fen)))
    rows += [
        ("r3k2r/8/8/8/8/8/8/R3K2R w", "e1g1"), ("r3k2r/8/8/8/8/8/8/R3K2R w", "e1c1"),
        ("r3k2r/8/8/8/8/8/8/R3KB1R w", "e1g1"), ("r3k2r/8/8/8/8/8/8/R3K2R b", "e8c8"),
        ("8/4P3/8/8/8/8/8/4K2k w", "e7e8q"), ("8/4P3/8/8/8/8/8/4K2k w", "e7e8"),
        ("8/8/8/3pP3/8/8/8/4K2k w", "e5d6"), ("8/8/8/3p1P2/8/8/8/4K2k w", "f5e6"),
        ("rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w", "e2e4"), (None, "e2e4"),
        ("rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w", None), ("rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w", "E2E4"),
    ]
    df = spark.createDataFrame(rows, "prev_fen string, lm string")
    got = with_move_check(df, "prev_fen", "lm").collect()
    mismatches = [(r["prev_fen"], r["lm"], r["is_correct"]) for r in got if r["is_correct"] != legal(r["prev_fen"], r["lm"])]
    assert not mismatches, mismatches[:5]
    assert sum(r["is_correct"] for r in got) > 100


def test_material_balance(spark):
    rng = random.Random(5)
    fens = [random_fen(rng) for _ in range(200)] + [None]
    df = spark.createDataFrame([(f,) for f in fens], "fen string").withColumn("m", material_balance(F.col("fen")))
    for r in df.collect():
        if r["fen"] is None:
            assert r["m"] is None
            continue
        want = sum(VALUES[c.lower()] * (1 if c.isupper() else -1) for c in r["fen"].split(" ")[0] if c.isalpha())
        assert r["m"] == want
