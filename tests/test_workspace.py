"""Derived tables are written once, reused while their sources are unchanged, and rebuilt after a change."""

from __future__ import annotations

import os
import time

import pandas as pd

from rookery.workspace import derived_table


def test_derived_table_reuse_and_rebuild(spark, tmp_path):
    source = str(tmp_path / "numbers.parquet")
    pd.DataFrame({"n": [1, 2, 3]}).to_parquet(source, index=False)
    builds = []

    def build():
        builds.append(1)
        return spark.read.parquet(source).selectExpr("n * 10 AS m")

    first = sorted(r["m"] for r in derived_table(spark, [source], "tens", build).collect())
    again = sorted(r["m"] for r in derived_table(spark, [source], "tens", build).collect())
    assert first == again == [10, 20, 30] and len(builds) == 1

    time.sleep(1.1)
    pd.DataFrame({"n": [4, 5]}).to_parquet(source, index=False)
    os.utime(source)
    changed = sorted(r["m"] for r in derived_table(spark, [source], "tens", build).collect())
    assert changed == [40, 50] and len(builds) == 2
