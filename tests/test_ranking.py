"""Ranking inside groups when one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from ohmflow.operators.summary import rank_within


def test_hot_group_is_spread_and_numbered_exactly(spark):
    rows = [("hot", f"p{i:05d}", i % 7) for i in range(6000)]
    rows += [(f"g{j}", f"q{j}-{i}", i) for j in range(40) for i in range(j % 5 + 1)]
    df = spark.createDataFrame(rows, "grp string, name string, k int")
    ranked = rank_within(df, "grp", [F.col("k"), F.col("name")], "pos")
    got = {(r["grp"], r["name"]): r["pos"] for r in ranked.collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((k, n) for grp, n, k in rows if grp == g)
        for pos, (_, n) in enumerate(members, start=1):
            expected[(g, n)] = pos
    assert got == expected
