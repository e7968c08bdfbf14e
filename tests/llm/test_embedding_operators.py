"""Embedding operators on small made-up vectors, against brute force."""

import numpy as np
from pyspark.sql import functions as F

from ohmflow.llm import embedding_dedup, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, label int, n_links string"


def made_up_vectors():
    draw = np.random.default_rng(8)
    base = draw.normal(size=(6, 16))
    x = np.concatenate([np.repeat(base, 12, 0) + 0.12 * draw.normal(size=(72, 16)), np.repeat(base[:2], 3, 0), draw.normal(size=(40, 16))]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2 if i % 11 else None, "x") for i, v in enumerate(x)]
    nan = [float("nan")] + [1.0] * 15
    return rows + [(500, None, 0, "x"), (501, [0.0] * 16, 0, "x"), (502, nan, 0, "x"), (503, [None] + [1.0] * 15, 0, "x")], x.astype(float)


def test_embedding_links_match_all_pairs(spark):
    rows, x = made_up_vectors()
    got = {r["vec_id"]: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([-i if r[2] is None else r[2] for i, r in enumerate(rows[:len(x)], 1)])
    links = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    reach = np.linalg.matrix_power(links.astype(float), 1) > 0
    for _ in range(8):
        reach = (reach.astype(float) @ reach) > 0
    assert [got[i]["n_links"] for i in range(len(x))] == (links.sum(1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == reach.argmax(1).tolist()
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in range(500, 504))


def test_search_finds_the_nearest(spark):
    rows, x = made_up_vectors()
    got = nearest_neighbours.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 20 == 0, k=5).collect()
    found = {}
    for r in sorted(got, key=lambda r: (r["query_id"], r["rank"])):
        assert abs(r["score"] - x[r["query_id"]] @ x[r["vec_id"]]) < 1e-9 and r["query_id"] != r["vec_id"]
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    assert sorted(found) == list(range(0, len(x), 20))
    hits = 0
    for q, ids in found.items():
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({*np.lexsort((np.arange(len(x)), -scores))[:5].tolist()} & {*ids})
    assert hits >= 0.9 * 5 * len(found)


def test_small_tables_give_every_candidate(spark):
    x = np.random.default_rng(2).normal(size=(120, 8))
    for n in (1, 2, 15, 21, 22, 70):
        df = spark.createDataFrame([(i, v.tolist(), 0, "x") for i, v in enumerate(x[:n])], SCHEMA)
        found = {r["query_id"]: r["count"] for r in nearest_neighbours.search(df, F.col("vec_id") % 20 == 0).groupBy("query_id").count().collect()}
        assert found == ({i: min(20, n - 1) for i in range(0, n, 20)} if n > 1 else {})


def test_search_among_many_equal_vectors(spark):
    draw = np.random.default_rng(9)
    x = draw.normal(size=(3000, 16))
    x[::3] = 2 * x[0]
    rows = [(i, v.tolist(), 0, "x") for i, v in enumerate(x)]
    got = nearest_neighbours.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 60 == 0).collect()
    hits = sum(r["vec_id"] in [i for i in range(0, 63, 3) if i != r["query_id"]][:20] for r in got)
    assert hits >= 0.97 * 20 * 50


def test_hilbert_neighbours_touch():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    place = nearest_neighbours.hilbert(grid, 3)
    assert sorted(place) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(place)], axis=0)).sum(1) == 1).all()


def test_embedding_operators_on_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert embedding_dedup.near_duplicates(empty).count() == 0
    assert nearest_neighbours.search(empty, F.col("vec_id") % 20 == 0).count() == 0
