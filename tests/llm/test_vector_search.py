import numpy as np
from pyspark.sql import functions as F

from tidelog.llm import vector_search as search


def by_brute_force(vectors, every, k):
    found = set()
    for q in range(0, len(vectors), every):
        scores = vectors @ vectors[q]
        near = [j for j in np.lexsort((np.arange(len(vectors)), -scores)) if j != q][:k]
        found |= {(q, r, int(j), int(scores[j])) for r, j in enumerate(near, 1)}
    return found


def test_equals_scoring_every_row(spark, monkeypatch):
    monkeypatch.setattr(search, "VECTORS_PER_BLOCK", 60)
    monkeypatch.setattr(search, "QUERIES_PER_BLOCK", 4)
    rng = np.random.default_rng(5)
    vectors = rng.integers(-3000, 3000, (250, 8))
    vectors[40:80] = vectors[40]  # ties
    vectors[7, 5:] = 0
    vectors[90:120, 3] *= 10**6  # one component far wider than the others
    rows = [(i, (v[:5] if i == 7 else v).tolist()) for i, v in enumerate(vectors)]
    rows += [rows[3], rows[50], *[rows[60]] * 9]  # repeated rows
    found = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 10 == 0, k=4)
    assert sorted(map(tuple, found.collect())) == sorted(by_brute_force(vectors, 10, 4))


def test_bounds_hold_and_rule_most_rows_out():
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 300, (4000, 32)).astype(np.int64)
    grid = search.Grid(vectors.min(axis=0).tolist(), vectors.max(axis=0).tolist())
    cells, exact = grid.cells(vectors), vectors[:50] @ vectors.T
    upper, spread = grid.bounds(vectors[:50], cells)
    assert (exact <= upper).all() and (exact >= upper - spread[:, None]).all()
    left = search.scan_cells(grid, vectors[:50], np.arange(50), cells, np.arange(4000), 5)
    assert 5 * 50 <= len(left) < 20 * 50


def test_copies_of_one_vector_are_few_candidates(spark):
    rows = spark.range(3000).select(F.col("id").alias("vec_id"), F.array(F.lit(5), F.lit(-2)).cast("array<long>").alias("vector"),
                                    (F.col("id") % 50 == 0).alias("is_query"))
    search.common.python_tasks(spark)
    assert search.candidates(rows, 5).count() <= 60 * 6
    found = search.top_k(rows, F.col("is_query")).filter("query_id in (0, 100)").collect()
    assert {tuple(r) for r in found} == {(0, i, i, 29) for i in range(1, 6)} | {(100, i + 1, i, 29) for i in range(5)}


def test_few_and_unusable_rows(spark, tmp_path):
    rows = [(0, [1.0, 0.5], 1), (50, [1.0, None], 1), (100, None, 1), (3, [float("nan"), 1.0], 1), (4, [-0.001, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    table.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert [tuple(r) for r in search.nearest_embeddings(spark, str(tmp_path)).collect()] == [(0, 1, 4, -256)]
    nothing = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert search.top_k(nothing, F.col("vec_id") % 2 == 0).count() == 0
