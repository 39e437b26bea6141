"""Sketched near duplicates, whitening and source divergence against brute force, SQL
and dense linear algebra.  All rows are made up."""

import os
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from procurelake.llm import divergence, sketch_duplicates, sketches, whitening
from tests.llm.test_corpus_operators import groups_by_hand


def test_sketched_groups_equal_brute_force(spark, odd_docs, monkeypatch):
    monkeypatch.setattr(sketch_duplicates, "BLOCK_TEXTS", 40)
    rnd, docs = random.Random(15), []
    for size in [1, 4, 5, 6, 10, 30, 60, 150] * 3:
        base = [f"W{rnd.randrange(60)}" for _ in range(size)]
        for _ in range(rnd.choice([1, 2, 60])):
            copy = list(base)
            for _ in range(rnd.randint(0, 3)):
                copy[rnd.randrange(size)] = f"new{rnd.randrange(9)}"
            docs.append((len(docs), " ".join(copy)))
    docs += [(len(docs), None), (len(docs) + 1, " ")]
    got = sketch_duplicates.sketch_duplicate_groups(spark.createDataFrame(docs, "doc_id bigint, text string"), 5, 85).collect()
    assert sorted(map(tuple, got)) == groups_by_hand(docs, 5, 85)
    found = sketch_duplicates.sketch_duplicate_groups(odd_docs).collect()
    assert len(found) == odd_docs.count() and {r.component_id for r in found if r.doc_id == 2} == {1}
    assert sketch_duplicates.sketch_duplicate_groups(odd_docs.limit(0)).count() == 0


def test_registers_merge_and_tell_similarity():
    rnd = np.random.default_rng(1)
    values = rnd.integers(0, 1 << 63, 3000, dtype=np.uint64)
    whole, left, right = (sketches.registers(v, np.array([0, len(v)]), 1024) for v in (values, values[:2400], values[600:]))
    assert (np.maximum(left, right) == whole).all()
    sizes = np.array([2400])  # 1,800 of 3,000 in common: 0.6
    assert sketches.likely_similar(left, right, sizes, sizes, 0.54).all()
    assert not sketches.likely_similar(left, right, sizes, sizes, 0.66).any()


def test_whitening_equals_dense_eigenvectors(spark):
    rnd = np.random.default_rng(2)
    rows = (rnd.standard_normal((300, 12)) * np.arange(12, 0, -1) / 10).tolist()
    rows += [rows[0], None, [1.0] * 11 + [None], [float("nan")] + [1.0] * 11, [1.0] * 11 + [float("inf")], [1.0]]
    table = spark.createDataFrame([(i, r, "x") for i, r in enumerate(rows)], "vec_id int, embedding array<float>, x string")
    got = whitening.whiten(table, "vec_id", "embedding").toPandas()
    assert sorted(got.vec_id.unique()) == list(range(301))
    x = np.floor(256 * np.array(rows[:301], np.float32).astype(float))
    fit = np.unique(x, axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    expected = ((x - fit.mean(axis=0)) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    wide = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.abs(np.abs(wide) - np.abs(expected)).max() < 1e-9
    assert got.identity_error.max() < 1e-9 and (got.n == len(fit)).all()
    assert got.explained[:4].to_numpy() == pytest.approx(values[::-1][:4] / values.sum())
    deviation = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert got[got.component == 1].sort_values("vec_id").deviation.to_list() == deviation.astype(int).tolist()


def test_whitening_without_spread(spark):
    def found(rows):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id int, embedding array<double>"), "vec_id", "embedding").count()

    assert found([]) == found([(1, None)]) == found([(1, [])]) == found([(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == 0
    assert found([(1, [1.0, 2.0]), (2, [3.0, 2.0])]) == 2  # one direction


def compare(spark, docs):
    documents = docs.select("text", "lang", "source").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    expected = con.sql(divergence.SOURCE_DIVERGENCE_SQL).fetchall()
    got = [tuple(r) for r in divergence.source_divergence(docs).collect()]
    assert sorted(got) == sorted(expected)
    return got


def test_divergence_equals_sql(spark, data_dir, odd_docs):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.001", "documents.parquet"))
    assert {r[2] for r in compare(spark, docs)} == {"pair", "term"}
    odd = odd_docs.withColumn("source", F.col("node"))
    compare(spark, odd)
    assert divergence.source_divergence(odd.limit(0)).count() == 0


def test_undominated_keeps_all_that_can_rank():
    rnd = np.random.default_rng(3)
    n, total, term = rnd.integers(1, 30, 3000), rnd.integers(1, 90, 3000), rnd.permutation(3000)
    kept = divergence.undominated(n, total, term, 5)
    dominators = [((n >= n[i]) & (total <= total[i]) & (term < term[i])).sum() for i in range(3000)]
    assert sorted(kept) == [i for i, d in enumerate(dominators) if d < 5]
