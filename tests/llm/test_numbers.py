"""Exact duplicates, whitening and resampling against brute-force versions, on small rows made up for these tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from airlake.llm import eigen, exact, radix, sampling, whitening

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {i: i + 32 for i in range(65, 91)}
#: Extra columns bear names that the operators use themselves.
SCHEMA = "doc_id long, text string, key string, row string, digest string, keep_id string, place string, bits string"


def _texts():
    rng = random.Random(5)
    words = ["Alpha", "beta", "gamma", "straße", "数据", "x1", "don't", "A-B"]
    texts = [" ".join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(60)]
    return texts + texts[:9] + texts[:4] * 5 + [None, None, "", " ", "one", "One", "é" * 3000, "word " * 20000, "z" * 700 + " tail"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, *["clash"] * 6) for i, t in enumerate(_texts())], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _groups():
    groups = defaultdict(list)
    for i, t in enumerate(_texts()):
        groups[t or ""].append(i)
    return groups


def test_duplicate_groups(docs, empty):
    expected = {i: (max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in _groups().items() for i in g}
    found = exact.duplicate_groups(docs).collect()
    assert len(found) == len(expected) and {r.doc_id: tuple(r)[1:] for r in found} == expected
    assert exact.duplicate_groups(empty).count() == 0


def test_duplicates_are_found_in_a_full_filter_too(docs, monkeypatch):
    monkeypatch.setattr(exact, "MOST_BITS", 3)
    found = exact.duplicate_groups(docs).where("kept").collect()
    assert {r.doc_id for r in found} == {max(g) for g in _groups().values()}


def test_distinct_documents_keep_all_columns(docs, empty):
    kept = exact.distinct_documents(docs)
    assert kept.columns == docs.columns and exact.distinct_documents(empty).count() == 0
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(g) for g in _groups().values())


def test_distinct_documents_with_null_and_repeated_keys(spark):
    rows = spark.createDataFrame([(None, "a"), (None, "a"), (3, "a"), (None, "b"), (None, "b"), (4, "c"), (4, "c"), (4, "d")], "doc_id long, text string")
    found = sorted(((r.doc_id, r.text) for r in exact.distinct_documents(rows).collect()), key=str)
    assert found == [(3, "a"), (4, "c"), (4, "d"), (None, "b")]


def test_exact_duplicates_need_no_python_workers(docs):
    plan = exact.duplicate_groups(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Pandas" not in plan


@pytest.mark.parametrize("shape", ["random", "equal eigenvalues", "blocks", "one direction", "two by two"])
def test_eigenvectors(shape):
    rng = np.random.default_rng(3)
    size = 2 if shape == "two by two" else 30
    x = rng.standard_normal((100, size))
    matrix = x.T @ x
    if shape == "equal eigenvalues":
        q = np.linalg.qr(rng.standard_normal((size, size)))[0]
        matrix = q @ np.diag([9.0, 9, 9, 5] + [1.0] * (size - 4)) @ q.T
    elif shape == "blocks":
        matrix = np.kron(np.eye(3), matrix[:10, :10])
    elif shape == "one direction":
        matrix = np.outer(x[0], x[0])
    values, vectors = eigen.leading(matrix, 4)
    top = np.linalg.eigvalsh(matrix)[::-1][:4]
    assert np.allclose(values, top, rtol=1e-12, atol=1e-12 * top[0])
    assert np.allclose(vectors @ vectors.T, np.eye(len(values)), atol=1e-12)
    assert np.allclose(vectors @ matrix, values[:, None] * vectors, atol=1e-11 * top[0])


def _vectors(spark, rows):
    return spark.createDataFrame([(i, x, "clash", "clash", 0) for i, x in enumerate(rows)], "vec_id long, vector array<long>, x string, key string, n int")


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(4)
    distinct = rng.integers(-300, 300, (50, 5)) * [9, 1, 5, 3, 7]
    rows = [*distinct.tolist(), *distinct[:20].tolist(), *[distinct[0].tolist()] * 40, None, [1, None, 3, 4, 5], [1, 2]]
    found = whitening.whiten(_vectors(spark, rows)).collect()
    assert len(found) == 4 * 110 and {r.n for r in found} == {50}
    z = np.array([[r.whitened for r in sorted(found, key=lambda r: r.component) if r.vec_id == i] for i in range(50)])
    assert np.allclose(z.T @ z / 50, np.eye(4), atol=1e-9) and np.allclose(z.mean(axis=0), 0, atol=1e-9)
    assert max(r.identity_error for r in found) < 1e-9
    sums = distinct.sum(axis=0)
    assert {r.vec_id: r.deviation for r in found if r.vec_id < 50} == {i: int(((50 * x - sums) ** 2).sum()) for i, x in enumerate(distinct)}
    variance = np.linalg.eigvalsh(np.cov(distinct.T, bias=True))[::-1]
    assert np.allclose(sorted({r.explained for r in found}, reverse=True), variance[:4] / variance.sum())


def test_whitening_without_variance(spark):
    assert whitening.whiten(_vectors(spark, [[1, 2], [1, 2]])).count() == 0
    assert whitening.whiten(_vectors(spark, [None])).count() == 0
    assert {r.component for r in whitening.whiten(_vectors(spark, [[1, 2], [3, 6], [5, 10]])).collect()} == {1}


def test_radix_ranks_equal_a_sort(spark, monkeypatch):
    monkeypatch.setattr(radix, "CHUNK", 16)
    rng = random.Random(6)
    numbers = [0, 1, -1, 2**63 - 1, -(2**63), 2047, 2048, *[rng.randint(-5000, 5000) for _ in range(60)]]
    rows = [(i, rng.choice(numbers), rng.randint(0, 3)) for i in range(400)]
    found = radix.ranks(spark.createDataFrame(rows, "id long, a long, b long"), ["b", "a"], "id").collect()
    keys = {i: (b, a) for i, a, b in rows}
    assert sorted(r["rank"] for r in found) == list(range(1, 401))
    assert [keys[r.id] for r in sorted(found, key=lambda r: r["rank"])] == sorted(keys.values())


def _features(text):
    found = WORD.findall((text or "").translate(LOWER))
    return len(found), [zlib.crc32(" ".join(found[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def test_resampling(docs, empty):
    target = docs.limit(0).union(docs.where(F.col("doc_id").isin(3, 7)))
    features = {i: _features(t) for i, t in enumerate(_texts())}
    s, t = Counter(b for _, f in features.values() for b in f), Counter(b for i in (3, 7) for b in features[i][1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000)))) for b in range(10000)]
    expected = {}
    for i, (n, f) in features.items():
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        expected[i] = (len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))))
    able = sorted((-expected[i][2], i) for i, (n, _) in features.items() if n >= 20)
    ranks = {i: k for k, (_, i) in enumerate(able[: 20 * len(able) // 100], 1)}
    found = sampling.resample(docs, target, percent=20).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (*x, ranks.get(i)) for i, x in expected.items()} and len(found) == len(expected)
    assert sampling.resample(empty, target).count() == 0
    assert sampling.resample(docs, empty).count() == len(expected)
