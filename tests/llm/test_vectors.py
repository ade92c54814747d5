"""Vector searches against all products, with ties, copies and vectors that take no part."""

import math

import numpy as np
import pytest

from hourglass.llm.binary_codes import nearest_by_codes
from hourglass.llm.inner_product_search import top_inner_products
from hourglass.llm.suffix_array import longest_repeats, suffix_array

SCHEMA = "vec_id long, embedding array<double>, label int, block int, length int"


@pytest.fixture(scope="module")
def rows():
    r = np.random.default_rng(2)
    made = {i: (r.standard_normal(16) * r.choice([0.1, 1, 5])).tolist() for i in range(400)}
    made |= {i: made[3] for i in range(400, 440)}  # ties
    return made | {500: None, 501: [0.0] * 16, 502: [math.nan, *[1.0] * 15], 503: [None, *[1.0] * 15], 504: [math.inf] * 16, 505: []}


@pytest.fixture(scope="module")
def vectors(spark, rows):
    return spark.createDataFrame([(i, v, 1, 2, 3) for i, v in rows.items()], SCHEMA)


def best(rows, query, k, number):
    scores = [(-sum(number(a) * number(b) for a, b in zip(rows[query], v, strict=False)), i) for i, v in rows.items() if i != query]
    return [(i, -s) for s, i in sorted(scores)[:k]]


def test_whole_number_products_are_exact(vectors, rows):
    proper = {i: v for i, v in rows.items() if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = top_inner_products(vectors, vectors.filter("vec_id % 25 = 0"), k=5).toPandas()
    assert set(found.query_id) == {i for i in proper if i % 25 == 0}
    for query, own in found.groupby("query_id"):
        own = own.sort_values("rank")
        assert list(zip(own.vec_id, own.score, strict=True)) == best(proper, query, 5, lambda x: math.floor(256 * x))


def test_codes_find_nearly_all_neighbours(vectors, rows):
    proper = {i: v for i, v in rows.items() if v and all(x is not None and math.isfinite(x) for x in v) and any(v)}
    found = nearest_by_codes(vectors, vectors.filter("vec_id % 10 = 0"), k=20).toPandas()
    hits = sum(len(set(own.vec_id) & {i for i, _ in best(proper, query, 20, float)}) for query, own in found.groupby("query_id"))
    assert hits >= 0.95 * len(found) and len(found) == 20 * sum(i % 10 == 0 for i in proper)


@pytest.mark.parametrize("search", [top_inner_products, nearest_by_codes])
def test_few_or_no_vectors(spark, search):
    none = spark.createDataFrame([], SCHEMA)
    assert search(none, none).collect() == []
    two = spark.createDataFrame([(1, [1.0, 2.0], 0, 0, 0), (2, [3.0], 0, 0, 0)], SCHEMA)
    assert [(r.query_id, r.vec_id) for r in search(two, two.filter("vec_id = 1")).collect()] == [(1, 2)]


def test_suffix_arrays_equal_sorting():
    r = np.random.default_rng(1)
    for _ in range(200):
        text = np.append(r.integers(1, r.integers(2, 6), r.integers(1, 60)), 0)
        plain = text.tolist()
        assert suffix_array(text, 100).tolist() == sorted(range(len(plain)), key=lambda i: plain[i:])
        repeats = longest_repeats(text, 4)
        for i in range(len(plain) - 4):
            assert (repeats[i] >= 4) == any(plain[i : i + 4] == plain[j : j + 4] for j in range(len(plain) - 4) if j != i)
