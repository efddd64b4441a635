"""Similarity and recommendations do not depend on how many blocks the products are multiplied in."""

import math
from collections import defaultdict

import pytest

from emporia.operators import recommend
from tests.helpers import assert_rows_equal, rows_of


def _matrix(spark):
    rows = [(c, p * 10, 1 + (c * p) % 3) for c in range(1, 40) for p in range(1, 13) if c * p * (c + p) % 7 in (1, 3)]
    return spark.createDataFrame(rows, "customer_id bigint, product_id bigint, quantity bigint")


@pytest.mark.parametrize("values", [12, 40])
def test_blocks_of_products_give_the_same_rows(spark, monkeypatch, values):
    matrix = _matrix(spark)
    similarity = recommend.product_similarity(matrix)
    whole = rows_of(similarity), rows_of(recommend.recommend_products(matrix, similarity))
    monkeypatch.setattr(recommend, "BLOCK_VALUES", values)
    parts = recommend.product_similarity(matrix)
    assert whole[0] and whole[1]
    assert_rows_equal(rows_of(parts), whole[0])
    assert_rows_equal(rows_of(recommend.recommend_products(matrix, similarity)), whole[1])


def test_empty_matrix_recommends_nothing(spark):
    matrix = _matrix(spark).limit(0)
    similarity = recommend.product_similarity(matrix)
    assert rows_of(similarity) == [] and rows_of(recommend.recommend_products(matrix, similarity)) == []


def test_very_many_products_match_plain_sums(spark):
    """Twenty thousand products, one customer who bought a tenth of them, in several blocks and runs."""
    bought = {c: {(c * 7919 + j * j * 31) % 20_000: 1 + (c + j) % 3 for j in range(6)} for c in range(400)}
    bought[400] = {p: 1 for p in range(0, 20_000, 10)}
    bought |= {500 + p: {p: 2} for p in range(20_000)}
    rows = [(c, p, q) for c, basket in bought.items() for p, q in basket.items()]
    matrix = spark.createDataFrame(rows, "customer_id bigint, product_id bigint, quantity bigint")
    asked = spark.createDataFrame([(c,) for c in range(40)], "customer_id bigint")
    owners, length = defaultdict(dict), defaultdict(int)
    for c, p, q in rows:
        owners[p][c] = q
        length[p] += q * q
    expected = []
    for c in range(40):
        scores = defaultdict(float)
        for p, q in bought[c].items():
            dots = defaultdict(int)
            for other, units in owners[p].items():
                for b, more in bought[other].items():
                    dots[b] += units * more
            for b in dots.keys() - bought[c].keys():
                scores[b] += q * dots[b] / math.sqrt(length[p] * length[b])
        ranked = sorted((-round(s, 9), p) for p, s in scores.items())[:3]
        expected += [(c, rank + 1, p, -s) for rank, (s, p) in enumerate(ranked)]
    similarity = recommend.product_similarity(matrix)
    assert_rows_equal(rows_of(recommend.recommend_products(matrix, similarity, customers=asked)), expected)


def test_blocks_are_no_wider_than_the_products():
    """A run of columns beyond the last product would be multiplied for every customer, all zeros."""
    assert [recommend._run_width(products) for products in (1, 80, 2_000, 20_000)] == [1, 80, 2_000, 200]
