"""Pipeline stages on repeated ids, missing values, clashing columns and empty tables.

All texts are made up for the tests.
"""

from __future__ import annotations

import pytest

pipeline = pytest.importorskip("corpus_pipeline")

SCHEMA = "doc_id bigint, text string, source string, position string, score string, bucket string"


def text(seed: int, size: int = 60) -> str:
    return " ".join(f"word{(seed * 37 + i * i) % 991}" for i in range(size))


ROWS = [(1, text(1), "a"), (2, text(1), "b"), (1, text(2), "a"),  # id 1 has two texts, one a copy
        (3, text(3), None), (4, text(3) + " end", "a"), (5, None, "a"), (6, "", "b"),
        (None, text(4), "a"), (None, text(5), "b"), (7, text(6), "a")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "p", "s", "b") for r in ROWS], SCHEMA)


def kept(result) -> set:
    return {(r.doc_id, r.text) for r in result.collect()}


def test_only_the_copies_themselves_go(spark, docs):
    unique = pipeline.without_exact_copies(spark, docs, "")
    everything = {(i, t) for i, t, _ in ROWS}
    assert kept(unique) == everything - {(1, text(1)), (5, None)}
    apart = pipeline.without_near_copies(spark, unique, "")
    assert kept(apart) == kept(unique) - {(4, text(3) + " end")}
    mixed = pipeline.in_mixed_order(spark, apart, "")
    assert kept(mixed) == kept(apart)
    assert unique.columns == apart.columns == mixed.columns == docs.columns


def test_stages_take_empty_tables(spark, docs):
    none = docs.limit(0)
    for stage in (pipeline.without_exact_copies, pipeline.without_near_copies, pipeline.in_mixed_order):
        assert stage(spark, none, "").count() == 0
