"""Stages of the corpus pipeline on rows without an id and on repeated rows, all made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import distinct_documents, mixed_sources

TEXTS = [" ".join(f"{name}{i}" for i in range(60)) for name in ("red", "green", "blue", "grey")]
ROWS = [
    (1, TEXTS[0], "a"), (1, TEXTS[0], "a"), (2, TEXTS[0], "b"), (None, TEXTS[0], "b"),
    (None, TEXTS[1], "a"), (None, TEXTS[1], "a"), (None, TEXTS[2], "b"), (1, TEXTS[3], "b"),
]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, source string")


def test_one_row_of_each_group_stays(spark, documents):
    left = Counter(map(tuple, distinct_documents(spark, documents, "").collect()))
    assert left == Counter([ROWS[0], ROWS[4], ROWS[6], ROWS[7]])


def test_every_row_is_taken_as_often_as_the_mix_says(spark, documents):
    taken = Counter(map(tuple, mixed_sources(spark, documents, "").collect()))
    words = {source: sum(60 * times for row, times in taken.items() if row[2] == source) for source in "ab"}
    assert set(taken) <= set(ROWS) and all(taken[row] >= 1 for row in ROWS if row[2] == "b")
    assert abs(words["a"] - 160) <= 60 and abs(words["b"] - 320) <= 60
