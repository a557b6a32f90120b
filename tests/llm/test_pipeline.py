"""Pipeline stages on documents whose ids are missing or repeated."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def rows():
    """Invented documents: some without an id, one row three times, two texts with the same id."""
    text = lambda i: " ".join(f"w{i}x{j}" for j in range(20))
    ids = [None, None, None, 7, 7, 7, 8, 8, 9, 10]
    texts = [0, 1, 2, 3, 3, 3, 4, 5, 6, 7]
    return [(i, text(t), "en", "a", len(text(t))) for i, t in zip(ids, texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(3)


def test_unique_lines_keeps_every_row(spark, docs, rows):
    assert Counter(map(tuple, corpus_pipeline.unique_lines(spark, docs, "").collect())) == Counter(rows)


def test_one_of_each_family_keeps_one_row_of_each_text(spark, docs, rows):
    assert Counter(map(tuple, corpus_pipeline.one_of_each_family(spark, docs, "").collect())) == Counter(set(rows))


def test_mixed_sources_takes_each_row_at_most_twice(spark, docs, rows):
    got = Counter(map(tuple, corpus_pipeline.mixed_sources(spark, docs, "").collect()))
    assert sum(got.values()) == 15  # one and a half times the ten equally long rows
    assert all(n <= 2 * Counter(rows)[row] for row, n in got.items())


def test_whole_pipeline_gives_packed_tokens(spark, data_root):
    packed = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert packed.where("octet_length(tokens) <> 2 * length OR length > capacity").count() == 0
    assert packed.select("doc_id").distinct().count() > 50
