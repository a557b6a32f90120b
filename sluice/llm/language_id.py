"""Language identification by rank-order profiles of character n-grams.

A profile lists the most frequent n-grams of a language in order.  A
document's own list is compared with each: every n-gram counts by how many
places it is out of place, and one missing from the profile counts in full.
The language with the least total wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import documents

#: N-grams in a profile, and at most in a document's list.
PROFILE_SIZE = 300

UNKNOWN = "und"


def gram_codes(text: str) -> np.ndarray:
    """Codes of all n-grams of 1 to 3 characters; words are lower case and have a space on either side."""
    words = regex.sub(r"[^\p{L}\p{M}]+", " ", f" {text.lower()} ")
    chars = np.frombuffer(words.encode("utf-32-le", "replace"), "<u4").astype(np.int64)
    pairs = chars[:-1] << 21 | chars[1:]  # a code point has 21 bits
    return np.concatenate([chars[chars != 32], pairs, pairs[:-1] << 21 | chars[2:]])


def ranked_grams(text: str, size: int) -> np.ndarray:
    """The text's most frequent n-grams in order, ties by code."""
    codes, counts = np.unique(gram_codes(text), return_counts=True)
    return codes[np.argsort(-counts, kind="stable")[:size]]


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``lang, gram, n`` of ``lang, text``, summed over some million n-grams at a time."""
    held: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def total(lang: str) -> pa.RecordBatch:
        codes, counts = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        sizes.pop(lang)
        langs = pa.array([lang]).take(pa.array(np.zeros(len(codes), np.int32)))
        return pa.RecordBatch.from_arrays([langs, pa.array(codes), pa.array(counts)], names=["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            held.setdefault(lang, []).append(codes := gram_codes(text))
            sizes[lang] = sizes.get(lang, 0) + len(codes)
            if sum(sizes.values()) > 4_000_000:
                yield total(max(sizes, key=sizes.get))
    for lang in list(held):
        yield total(lang)


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> list[tuple[str, int, int]]:
    """``(lang, gram, rank)`` from all rows of ``lang, text``; ``size`` entries per language reach the driver."""
    counts = (
        labelled.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(_count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    # A filter on the plain number lets each task drop all but its own first ones before the shuffle.
    nth = F.row_number().over(Window.partitionBy("lang").orderBy(F.col("n").desc(), "gram"))
    first = counts.withColumn("nth", nth).where(F.col("nth") <= size)
    return [tuple(row) for row in first.select("lang", "gram", F.col("nth") - 1).collect()]


def identify(docs: DataFrame, profiles: list[tuple[str, int, int]], size: int = PROFILE_SIZE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of any columns of these names.

    ``score`` is 1 for a list in the very order of the profile and 0 if they
    share nothing.  A text that is null or has no letter, and every text if
    there are no profiles, gives ``und`` and 0.  Ties go to the language
    first in code-point order.
    """
    langs = sorted({lang for lang, _, _ in profiles})
    grams = np.unique(np.array([gram for _, gram, _ in profiles], np.int64))
    ranks = np.full((len(grams), len(langs)), -1, np.int64)
    for lang, gram, rank in profiles:
        ranks[np.searchsorted(grams, gram), langs.index(lang)] = rank

    def guess(text: str | None) -> tuple[str, float]:
        if not langs or text is None or not regex.search(r"\p{L}", text):
            return UNKNOWN, 0.0
        own = ranked_grams(text, size)
        at = np.minimum(np.searchsorted(grams, own), len(grams) - 1)
        theirs = np.where((grams[at] == own)[:, None], ranks[at], -1)
        places = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(own))[:, None]))
        totals = places.sum(axis=0)
        best = int(totals.argmin())
        return langs[best], 1 - float(totals[best]) / (size * len(own))

    @F.pandas_udf("lang_pred string, score double")
    def guesses(texts):
        import pandas as pd

        return pd.DataFrame([guess(text) for text in texts], columns=["lang_pred", "score"])

    others = [F.col(f"doc.{c}") for c in docs.columns if c not in ("lang_pred", "score")]
    guessed = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("doc"), guesses("text").alias("guess"))
    return guessed.select(*others, "guess.lang_pred", "guess.score")


def held_out(id_column: Column) -> Column:
    """A third of the documents, by checksum of their id, that no profile learns from."""
    return F.crc32(id_column.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels of those that aren't held out."""
    docs = documents(spark, sf_dir)
    profiles = learn_profiles(docs.where(~held_out(F.col("doc_id"))))
    return identify(docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text"), profiles).drop("text")
