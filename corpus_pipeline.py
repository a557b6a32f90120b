"""Turn a table of documents into packed training sequences.

Each stage takes all documents that the one before kept, and all but the last
return them with the columns they came with.  ``run`` writes every stage's
result to the shared folder and gives the next stage what it reads back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.language_id import UNKNOWN, identify, learn_profiles
from sluice.llm.line_dedup import drop_repeated_lines
from sluice.llm.mixing import mix, word_count
from sluice.llm.packing import pack_texts
from sluice.llm.similarity_join import similar_documents
from sluice.llm.storage import documents, stored
from sluice.llm.vocabulary import RANKS

#: Below this likeness to its best profile, a text is in none of the languages; plain prose is above 0.4.
LEAST_LANGUAGE_SCORE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or in no language that the corpus labels."""
    guessed = identify(docs, learn_profiles(docs))
    kept = guessed.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE))
    return kept.select(docs.columns)


def with_row_ids(docs: DataFrame) -> DataFrame:
    """``docs`` with a ``row_id`` that no other row has, in the order of ``doc_id``.

    It is ``doc_id`` itself if all rows have one of their own.  Otherwise the
    rows are sorted and numbered, and stored so that the numbers stay.
    """
    own = docs.withColumn("row_id", F.col("doc_id").cast("long"))
    if own.groupBy("row_id").count().where("row_id IS NULL OR count > 1").isEmpty():
        return own
    # The position parts rows with the same doc_id, so that many of them are not one task's work.
    placed = docs.withColumn("row_position", F.monotonically_increasing_id()).sort("doc_id", "row_position")
    return stored(placed.drop("row_position").withColumn("row_id", F.monotonically_increasing_id()), "numbered-documents")


def unique_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave a line that ten or more documents share only where it comes first."""
    rows = with_row_ids(docs)
    cleaned = drop_repeated_lines(rows, id_col="row_id", keep_first=True).select("row_id", "text")
    others = rows.drop("text", "n_chars").join(cleaned, "row_id")
    return others.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def one_of_each_family(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each family of near copies: 5-word shingles, similarity 0.8."""
    rows = with_row_ids(docs)
    families = similar_documents(rows, id_col="row_id", words=5, percent=80)
    return rows.join(families.where("row_id = component_id").select("row_id"), "row_id", "left_semi").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that sources reach their target weights and languages keep their shares."""
    rows = with_row_ids(docs)
    sizes = rows.select(F.col("row_id").alias("doc_id"), "source", "lang", word_count(F.col("text")).alias("size"))
    copies = mix(sizes).where("copies > 0").select(F.col("doc_id").alias("row_id"), "copies")
    repeated = rows.join(copies, "row_id")
    return repeated.withColumn("copies", F.explode(F.sequence(F.lit(1), "copies"))).select(docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 256 to 4096 tokens, with the tokens of each document in them."""
    return pack_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))


STAGES = [
    ("known languages", known_languages),
    ("unique lines", unique_lines),
    ("one of each family", one_of_each_family),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
