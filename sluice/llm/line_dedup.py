"""Lines that many documents repeat, as a keep bitmap for each document.

Only hashes move: each line becomes (key, document, position), range
partitioned and sorted by all three.  A line shared by very many documents
thus spreads over several partitions, where copies in one document lie side
by side and its first occurrence there is the row that counts.  Partial
counts of these rows give the number of documents per key.  The decisions
return to the documents as bitmaps, one bit per line; words of 64 lines that
all stay are left out.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored

#: Space, tab, line feed, vertical tab, form feed and carriage return.
BLANKS = " \t\n\x0b\f\r"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    slow = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(slow)


def text_lines(text: Column) -> Column:
    """The lines of a text; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def repeated_lines(
    docs: DataFrame, id_col: str, text_col: str, min_docs: int, min_chars: int, keep_first: bool
) -> DataFrame:
    """``id, pos`` of every line to drop: its key is in at least ``min_docs`` documents."""
    keys = F.transform(
        text_lines(ascii_lower(F.col(text_col))),
        lambda line: F.when(
            F.char_length(F.btrim(line, F.lit(BLANKS))) >= min_chars, F.xxhash64(F.btrim(line, F.lit(BLANKS)))
        ),
    )
    lines = stored(
        docs.select(F.col(id_col).alias("id"), F.posexplode(keys).alias("pos", "key")).where("key IS NOT NULL"),
        "line-keys",
    )
    in_document = F.row_number().over(Window.partitionBy("key", "id").orderBy("pos"))
    frequent = (
        lines.repartitionByRange("key", "id")
        .sortWithinPartitions("key", "id", "pos")
        .withColumn("nth", in_document)
        .where("nth = 1")
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.min(F.struct("id", "pos")).alias("first"))
        .where(F.col("n_docs") >= min_docs)
    )
    dropped = lines.join(stored(frequent.select("key", "first"), "frequent-lines"), "key")
    if keep_first:
        dropped = dropped.where(F.struct("id", "pos") != F.col("first"))
    return dropped.select("id", "pos")


def line_bitmaps(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``id_col, bitmap`` of the documents that lose lines.

    ``bitmap`` maps word number w to 64 bits; bit b is set if line 64w + b
    stays.  Absent words, and absent documents, keep all their lines.  A
    line's key is the line without blanks at its ends and with A-Z in lower
    case; keys shorter than ``min_chars`` never count as repeated.  With
    ``keep_first`` the first line with a key stays, by document and
    position; otherwise all its lines go.  Null texts have no key.  ``id_col`` must be unique.  Keys are compared by a
    64-bit hash.
    """
    dropped = repeated_lines(docs, id_col, text_col, min_docs, min_chars, keep_first)
    words = dropped.groupBy("id", F.expr("pos div 64").cast("int").alias("word")).agg(
        F.bitwise_not(F.bit_or(F.expr("shiftleft(1L, pos % 64)"))).alias("bits")
    )
    return words.groupBy(F.col("id").alias(id_col)).agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("bitmap")
    )


def kept_lines(lines: Column, bitmap: Column) -> Column:
    """The lines whose bit is set; all of them without a bitmap."""
    every = F.lit(-1).cast("long")
    words = F.transform(
        F.sequence(F.lit(0), F.floor(F.size(lines) / 64).cast("int")),
        lambda word: F.coalesce(F.element_at(bitmap, word), every),
    )
    packed = F.struct(words.alias("words"), lines.alias("lines"))
    chosen = F.transform(
        F.array(packed),
        lambda p: F.filter(
            p["lines"],
            lambda line, i: F.getbit(F.get(p["words"], F.floor(i / 64).cast("int")), F.pmod(i, F.lit(64))) == 1,
        ),
    )
    return F.when(bitmap.isNull(), lines).otherwise(F.element_at(chosen, 1))


def drop_repeated_lines(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_docs: int = 10,
    min_chars: int = 1,
    keep_first: bool = False,
) -> DataFrame:
    """``id_col, text, n_lines, n_dropped`` with the repeated lines taken out.

    A document that loses no line keeps its text as it is, null included;
    one that loses every line has an empty text.
    """
    bitmaps = line_bitmaps(docs, id_col, text_col, min_docs, min_chars, keep_first).withColumnRenamed(id_col, "id")
    both = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(bitmaps, "id", "left")
    lines = text_lines(F.col("text"))
    split = both.withColumn("kept", F.when(F.col("bitmap").isNotNull(), kept_lines(lines, F.col("bitmap"))))
    n_lines = F.size(lines).cast("long")
    return split.select(
        F.col("id").alias(id_col),
        F.when(F.col("kept").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n")).alias("text"),
        n_lines.alias("n_lines"),
        F.when(F.col("kept").isNull(), 0).otherwise(n_lines - F.size("kept")).cast("long").alias("n_dropped"),
    )


def documents_without_repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its number of lines, of dropped lines, and the SHA-256 of what stays."""
    cleaned = drop_repeated_lines(documents(spark, sf_dir))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )
