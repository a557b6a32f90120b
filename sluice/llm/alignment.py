"""Alignment of the tokens that two tokenizers make of the same text.

Both token rows cover the same bytes.  Places where a token of either ends cut
them into groups, the smallest pieces of text that both split without a
remainder.  Groups are found by pointer jumping: every token points to the
token reaching farthest to the right among those that overlap it, and all
pointers are doubled at once until each leads to the last token of its group.

Two tokens of one group are linked.  How many documents link a pair of ids
tells which ids of the vocabularies stand for each other.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored
from sluice.llm.vocabulary import RANKS, byte_level, read_ranks

PIECES = "piece_bpe_32k.model"

#: Characters that are aligned together.
BATCH_CHARS = 1 << 20

#: In a group with more links than this, equal ids are counted before they are linked.
LARGE_GROUP = 64

#: Most pairs that are sent to all executors; the others are joined by a shuffle.
FREQUENT_PAIRS = 1 << 18


class Tokenizers:
    """Both tokenizers, and the bytes of each of their tokens."""

    def __init__(self, ranks: bytes, pieces: bytes):
        vocabulary = read_ranks(ranks)
        self.byte_level = byte_level(vocabulary)
        self.piece_level = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        names = map(self.piece_level.id_to_piece, range(self.piece_level.get_piece_size()))
        is_byte = self.piece_level.is_byte
        self.piece_bytes = [bytes([int(p[3:5], 16)]) if is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.n_pieces = len(self.piece_bytes)
        self.a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.a_sizes[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self.b_sizes = np.array([len(token) for token in self.piece_bytes])
        self.printed = printed_ids(max(len(self.a_sizes), self.n_pieces))

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both for a space and the text; none where the pieces don't add up to it."""
        if text:
            pieces = self.piece_level.encode(text)
            if b"".join(map(self.piece_bytes.__getitem__, pieces)) == f" {text}".encode():
                return self.byte_level.encode_to_numpy(f" {text}", disallowed_special=()).astype(np.int64), np.array(pieces, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def printed_ids(n: int) -> np.ndarray:
    """Ids from 0 to ``n - 1`` in decimals, followed by one of ``,|;`` or nothing, filled up with zero bytes."""
    width = len(str(n)) + 1
    return np.array([[f"{i}{mark}".encode() for i in range(n)] for mark in (",", "|", ";", "")], f"S{width}")


def token_groups(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The group of each token, numbered from 0, given where the tokens of either side end."""
    n = len(a_ends)
    over_a, over_b = np.searchsorted(b_ends, a_ends), np.searchsorted(a_ends, b_ends)
    own = np.arange(n, n + len(b_ends))
    last = a_ends[over_b] == b_ends
    pointers = np.concatenate([n + over_a, np.where(last, own, over_b)])
    while not np.array_equal(further := pointers[pointers], pointers):
        pointers = further
    groups = (np.cumsum(last) - 1)[pointers - n]
    return groups[:n], groups[n:]


def linked_ids(a: np.ndarray, b: np.ndarray, a_groups: np.ndarray, b_groups: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray):
    """``group, id of a, id of b, links`` of all linked pairs; a pair may come more than once."""
    a_starts, b_starts = np.cumsum(a_counts) - a_counts, np.cumsum(b_counts) - b_counts
    large = a_counts * b_counts > LARGE_GROUP
    times = np.where(large, 0, b_counts)[a_groups]
    left = np.repeat(np.arange(len(a)), times)
    right = np.arange(len(left)) - np.repeat(np.cumsum(times) - times, times) + b_starts[a_groups[left]]
    yield a_groups[left], a[left], b[right], np.ones(len(left), np.int64)
    for g in np.flatnonzero(large):
        ours, n_ours = np.unique(a[a_starts[g] : a_starts[g] + a_counts[g]], return_counts=True)
        theirs, n_theirs = np.unique(b[b_starts[g] : b_starts[g] + b_counts[g]], return_counts=True)
        one, other = np.repeat(ours, len(theirs)), np.tile(theirs, len(ours))
        yield np.full(len(one), g), one, other, np.outer(n_ours, n_theirs).ravel()


def align(texts: list[str | None], tokenizers: Tokenizers) -> list[pa.Array]:
    """``n_a, n_b, n_groups, n_links, groups_sha256, links`` of each text."""
    encoded = [tokenizers.encode(text) for text in texts]
    a, b = (np.concatenate(side) for side in zip(*encoded))
    n_a, n_b = (np.array([len(ids) for ids in side]) for side in zip(*encoded))
    # Both sides of a text have the same number of bytes, so the texts can be aligned as one.
    a_groups, b_groups = token_groups(np.cumsum(tokenizers.a_sizes[a]), np.cumsum(tokenizers.b_sizes[b]))
    a_counts, b_counts = np.bincount(a_groups), np.bincount(b_groups)
    ends = np.cumsum(b_counts)
    owner = np.repeat(np.arange(len(texts)), n_b)[ends - 1]
    n_groups = np.bincount(owner, minlength=len(texts))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, owner, a_counts * b_counts)

    # Tokens in the order of their groups, those of the first tokenizer in front; marks: 0 , 1 | 2 ; 3 nothing.
    printed = np.zeros(len(a) + len(b), tokenizers.printed.dtype)
    a_last, b_last = (np.diff(groups, append=-1) != 0 for groups in (a_groups, b_groups))
    b_marks = np.where(b_last, 2, 0)
    b_marks[np.cumsum(n_b)[n_b > 0] - 1] = 3
    printed[np.arange(len(a)) + (ends - b_counts)[a_groups]] = tokenizers.printed[a_last.astype(int), a]
    printed[np.arange(len(b)) + np.cumsum(a_counts)[b_groups]] = tokenizers.printed[b_marks, b]
    to = np.cumsum(n_a + n_b)
    digest = lambda tokens: hashlib.sha256(tokens.tobytes().translate(None, b"\0")).hexdigest() if len(tokens) else ""
    digests = [digest(printed[start:end]) for start, end in zip(to - n_a - n_b, to)]

    parts = zip(*linked_ids(a, b, a_groups, b_groups, a_counts, b_counts))
    group, one, other, links = (np.concatenate(part) for part in parts)
    pair = one * tokenizers.n_pieces + other
    order = np.lexsort((pair, owner[group])) if len(pair) else np.zeros(0, np.int64)
    text, pair, links = owner[group][order], pair[order], links[order]
    new = np.flatnonzero(np.r_[True, (pair[1:] != pair[:-1]) | (text[1:] != text[:-1])]) if len(pair) else order
    links = np.add.reduceat(links, new) if len(new) else links
    offsets = np.searchsorted(text[new], np.arange(len(texts) + 1))
    pairs = pa.StructArray.from_arrays([pa.array(pair[new]), pa.array(links)], names=["pair", "links"])
    counts = [pa.array(column, pa.int64()) for column in (n_a, n_b, n_groups, n_links)]
    return [*counts, pa.array(digests, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)]


def token_links(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str, text_col: str) -> DataFrame:
    """``id``, the columns of ``align``, and in ``links`` each pair of ids (first id times size of the second vocabulary plus second id)."""
    with open(ranks_file, "rb") as ranks, open(pieces_file, "rb") as pieces:
        models = ranks.read(), pieces.read()

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = Tokenizers(*models)
        for batch in batches:
            texts, start, held = batch.column(1).to_pylist(), 0, 0
            for end, text in enumerate(texts, 1):
                held += len(text or "")
                if held >= BATCH_CHARS or end == len(texts):
                    columns = align(texts[start:end], tokenizers)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:end], *columns], names=names)
                    start, held = end, 0

    names = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"]
    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, links array<struct<pair: long, links: long>>"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(aligned, schema)


def pair_counts(links: DataFrame, n_pieces: int) -> DataFrame:
    """``pair, n_docs, best``: documents that link the pair, and whether no other pair of its first id has more."""
    counts = links.groupBy("pair").agg(F.count("*").alias("n_docs"))
    # A window holds the pairs of one id, at most as many as the second vocabulary has.
    most = F.max("n_docs").over(Window.partitionBy(F.floor(F.col("pair") / n_pieces)))
    return counts.withColumn("best", F.col("n_docs") == most)


def align_tokens(docs: DataFrame, ranks_file: str, pieces_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row of ``docs``.

    ``ranks_file`` is a byte-level vocabulary as ranks, ``pieces_file`` a
    SentencePiece model that puts a space before a text; the first tokenizer
    gets that space too.  Special strings inside a text are plain text.
    ``n_best`` counts the links whose pair of ids is the one that most
    documents link for its first id, ties included; ``count_sum`` adds up
    over all links how many documents link their pair.

    A text that is null or empty, or that the pieces don't reproduce byte by
    byte, has no tokens: zeros and an empty string.  Repeated rows each count
    and each give a row, other columns are ignored, and an empty table gives none.
    """
    aligned = stored(token_links(docs, ranks_file, pieces_file, id_col, text_col), "aligned-tokens")
    aligned = aligned.withColumn("row", F.monotonically_increasing_id())
    links = aligned.select("row", F.explode("links").alias("link")).select("row", "link.*")
    n_pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_file).get_piece_size()
    counts = stored(pair_counts(links, n_pieces), "pair-counts")

    # At most FREQUENT_PAIRS pairs can each have more than that part of the sum.
    total = counts.agg(F.sum("n_docs")).first()[0] or 0
    frequent = F.broadcast(counts.where(F.col("n_docs") * FREQUENT_PAIRS > total))
    rare = counts.where(F.col("n_docs") * FREQUENT_PAIRS <= total)
    both = links.join(frequent, "pair").unionByName(links.join(frequent, "pair", "left_anti").join(rare, "pair"))
    sums = both.groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("n_best"), F.sum(F.col("links") * F.col("n_docs")).alias("count_sum")
    )
    filled = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")]
    columns = [F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", *filled, "groups_sha256"]
    return aligned.drop("links").join(sums, "row", "left").select(*columns)


def document_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the byte-level and the piece-level tokens of every document align."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(documents(spark, sf_dir), os.path.join(folder, RANKS), os.path.join(folder, PIECES))
