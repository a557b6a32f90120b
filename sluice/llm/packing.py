"""Pack documents into training sequences of several permitted lengths.

Best fit, longest piece first: a piece goes to the open sequence that it
leaves the least room in.  If none has room, the length that costs least for
each word it can still receive is opened, so that long sequences open while
there is much to fill them with, and short ones near the end.  At last each
sequence shrinks to the cheapest permitted length that holds its contents.

Texts are encoded once.  Only the lengths of their pieces take part in the
packing; the tokens join their places afterwards.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored
from sluice.llm.vocabulary import RANKS, byte_level, read_ranks

#: Permitted sequence lengths in tokens, with the cost of one: linear work, and attention that grows with the square.
COSTS = {length: length * (1 + length / 8192) for length in (256, 512, 1024, 2048, 4096)}

#: Texts that are encoded before their tokens are handed on.
TEXTS = 500


def best_fit(lengths: np.ndarray, costs: Mapping[int, float]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the length of each sequence.

    ``lengths`` run from the largest down; none is above the largest permitted length.
    """
    room: dict[int, list[int]] = {}  # open sequences by the room that is left
    open_rooms = 0  # bit r is set if a sequence with room r is open
    used: list[int] = []
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    capacity: list[int] = []
    to_come = int(lengths.sum())
    for i, length in enumerate(lengths.tolist()):
        to_come -= length
        fitting = open_rooms >> length
        if fitting:
            left = length + (fitting & -fitting).bit_length() - 1
            b = room[left].pop()
            if not room[left]:
                open_rooms ^= 1 << left
        else:
            left = min(
                (c for c in costs if c >= length), key=lambda c: (costs[c] / (length + min(c - length, to_come)), c)
            )
            b = len(used)
            used.append(0)
            capacity.append(left)
        bins[i], offsets[i] = b, used[b]
        used[b] += length
        left -= length
        if left:
            room.setdefault(left, []).append(b)
            open_rooms |= 1 << left
    sizes = [min((c for c in costs if c >= n), key=lambda c: (costs[c], c)) for n in used]
    return bins, offsets, np.array(sizes, np.int64)


def pack(docs: DataFrame, costs: Mapping[int, float] = COSTS) -> DataFrame:
    """Places of documents in sequences, from ``doc_id, length``.

    Returns ``sequence_id, capacity, offset, doc_id, start, length``: the
    tokens ``start`` to ``start + length`` of the document lie at ``offset``.
    A document longer than the largest permitted length is cut into pieces.
    Repeated rows are packed as often as they come; null and zero lengths
    need no place.  Documents are dealt over tasks by hash and each task
    fills sequences of its own; it holds a few numbers per piece.
    """
    largest = max(costs)
    pieces = (
        docs.where("length > 0")
        .select(
            "doc_id",
            F.col("length").cast("long").alias("whole"),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col("length").cast("long") - 1, F.lit(largest).cast("long"))).alias("start"),
        )
        .select("doc_id", "start", F.least(F.col("whole") - F.col("start"), F.lit(largest)).alias("length"))
        .repartition(F.xxhash64("doc_id", "start"))
        .sortWithinPartitions(F.col("length").desc(), "doc_id", "start")
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (filled := [batch for batch in batches if batch.num_rows]):
            return
        table = pa.Table.from_batches(filled)
        bins, offsets, sizes = best_fit(table.column("length").to_numpy(), costs)
        first = TaskContext.get().partitionId() << 33
        packed = pa.table(
            {
                "sequence_id": pa.array(first + bins),
                "capacity": pa.array(sizes[bins]),
                "offset": pa.array(offsets),
                "doc_id": table.column("doc_id"),
                "start": table.column("start"),
                "length": table.column("length"),
            }
        )
        yield from packed.to_batches(max_chunksize=100_000)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.mapInArrow(
        place, f"sequence_id long, capacity long, offset long, doc_id {kind}, start long, length long"
    )


def token_width(ranks: bytes) -> str:
    """The numpy type of packed token ids: two bytes each, lowest first, or four for a vocabulary of over 65,536."""
    return "<u2" if max(read_ranks(ranks).values()) < 1 << 16 else "<u4"


def token_pieces(docs: DataFrame, ranks_file: str, largest: int) -> DataFrame:
    """``doc_id, start, length, tokens``: texts as tokens, cut after every ``largest`` of them."""
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    width = token_width(ranks)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level(read_ranks(ranks))
        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS):
                part = batch.slice(first, TEXTS)
                tokens = [tokenizer.encode_to_numpy(text or "", disallowed_special=()) for text in part.column(1).to_pylist()]
                sizes = np.array([len(t) for t in tokens])
                row = np.repeat(np.arange(len(sizes)), -(-sizes // largest))
                start = (np.arange(len(row)) - np.searchsorted(row, row)) * largest
                length = np.minimum(sizes[row] - start, largest)
                joined = np.concatenate(tokens).astype(width)
                ends = pa.array(np.r_[0, np.cumsum(length)] * joined.itemsize, pa.int64())
                pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(row), [None, ends.buffers()[1], pa.py_buffer(joined)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pieces.cast(pa.binary())],
                    names=["doc_id", "start", "length", "tokens"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(encoded, f"doc_id {kind}, start long, length long, tokens binary")


def pack_texts(docs: DataFrame, ranks_file: str, costs: Mapping[int, float] = COSTS) -> DataFrame:
    """Training sequences with their contents, from ``doc_id, text``.

    Returns ``sequence_id, capacity, offset, doc_id, start, length, tokens``:
    a sequence is the tokens of its rows in the order of ``offset``, filled up
    to ``capacity``.  Tokens are ids of two bytes each, as training code maps
    them into memory (see ``token_width``).  ``ranks_file`` is the vocabulary of a byte-level
    tokenizer.  Every row of ``docs`` is packed, repeated ones and those
    without an id too; null and empty texts have no tokens and need no place.
    Other columns are ignored, and an empty table gives none.
    """
    # Stored rows keep their numbers, which tell apart the pieces of repeated documents.
    pieces = stored(token_pieces(docs, ranks_file, max(costs)), "token-pieces").withColumn("piece", F.monotonically_increasing_id())
    places = pack(pieces.select(F.col("piece").alias("doc_id"), "length"), costs)
    places = places.select("sequence_id", "capacity", "offset", F.col("doc_id").alias("piece"))
    return places.join(pieces, "piece").drop("piece")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The tokens of every document in sequences of 256 to 4096 tokens."""
    return pack_texts(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
