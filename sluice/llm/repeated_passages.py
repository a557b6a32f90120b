"""Long byte strings that occur more than once in a corpus, found with suffix arrays.

A string of ``length`` bytes starts at every position of a text but the last.
Each such window has an anchor, the position within it whose following bytes
have the smallest hash; equal windows have equal anchors.  Consecutive
windows with the same anchor form a block.  Blocks are dealt into shards by
the bytes at their anchor, so equal windows meet in one shard, and blocks
whose anchor occurs nowhere else need no search.

A shard sorts the suffixes of its blocks by Larsson and Sadakane's refinement,
as far as a window reaches; suffixes that are still tied then start with a
repeated window.  Blocks with very common anchors are dealt over several
shards; these hand on hashes of their windows, and a window found in two shards
is repeated too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored

#: Bytes at an anchor that decide its shard.
ANCHOR = 100

#: Distinct blocks in one shard of a common anchor.
SHARD_BLOCKS = 4000

#: Bytes of blocks whose suffixes are sorted together, few enough for a processor's cache; whole shards, so it may be exceeded by one.
SORT_BYTES = 1 << 17

POSITION = (1 << 28) - 1
BREAK = 0xFF  # parts blocks; no byte of UTF-8


def words_at(data: bytes, order: str) -> np.ndarray:
    """The eight bytes from each position on as one number."""
    return np.ndarray((len(data) - 7,), f"{order}u8", buffer=data, strides=(1,))


def blocks(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, number of windows and anchor of each block of a text of at least ``length`` bytes."""
    span = length - ANCHOR + 1
    n = len(data) - ANCHOR + 1
    keys = words_at(data, "<")[:n] * np.uint64(0x9E3779B97F4A7C15)
    keys = (keys ^ (keys >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    # The position below the hash makes the leftmost of equal hashes the smallest.
    keys = (keys & ~np.uint64(POSITION)) | np.arange(n, dtype=np.uint64)
    least, width = keys, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    windows = n - span + 1
    anchors = (np.minimum(least[:windows], least[span - width :][:windows]) & np.uint64(POSITION)).astype(np.int64)
    starts = np.r_[0, np.flatnonzero(np.diff(anchors)) + 1]
    return starts, np.diff(np.r_[starts, windows]), anchors[starts]


def _find_blocks(length: int) -> Callable:
    """``id, start, windows, anchor, content`` of ``id, text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with np.errstate(over="ignore"):
            for batch in batches:
                rows = []
                for id_, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    data = (text or "").encode("utf-8", "replace")
                    if len(data) < length:
                        continue
                    for start, n, anchor in zip(*(a.tolist() for a in blocks(data, length))):
                        rows.append((id_, start, n, xxhash.xxh3_64_intdigest(data[anchor : anchor + ANCHOR]), xxhash.xxh3_64_intdigest(data[start : start + n - 1 + length])))
                ids, starts, counts, anchors, contents = zip(*rows) if rows else ((),) * 5
                hashes = [pa.array(np.array(h, np.uint64).view(np.int64)) for h in (anchors, contents)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(starts, pa.int32()), pa.array(counts, pa.int32()), *hashes],
                    names=["id", "start", "windows", "anchor", "content"],
                )

    return run


def tied_suffixes(words: np.ndarray, n: int, length: int) -> np.ndarray:
    """Those of ``n`` suffixes that share their first ``length`` bytes with another; ``words`` are the eight bytes at each.

    After suffixes are sorted by their first ``h`` bytes, the rank of what
    follows these, or of what overlaps them on the last step, sorts them by
    more.  Only groups that are still tied are sorted again.
    """
    order = np.argsort(words[:n])
    new = np.r_[True, np.diff(words[order].view(np.int64)) != 0]
    rank = np.full(n + 1, -1)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    tied, h = np.flatnonzero(~(new & np.r_[new[1:], True])), 8
    while len(tied) and h < length:
        step = min(h, length - h)
        suffixes = order[tied]
        keys = (rank[suffixes] << 32) | (rank[np.minimum(suffixes + step, n)] + 1)
        by = np.argsort(keys)
        keys, suffixes = keys[by], suffixes[by]
        order[tied] = suffixes
        new = np.r_[True, keys[1:] != keys[:-1]]
        rank[suffixes] = np.maximum.accumulate(np.where(new, tied, 0))
        tied = tied[~(new & np.r_[new[1:], True])]
        h += step
    return order[tied]


def repeated_windows(texts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each block, which of its first ``count`` windows of ``length`` bytes occur at another place in the blocks."""
    joined = bytes([BREAK]).join(texts) + bytes([BREAK])
    repeated = np.zeros(len(joined), bool)
    repeated[tied_suffixes(words_at(joined + bytes(7), ">"), len(joined), length)] = True
    starts = np.r_[0, np.cumsum([len(t) + 1 for t in texts])[:-1]]
    return [repeated[s : s + n] for s, n in zip(starts.tolist(), counts)]


def _runs(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False]))
    return [{"from": int(a), "to": int(b)} for a, b in zip(edges[::2], edges[1::2])]


def _search(length: int) -> Callable:
    """``anchor, content, runs, keys`` of blocks that come sorted by shard.

    ``keys`` are hashes of all windows, for blocks of an anchor with several shards.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def results() -> pa.RecordBatch:
            flags = repeated_windows([r["data"] for r in held], [r["windows"] for r in held], length)
            runs, keys = [], []
            for row, own in zip(held, flags):
                runs.append(_runs(own | (row["copies"] > 1)))
                keys.append([xxhash.xxh3_64_intdigest(row["data"][i : i + length]) - (1 << 63) for i in range(row["windows"])] if row["shards"] > 1 else None)
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([r["anchor"] for r in held], pa.int64()),
                    pa.array([r["content"] for r in held], pa.int64()),
                    pa.array(runs, pa.list_(pa.struct([("from", pa.int32()), ("to", pa.int32())]))),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["anchor", "content", "runs", "keys"],
            )

        with np.errstate(over="ignore"):
            for batch in batches:
                for row in batch.to_pylist():
                    if size >= SORT_BYTES and (row["anchor"], row["shard"]) != (held[-1]["anchor"], held[-1]["shard"]):
                        yield results()
                        held, size = [], 0
                    held.append(row)
                    size += len(row["data"])
            if held:
                yield results()

    return run


def _cut(length: int) -> Callable:
    """``n_removed, n_spans, kept`` of a text and the runs of windows to remove."""

    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for text, own in zip(texts, runs):
            data, kept, end, spans = text.encode("utf-8", "replace"), [], 0, 0
            for a, b in sorted((r["from"], r["to"]) for r in own):
                if a > end or not spans:
                    kept.append(data[end:a])
                    spans += 1
                end = max(end, b - 1 + length)
            kept.append(data[end:])
            rest = b"".join(kept)
            rows.append((len(data) - len(rest), spans, rest))
        return pd.DataFrame(rows, columns=["n_removed", "n_spans", "kept"])

    return cut


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400) -> DataFrame:
    """``id_col, n_removed, n_spans, kept`` of the documents that hold repeated strings.

    Every byte within a string of ``length`` bytes that also starts elsewhere
    in the corpus, in the same text or another, is taken out; ``kept`` are
    the other bytes.  ``n_spans`` counts the maximal runs removed.  Strings
    don't reach over the end of a text, and all are judged on the texts as
    they come.  Null and shorter texts have none.  Ids are unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = texts.mapInArrow(_find_blocks(length), "id long, start int, windows int, anchor long, content long")
    found = stored(found, "blocks")
    distinct = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "start")).alias("first"))
    anchors = distinct.groupBy("anchor").agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("variants")).where("n > 1").drop("n")
    shared = stored(distinct.join(anchors, "anchor"), "shared-blocks")

    members = found.join(shared, ["anchor", "content"]).withColumn(
        "sent", F.struct("id", "start") == F.col("first")
    )
    members = members.groupBy("id").agg(F.collect_list(F.struct("start", "windows", "anchor", "content", "copies", "variants", "sent")).alias("blocks"))
    members = stored(members.join(texts, "id"), "shared-texts")
    places = members.select("id", F.explode("blocks").alias("b")).select("id", "b.*")

    shards = F.ceil(F.col("b.variants") / SHARD_BLOCKS)
    sent = (
        members.select(F.explode(F.filter("blocks", lambda b: b["sent"] & (b["variants"] > 1))).alias("b"), F.col("text").cast("binary").alias("text"))
        .select(
            "b.anchor", "b.content", "b.windows", "b.copies", shards.alias("shards"),
            F.pmod(F.col("b.content"), shards).alias("shard"),
            F.substring("text", F.col("b.start") + 1, F.col("b.windows") - 1 + length).alias("data"),
        )
        .repartition("anchor", "shard")
        .sortWithinPartitions("anchor", "shard", "content")
    )
    result = "anchor long, content long, runs array<struct<from:int,to:int>>, keys array<long>"
    searched = stored(sent.mapInArrow(_search(length), result), "searched-blocks")

    # Windows that lie in several shards of one anchor.
    keys = searched.where("keys IS NOT NULL").select("anchor", "content", F.posexplode("keys").alias("at", "key"))
    common = keys.groupBy("anchor", "key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    across = keys.join(common, ["anchor", "key"]).select("anchor", "content", F.col("at").alias("from"), (F.col("at") + 1).alias("to"))
    runs = searched.select("anchor", "content", F.inline("runs")).unionByName(across)

    found_in = lambda df, a, b: df.select("id", F.struct((F.col("start") + a).alias("from"), (F.col("start") + b).alias("to")).alias("run"))
    # The only block of its anchor is repeated throughout, as it has copies, and needs no search.
    whole = found_in(places.where("variants = 1"), F.lit(0), F.col("windows"))
    partly = found_in(places.join(runs, ["anchor", "content"]), F.col("from"), F.col("to"))
    removed = whole.unionByName(partly).groupBy("id").agg(F.collect_list("run").alias("runs"))
    cut = F.pandas_udf(_cut(length), "n_removed long, n_spans long, kept binary")
    both = members.select("id", "text").join(removed, "id").select(F.col("id").alias(id_col), cut("text", "runs").alias("r"))
    return both.select(id_col, "r.*")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with what remains after strings of 400 bytes that occur twice are taken out."""
    docs = documents(spark, sf_dir)
    text = F.coalesce("text", F.lit(""))
    whole = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("sha256"))
    cut = without_repeats(docs).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
    return whole.join(cut, "doc_id", "left").select(
        "doc_id",
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("long").alias("n_spans"),
        F.coalesce("kept_sha256", "sha256").alias("kept_sha256"),
    )
