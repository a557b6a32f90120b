"""Exact duplicates by an index of digests behind a cuckoo filter.

The index holds the digest of one live document per text.  Its cuckoo filter
keeps a 16-bit tag of each digest in one of two buckets, beside the number of
the entry.  A digest whose tag is in neither bucket is new, without a look at
the stored entries; a hit is verified against the digests stored for that
bucket.  When a document replaces the live one, the old entry is deleted and
the new one inserted.  When an entry finds no slot, the filter doubles and is
filled again from the stored digests.

Every task first indexes the rows it reads, so that copies collapse before
the shuffle; then each digest goes to the task that indexes its hash range.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored

SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests (rows of four uint64) with an id and a number of copies each."""

    def __init__(self, buckets: int = 1024):
        self.digests = np.zeros((0, 4), np.uint64)
        self.ids = np.zeros(0, np.int64)
        self.copies = np.zeros(0, np.int64)
        self.live = np.zeros(0, bool)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.tags = np.zeros((buckets, SLOTS), np.uint16)
        self.entries = np.zeros((buckets, SLOTS), np.int64)

    def _tag(self, digests: np.ndarray) -> np.ndarray:
        return np.maximum(digests[:, 0] & np.uint64(0xFFFF), np.uint64(1)).astype(np.uint16)

    def _bucket(self, digests: np.ndarray) -> np.ndarray:
        return (digests[:, 1] & np.uint64(len(self.tags) - 1)).astype(np.int64)

    def _other(self, bucket: np.ndarray, tag: np.ndarray) -> np.ndarray:
        """The second bucket of a tag; applied twice, the first again."""
        return bucket ^ ((tag.astype(np.int64) * 0x5BD1E995) & (len(self.tags) - 1))

    def _slots(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bucket, slot and entry of each digest; entry -1 where it isn't live."""
        tag, first = self._tag(digests), self._bucket(digests)
        bucket, slot, entry = first.copy(), np.zeros(len(tag), np.int64), np.full(len(tag), -1)
        for where in (first, self._other(first, tag)):
            for s in range(SLOTS):
                hit = np.flatnonzero(self.tags[where, s] == tag)
                stored_at = self.entries[where[hit], s]
                true = (self.digests[stored_at] == digests[hit]).all(axis=1)
                hit, stored_at = hit[true], stored_at[true]
                bucket[hit], slot[hit], entry[hit] = where[hit], s, stored_at
        return bucket, slot, entry

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The entry of each digest, or -1."""
        return self._slots(digests)[2]

    def delete(self, digests: np.ndarray) -> None:
        """Take live digests out; others are ignored."""
        bucket, slot, entry = self._slots(digests)
        found = entry >= 0
        self.tags[bucket[found], slot[found]] = 0
        self.live[entry[found]] = False

    def insert(self, digests: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> None:
        """Add distinct digests that aren't live."""
        start = len(self.ids)
        self.digests = np.concatenate([self.digests, digests])
        self.ids = np.concatenate([self.ids, ids])
        self.copies = np.concatenate([self.copies, copies])
        self.live = np.concatenate([self.live, np.ones(len(ids), bool)])
        entries = np.arange(start, len(self.ids))
        if self.live.sum() > 0.9 * self.tags.size or not self._place(entries):
            self._resize()

    def _resize(self) -> None:
        """Forget deleted entries and double the filter until every stored digest has a slot."""
        for name in ("digests", "ids", "copies"):
            setattr(self, name, getattr(self, name)[self.live])
        self.live = np.ones(len(self.ids), bool)
        buckets = len(self.tags)
        while True:
            buckets *= 2
            self._clear(buckets)
            if len(self.ids) <= 0.9 * self.tags.size and self._place(np.arange(len(self.ids))):
                return

    def _place(self, entries: np.ndarray) -> bool:
        """Give each entry a slot, moving others on; one entry per bucket at a time."""
        tag = self._tag(self.digests[entries])
        bucket = self._bucket(self.digests[entries])
        for move in range(MAX_MOVES):
            if not len(entries):
                return True
            full = (self.tags[bucket] != 0).all(axis=1)
            bucket = np.where(full, self._other(bucket, tag), bucket)
            _, one = np.unique(bucket, return_index=True)
            wait = np.ones(len(entries), bool)
            wait[one] = False
            at = bucket[one]
            free = self.tags[at] == 0
            slot = np.where(free.any(axis=1), free.argmax(axis=1), (move + entries[one]) % SLOTS)
            out_tag, out_entry = self.tags[at, slot], self.entries[at, slot]
            self.tags[at, slot], self.entries[at, slot] = tag[one], entries[one]
            moved = out_tag != 0
            # A displaced entry goes on to its other bucket.
            entries = np.concatenate([entries[wait], out_entry[moved]])
            bucket = np.concatenate([bucket[wait], self._other(at[moved], out_tag[moved])])
            tag = np.concatenate([tag[wait], out_tag[moved]])
        return not len(entries)

    def merge(self, digests: np.ndarray, ids: np.ndarray, copies: np.ndarray) -> None:
        """Add rows with any digests; of equal ones the largest id stays live."""
        order = np.lexsort((-ids, *digests.T))
        digests, ids, copies = digests[order], ids[order], copies[order]
        new = np.flatnonzero(np.r_[True, (digests[1:] != digests[:-1]).any(axis=1)])
        digests, ids, copies = digests[new], ids[new], np.add.reduceat(copies, new)
        entry = self.find(digests)
        held = entry >= 0
        copies[held] += self.copies[entry[held]]
        newer = held & (ids > self.ids[entry]) if len(self.ids) else held
        older = held & ~newer
        self.copies[entry[older]] = copies[older]
        self.delete(digests[newer])
        self.insert(digests[~older], ids[~older], copies[~older])


def _collapse(most: int):
    """Rows to live entries; beyond ``most`` entries the index is handed on and begun anew."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def entries() -> pa.RecordBatch:
            raw = pa.py_buffer(np.ascontiguousarray(index.digests[index.live]))
            n = int(index.live.sum())
            digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(32), n, [None, raw]).cast(pa.binary())
            return pa.RecordBatch.from_arrays(
                [digests, pa.array(index.ids[index.live]), pa.array(index.copies[index.live])],
                names=["digest", "keep_id", "copies"],
            )

        index = CuckooIndex()
        for batch in batches:
            if batch.num_rows:
                digests = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint64).reshape(-1, 4)
                index.merge(digests, batch.column(1).to_numpy(), batch.column(2).to_numpy())
            if len(index.ids) > most:
                yield entries()
                index = CuckooIndex()
        yield entries()

    return run


def live_documents(rows: DataFrame, most: int = 500_000) -> DataFrame:
    """``digest, keep_id, copies``, one row per digest, from ``digest, id``."""
    schema = "digest binary, keep_id long, copies long"
    local = rows.select("digest", F.col("id").cast("long"), F.lit(1).cast("long").alias("copies")).mapInArrow(
        _collapse(most), schema
    )
    # The second index must see all rows of a digest, so it never starts anew.
    return local.repartition("digest").mapInArrow(_collapse(2**62), schema)


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, keep_id, group_size, kept, text_sha256`` for each row of ``docs``.

    Texts are equal when identical; null counts as empty.  Of equal texts
    the row with the largest id stays; if that row itself is repeated, all
    its repeats are marked as kept.  Ids are integers.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256))
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest")), "text-digests")
    return rows.join(live_documents(rows), "digest").select(
        F.col("id").alias(id_col),
        "keep_id",
        F.col("copies").alias("group_size"),
        (F.col("id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with its group of identical texts and the one that stays."""
    return exact_groups(documents(spark, sf_dir))
