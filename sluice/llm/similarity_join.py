"""Documents linked by the Jaccard similarity of their word n-grams: a grouped prefix join.

A document's n-grams are ordered from rare to frequent.  Two documents that
are similar enough share one among the first few, their prefixes.  Documents
with the same prefix and the same number of n-grams form one group; an index
of prefixes gives the pairs of groups that can match; only these expand into
documents, whose full sets are compared.

Asked for are the connected classes, not all links.  So each group first
meets just the most central group of every index entry.  That settles most
of a large family of near copies; thereafter only pairs from different
classes are still compared, which finds every link that would join two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.storage import documents, stored

#: At most so many n-grams are known to be frequent; the others count as equally rare.
FREQUENT = 2_000_000

#: Documents compared with one hub in a task.
HUB_PAIRS = 2000

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class Shingler:
    """Sorted distinct 64-bit hashes of the word n-grams of texts."""

    def __init__(self, words: int):
        self.words = words
        self._grow(1 << 14)

    def _grow(self, size: int) -> None:
        """Powers of the base and of its inverse, for hashes of any span from running sums."""
        with np.errstate(over="ignore"):
            self.powers = np.cumprod(np.r_[np.uint64(1), np.full(size, BASE, np.uint64)])
            self.inverses = np.cumprod(np.r_[np.uint64(1), np.full(size, INVERSE, np.uint64)])

    def __call__(self, text: str | None) -> np.ndarray:
        """ASCII white space parts words and A-Z count as lower case; a shorter text is one n-gram, one without words none."""
        chars = np.frombuffer((text or "").encode("utf-8", "replace").lower(), np.uint8)
        blank = np.r_[True, SPACE[chars], True]
        starts = np.flatnonzero(blank[:-1] & ~blank[1:])
        if not len(starts):
            return np.zeros(0, np.uint64)
        ends = np.flatnonzero(~blank[:-1] & blank[1:])
        if len(chars) >= len(self.powers):
            self._grow(2 * len(chars))
        sums = np.r_[np.uint64(0), np.cumsum((chars + np.uint64(1)) * self.powers[: len(chars)])]
        hashes = _mix((sums[ends] - sums[starts]) * self.inverses[starts])
        n = min(self.words, len(hashes))
        grams = np.full(len(hashes) - n + 1, n, np.uint64)
        for i in range(n):
            grams = (grams + hashes[i : i + len(grams)]) * np.uint64(BASE)
        return np.unique(_mix(grams))


def _frequent(words: int) -> Callable:
    """``token, n`` of the n-grams that some million of a task's n-grams hold more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, held, size = Shingler(words), [], 0

        def repeated() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(held), return_counts=True)
            more = counts > 1
            return pa.RecordBatch.from_arrays([pa.array(tokens[more].view(np.int64)), pa.array(counts[more])], names=["token", "n"])

        for batch in batches:
            for text in batch.column(0).to_pylist():
                held.append(shingle(text))
                size += len(held[-1])
                if size > 4_000_000:
                    yield repeated()
                    held, size = [], 0
        if held:
            yield repeated()

    return run


def frequent_shingles(texts: DataFrame, words: int, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent n-grams, sorted, and their counts.

    Only those with more than ``1 / most`` of all counts reach the driver,
    so there are never more than ``most``.
    """
    counts = texts.select("text").mapInArrow(_frequent(words), "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    counts = stored(counts, "shingle-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    table = counts.where(F.col("n") > total / most).toArrow()
    tokens, n = table.column("token").to_numpy().view(np.uint64), table.column("n").to_numpy()
    order = np.argsort(tokens)
    return tokens[order], n[order]


def _prefixes(words: int, percent: int, frequent: tuple[np.ndarray, np.ndarray]) -> Callable:
    """``id, n, set_key, group_key, prefix`` of ``id, text``."""
    known, counts = frequent

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = Shingler(words)
        for batch in batches:
            sizes, set_keys, group_keys, prefixes = [], [], [], []
            for text in batch.column(1).to_pylist():
                tokens = shingle(text)
                n = len(tokens)
                prefix = tokens[:0]
                if n:
                    often = np.zeros(n, np.int64)
                    if len(known):
                        at = np.minimum(np.searchsorted(known, tokens), len(known) - 1)
                        often = np.where(known[at] == tokens, counts[at], 0)
                    # Sets as similar as asked for overlap in `percent` of either at least.
                    prefix = tokens[np.argsort(often, kind="stable")][: n - -(-n * percent // 100) + 1]
                sizes.append(n)
                set_keys.append(xxhash.xxh3_128_digest(tokens.tobytes()))
                group_keys.append(xxhash.xxh3_128_digest(prefix.tobytes() + n.to_bytes(8, "little")))
                prefixes.append(prefix.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(set_keys, pa.binary()), pa.array(group_keys, pa.binary()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["id", "n", "set_key", "group_key", "prefix"],
            )

    return run


def _compare(words: int, percent: int) -> Callable:
    """The similar pairs ``a, b`` of ``id, hub, central, text``, where each hub comes before those to compare with it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, hub = Shingler(words), None
        for batch in batches:
            found = []
            for id_, hub_id, central, text in zip(*(column.to_pylist() for column in batch.columns)):
                tokens = shingle(text)
                if central:
                    hub = tokens
                    continue
                shared = len(np.intersect1d(tokens, hub, assume_unique=True))
                if 100 * shared >= percent * (len(tokens) + len(hub) - shared):
                    found.append((id_, hub_id))
            a, b = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    return run


def similar_enough(shared: Column, n: Column, m: Column, percent: int) -> Column:
    return 100 * shared >= percent * (n + m - shared)


def verified(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose full sets are similar enough.

    All that meet the same ``b`` come to it, so its text isn't copied for
    each pair; one that meets very many is copied to several tasks.
    """
    hubs = pairs.groupBy("b").agg(F.ceil(F.count(F.lit(1)) / HUB_PAIRS).alias("parts"))
    members = pairs.join(hubs, "b").select(
        F.col("a").alias("id"), F.col("b").alias("hub"), F.pmod(F.xxhash64("a"), F.col("parts")).alias("part"), F.lit(False).alias("central")
    )
    centres = hubs.select(
        F.col("b").alias("id"), F.col("b").alias("hub"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"), F.lit(True).alias("central")
    )
    rows = texts.join(members.union(centres), "id").repartition("hub", "part")
    rows = rows.sortWithinPartitions("hub", "part", F.col("central").desc())
    return rows.select("id", "hub", "central", "text").mapInArrow(_compare(words, percent), "a long, b long")


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, percent: int = 85
) -> DataFrame:
    """``id_col, n_shingles, component_id`` for each row of ``docs``.

    ``n_shingles`` counts the distinct n-grams of ``words`` words.  Two
    documents link if their sets' intersection is at least ``percent`` % of
    the union; ``component_id`` is the smallest id reachable by links.  A
    text with fewer words is one n-gram; a null text, or one without words,
    has none and links with nothing.  Ids are unique integers.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    marks = stored(
        texts.mapInArrow(
            _prefixes(words, percent, frequent_shingles(texts, words)),
            "id long, n long, set_key binary, group_key binary, prefix array<long>",
        ),
        "prefixes",
    )
    # Equal sets are one record; records with the same prefix and size are one group.
    records = marks.where("n > 0").groupBy("group_key", "set_key").agg(F.min("id").alias("record"))
    groups = records.groupBy("group_key").agg(F.min("record").alias("grp"))
    records = stored(records.join(groups, "group_key").select("set_key", "record", "grp"), "records")
    leading = records.where("record = grp").select(F.col("grp").alias("id"))
    copies = stored(marks.select("id").join(leading, "id", "left_anti"), "copies")
    index = marks.join(copies, "id", "left_anti").select(
        F.col("id").alias("grp"), F.col("n").cast("int").alias("n"), F.posexplode("prefix").alias("pos", "token")
    )
    index = index.repartition("token")

    # The group with the fewest rarer n-grams before the shared one is the most central.
    hubs = index.groupBy("token").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("pos", "grp", "n")).alias("hub"))
    index = index.join(hubs.where("size > 1").select("token", "hub"), "token")
    index = stored(index.select("token", "grp", "n", "pos", F.col("hub.grp").alias("hub"), F.col("hub.n").alias("hub_n")), "shared-prefixes")

    def can_match(shared: Column, n: Column, m: Column) -> Column:
        """The sets are similar enough if all beyond one of the prefixes is common, too."""
        beyond = lambda size: F.floor(size * percent / 100)
        return similar_enough(shared + F.greatest(beyond(n), beyond(m)), n, m, percent)

    # Each group tries the hub that it meets most often, if it meets it often enough.
    met = index.where("grp <> hub").groupBy("grp", "n", "hub", "hub_n").agg(F.count(F.lit(1)).alias("times"))
    likely = met.where(can_match(F.col("times"), F.col("n"), F.col("hub_n")))
    with_hub = likely.groupBy("grp").agg(F.max(F.struct("times", "hub"))["hub"].alias("b"))
    several = records.groupBy("grp").agg(F.count(F.lit(1)).alias("size")).where("size > 1").select("grp", F.col("grp").alias("b"))
    with_hub = stored(with_hub.union(several), "hubs")
    pairs = with_hub.join(records, "grp").select(F.col("record").alias("a"), "b").where("a <> b")
    links = stored(verified(pairs, texts, words, percent), "hub-links")
    first = components(links)

    # A group in its hub's class is settled for this entry; any other meets all groups of the entry.
    classes = records.join(first, F.col("record") == F.col("node"), "left").select(
        "record", "grp", F.coalesce("component", "record").alias("class")
    )
    classes = stored(classes, "classes")
    spans = stored(classes.groupBy("grp").agg(F.min("class").alias("lo"), F.max("class").alias("hi")), "group-classes")
    hub_class = spans.select(F.col("grp").alias("hub"), F.col("lo").alias("hub_lo"))
    settled = (F.col("lo") == F.col("hi")) & (F.col("lo") == F.col("hub_lo"))
    placed = index.join(spans, "grp").join(hub_class, "hub").select("token", "grp", "n", "pos", "lo", "hi", settled.alias("settled"))
    placed = stored(placed, "placed-prefixes")
    p, q = placed.where("NOT settled").alias("p"), placed.alias("q")
    n, m = F.col("p.n"), F.col("q.n")
    # If this is the first n-gram that both hold, they share at most what either holds from here on.
    # Similar groups pass that at their first shared n-gram, and maybe at some that follow it.
    from_here = F.least(n - F.col("p.pos"), m - F.col("q.pos"))
    once = F.col("q.settled") | (F.col("p.grp") < F.col("q.grp"))
    one_class = (F.col("p.lo") == F.col("p.hi")) & (F.col("q.lo") == F.col("q.hi")) & (F.col("p.lo") == F.col("q.lo"))
    crossing = (
        p.join(q, (F.col("p.token") == F.col("q.token")) & once & ~one_class & similar_enough(from_here, n, m, percent))
        .groupBy(F.least("p.grp", "q.grp").alias("g"), F.greatest("p.grp", "q.grp").alias("h"))
        .agg((F.count(F.lit(1)) + F.min(from_here) - 1).alias("most"), F.first(n + m).alias("sizes"))
    )
    crossing = crossing.where(similar_enough(F.col("most"), F.col("sizes"), F.lit(0), percent)).select("g", "h")
    within = spans.where("lo <> hi").select(F.col("grp").alias("g"), F.col("grp").alias("h"))
    crossing = crossing.union(within)
    left, right = classes.toDF("a", "g", "class_a"), classes.toDF("b", "h", "class_b")
    pairs = stored(crossing.join(left, "g").join(right, "h").where("class_a <> class_b").select("a", "b"), "crossing-pairs")
    last = components(links.union(stored(verified(pairs, texts, words, percent), "crossing-links")))

    placed = records.join(last, F.col("record") == F.col("node"), "left").select("set_key", F.coalesce("component", "record").alias("component_id"))
    placed = placed.withColumnRenamed("set_key", "own_key")
    return marks.join(placed, (F.col("own_key") == F.col("set_key")) & (F.col("n") > 0), "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def document_families(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the smallest id of its near copies: 4-word shingles, similarity 0.85."""
    return similar_documents(documents(spark, sf_dir))
