"""Mix sources to target weights by entropy balancing.

Each document gets the rate that changes the corpus least, in relative entropy
counted by the word, under two sets of token constraints: every source's words
meet their target, and every language keeps its share of all words as far as
the sources allow.  The rate is ``exp(x + y)``, at most the cap, with a tilt
``x`` of the source and ``y`` of the language, which solve the convex dual.
Spark sums the words by source and language over all documents.  Each Newton
iteration then adds up, over all sources, what every language would get, and
steps its tilt; the tilts of the sources follow exactly.

Rates become whole copies from the largest size down, each size making up for
what rounding left over above it, so a source misses its target by about its
smallest documents.

Everything on the way is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import documents, stored

#: Relative weights of the sources in code-point order, repeated as needed.
WEIGHTS = (3.0, 1.0, 2.0)

#: Wanted size of the mix as a share of all words.
MIX_SHARE = 1.5

#: Most copies of one document.
MAX_COPIES = 2

#: Parts into which documents of the same source and size are dealt, so that none of them is one task's work.
PARTS = 64

#: Steps to a source's tilt, halving the range that holds it where Newton's step would leave it.
SOURCE_STEPS = 60

#: Steps of all languages' tilts.
LANGUAGE_STEPS = 8

#: How much a language's tilt costs; it keeps tilts finite where sources leave a language no room.
TILT_COST = 0.05


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, cap: float = MAX_COPIES) -> DataFrame:
    """``source, source_size, target``, from ``source, source_size``.

    Targets are in proportion to the weights, but none is above ``cap``
    times its source; what a capped source can't take goes to the others by
    weight.  Sources by cap over weight fill up in that order, so running
    sums tell which are capped.  The windows see one row per source.
    """
    every = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    after = by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.withColumn("weight", F.get(table, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("most", F.col("source_size") * F.lit(float(cap)))
        .withColumn("fill", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(after))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("fill"), F.col("level"))).over(every))
        .select("source", "source_size", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most")).alias("target"))
    )


def source_tilt(cells: Column, target: Column, cap: float) -> Column:
    """The ``x`` at which a source's ``cells`` (``words, tilt``) give ``target`` words: Newton's method within a bracket."""
    total = lambda term: F.aggregate(cells, F.lit(0.0), lambda sum_, c: sum_ + term(c))
    rate = lambda c, x: F.exp(x + c["tilt"])
    state = lambda low, high, x: F.struct(low.alias("low"), high.alias("high"), x.alias("x"))

    def step(now, _):
        x = now["x"]
        over = total(lambda c: c["words"] * F.least(F.lit(cap), rate(c, x))) - target
        slope = total(lambda c: F.when(rate(c, x) < cap, c["words"] * rate(c, x)).otherwise(0.0))
        low, high = F.when(over < 0, x).otherwise(now["low"]), F.when(over < 0, now["high"]).otherwise(x)
        newton = x - over / F.nullif(slope, F.lit(0.0))
        return state(low, high, F.when((newton >= low) & (newton <= high), newton).otherwise((low + high) / 2))

    start = state(F.lit(-50.0), F.lit(50.0), F.lit(0.0))
    return F.aggregate(F.sequence(F.lit(1), F.lit(SOURCE_STEPS)), start, step, lambda end: end["x"])


def balanced_rates(words: DataFrame, targets: DataFrame, cap: float = MAX_COPIES, steps: int = LANGUAGE_STEPS) -> DataFrame:
    """``source, lang, rate`` from ``source, lang, words`` and ``source, source_size, target``.

    A source without words has rate 0, and one whose target takes all it may
    give has rate ``cap``.  The tables hold a row for each language of a
    source, whatever the number of documents.
    """
    own = targets.select(F.col("source").alias("own"), F.col("target").cast("double").alias("target"))
    cells = stored(
        words.join(own, F.col("own").eqNullSafe(F.col("source"))).select("source", "lang", F.col("words").cast("double").alias("words"), "target"),
        "words-by-language",
    )
    all_words = cells.agg(F.sum("words")).first()[0] or 1.0
    all_wanted = own.agg(F.sum("target")).first()[0] or 0.0
    shares = cells.groupBy("lang").agg(F.sum("words").alias("lang_words"))
    wanted = F.col("lang_words") * (all_wanted / all_words)
    tilts = stored(shares.select(F.col("lang").alias("of"), "lang_words", wanted.alias("wanted"), F.lit(0.0).alias("tilt")), "tilts")

    def rates(tilts: DataFrame) -> DataFrame:
        tilted = cells.join(tilts.select("of", "tilt"), F.col("of").eqNullSafe(F.col("lang")))
        sources = tilted.groupBy("source").agg(F.first("target").alias("target"), F.collect_list(F.struct("lang", "words", "tilt")).alias("cells"))
        most = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["words"]) * float(cap)
        tilt = source_tilt(F.col("cells"), F.col("target"), float(cap))
        solved = sources.select("source", "target", most.alias("most"), tilt.alias("x"), "cells")
        below = F.least(F.lit(float(cap)), F.exp(F.col("x") + F.col("tilt")))
        rate = F.when(F.col("target") <= 0, 0.0).when(F.col("target") >= F.col("most"), float(cap)).otherwise(below)
        return solved.select("source", "target", "most", "x", F.inline("cells")).select("source", "lang", "words", rate.alias("rate"))

    for _ in range(steps):
        given = F.col("words") * F.col("rate")
        sums = rates(tilts).groupBy(F.col("lang").alias("lang_")).agg(
            F.sum(given).alias("given"), F.sum(F.when(F.col("rate") < cap, given).otherwise(0.0)).alias("slope")
        )
        cost = F.col("lang_words") * TILT_COST
        newton = (F.col("wanted") - F.col("given") - cost * F.col("tilt")) / F.nullif(F.col("slope") + cost, F.lit(0.0))
        moved = F.col("tilt") + F.coalesce(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), newton)), F.lit(0.0))
        tilts = stored(tilts.join(sums, F.col("lang_").eqNullSafe(F.col("of"))).select("of", "lang_words", "wanted", moved.alias("tilt")), "tilts")
    return rates(tilts).drop("words")


def copies_by_size(bins: Column, cap: int) -> Column:
    """Copies to take of each bin ``(size, n, due)``, largest size first; ``due`` is the sum of its documents' rates.

    Each bin takes the whole number of copies nearest to its share plus what
    the bins before it still owe, within 0 and ``cap`` copies a document.
    """
    start = F.struct(F.lit(0.0).alias("owed"), F.array().cast("array<struct<size:bigint,copies:bigint>>").alias("taken"))

    def take(state, b):
        wanted = state["owed"] + b["due"] * b["size"]
        copies = F.greatest(F.lit(0), F.least(b["n"] * cap, F.round(wanted / b["size"]).cast("long"))).cast("long")
        return F.struct(
            (wanted - copies * b["size"]).alias("owed"),
            F.array_append(state["taken"], F.struct(b["size"].alias("size"), copies.alias("copies"))).alias("taken"),
        )

    return F.aggregate(F.filter(bins, lambda b: b["size"] > 0), start, take, lambda state: state["taken"])


def mix(docs: DataFrame, weights=WEIGHTS, share: float = MIX_SHARE, cap: int = MAX_COPIES) -> DataFrame:
    """``doc_id, size, source_size, target, copies`` from ``doc_id, source, size`` and, if given, ``lang``.

    ``doc_id`` must be unique.  Documents without words are never taken.  A
    null source is a source of its own, and so is a null language.  Without
    ``lang``, all documents are in one language.  Ties are broken by a hash
    of the id, so reruns agree.
    """
    part = F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int")
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None).cast("string")
    sized = stored(
        docs.select("doc_id", "source", lang.alias("lang"), F.col("size").cast("long"), part.alias("part")), "document-sizes"
    )
    counts = stored(sized.groupBy("source", "lang", "size", "part").agg(F.count(F.lit(1)).alias("n")), "size-counts")
    words = counts.groupBy("source", "lang").agg(F.sum(F.col("n") * F.col("size")).alias("words"))
    targets = stored(source_targets(words.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, cap), "source-targets")
    rates = stored(balanced_rates(words, targets, cap), "rates").alias("r")
    same_cell = F.col("r.source").eqNullSafe(F.col("c.source")) & F.col("r.lang").eqNullSafe(F.col("c.lang"))
    parts = stored(counts.alias("c").join(rates, same_cell).select("c.*", (F.col("n") * F.col("rate")).alias("due")), "copies-due")
    bins = parts.groupBy("source", "size").agg(F.sum("n").alias("n"), F.sum("due").alias("due"))
    by_source = bins.groupBy(F.col("source").alias("own")).agg(F.reverse(F.array_sort(F.collect_list(F.struct("size", "n", "due")))).alias("bins"))
    rated = stored(
        by_source.join(targets, F.col("own").eqNullSafe(F.col("source"))).select(
            "source", "source_size", "target", copies_by_size(F.col("bins"), cap).alias("taken")
        ),
        "source-copies",
    )
    # The copies of a bin go to its parts as their rates say.  What rounding takes away or adds is
    # spread by what they have, or by what they have left to the cap.  The first documents of a part come first.
    whole = Window.partitionBy("source", "size")
    running = whole.orderBy("part", F.col("lang").asc_nulls_first())
    due, room = F.col("due"), F.greatest(F.lit(0.0), F.col("n") * cap - F.col("due"))
    more = F.col("copies") - F.sum(due).over(whole)
    spread = F.when(more > 0, room / F.nullif(F.sum(room).over(whole), F.lit(0.0))).otherwise(due / F.nullif(F.sum(due).over(whole), F.lit(0.0)))
    upto = F.floor(F.round(F.sum("given").over(running), 6)).cast("long")
    wanted = rated.select(F.col("source").alias("own"), F.explode("taken").alias("t")).select("own", "t.size", "t.copies")
    quotas = (
        parts.join(wanted.withColumnRenamed("size", "own_size"), F.col("own").eqNullSafe(F.col("source")) & (F.col("own_size") == F.col("size")))
        .withColumn("given", due + F.coalesce(more * spread, F.lit(0.0)))
        .withColumn("upto", upto)
        .withColumn("quota", F.col("upto") - F.coalesce(F.lag("upto").over(running), F.lit(0)))
        .select("source", "lang", "size", "part", "n", F.least("quota", F.col("n") * cap).alias("quota"))
    )
    ranked = sized.withColumn(
        "rank", F.row_number().over(Window.partitionBy("source", "lang", "size", "part").orderBy(F.xxhash64(F.lit(1), "doc_id"), "doc_id"))
    )
    q, t = quotas.alias("q"), rated.drop("taken").alias("t")
    same = lambda side, *cols: [F.col(f"d.{c}").eqNullSafe(F.col(f"{side}.{c}")) for c in cols]
    fair = F.floor(F.col("q.quota") / F.col("q.n"))
    copies = fair + (F.col("d.rank") <= F.col("q.quota") - fair * F.col("q.n")).cast("int")
    return (
        ranked.alias("d")
        .join(q, same("q", "source", "lang", "size", "part"), "left")
        .join(t, same("t", "source"), "left")
        .select(
            "d.doc_id", "d.size", "t.source_size", "t.target", F.coalesce(copies, F.lit(0)).cast("int").alias("copies")
        )
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document with the words the mix takes of it, repeats counted."""
    docs = documents(spark, sf_dir).select("doc_id", "source", "lang", word_count(F.col("text")).alias("size"))
    return mix(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).cast("long").alias("taken")
    )
