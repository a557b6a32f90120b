"""Document fingerprints that tell how much two versions share: invertible Bloom lookup sketches.

Lines are cut into passages at places that their own words set, so an edit
changes only the passages near it.  Each distinct passage of a text is a 64-bit digest that is added to four
cells of a sketch: a cell counts its digests and keeps their exclusive or,
and that of their checksums.  Subtracting the cells of another version
cancels all that both have.  A cell with one digest left gives it away, and
taking it out of its other cells uncovers more, until the sketch is empty and
all differing passages are known.

A fingerprint deals the digests into blocks, a power of two that grows with
the text, with a sketch each.  Blocks of a longer text add up to those of a
shorter one, so any two fingerprints can be subtracted.  They tell the exact
likeness of versions that differ in up to about two thirds of a text.  Where
more differs the sketches get stuck, and larger ones are made from the texts.

All of it is column expressions within a row.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Cells of a block's sketch in a fingerprint; those made from the texts where it gets stuck double from here.
CELLS = 96
ATTEMPTS = 3

#: Cells that each digest is added to, one in each equal part of a sketch.
PLACES = 4

#: Most digests in a block, on average.
BLOCK = 64

#: Neighbouring cells that pick their digests together, before each cell picks its own; divides each part of a sketch.
ROW = 8

ROUNDS = 12

#: Usual bytes of a passage within a line.
PASSAGE = 400

#: The first words of a text, and how much shorter passages are there, so that short texts have several, too.
OPENING = 32
FINER = 16

#: Words, or characters of a very long word, that decide together whether a passage ends.
CONTEXT = 8

#: Bytes above which a word is cut like a line of characters: encoded data, or prose without spaces.
LONG_WORD = 64


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def line_digests(line: Column, nth: Column) -> Column:
    """Digests of the passages of a text's ``nth`` line, counted from 0.

    A passage ends after a word if the hash of the last few words says so,
    with a chance that grows with the word's size.
    """
    long = lambda word: F.octet_length(word) > LONG_WORD
    pieces = lambda words: F.flatten(F.transform(words, lambda w: F.when(long(w), F.split(w, "")).otherwise(F.array(w))))
    words = _with(F.split(line, r"(?<=\s)", -1), lambda words: F.when(F.exists(words, long), pieces(words)).otherwise(words))

    def cut(parts: Column) -> Column:
        return _with(F.transform(parts, lambda part: F.xxhash64(part)), lambda hashes: cut_at(parts, hashes))

    def cut_at(parts: Column, hashes: Column) -> Column:
        """Each word is hashed once; stretches of words are told apart by the hashes of their words."""

        def ends(i: Column) -> Column:
            last = [F.get(hashes, i - back) for back in range(CONTEXT, 0, -1)]  # those before the line are null, which hash to nothing
            chance = F.pmod(F.xxhash64(*last), F.lit(PASSAGE))
            finer = F.when((nth == 0) & (i <= OPENING), FINER).otherwise(1)
            return (i == F.size(parts)) | (chance < finer * F.octet_length(F.get(parts, i - 1)))

        start = lambda at, i: F.when(i == 0, 0).otherwise(F.get(at, i - 1))
        passage = lambda at: lambda end, i: F.xxhash64(F.slice(hashes, start(at, i) + 1, end - start(at, i)))
        return _with(F.filter(F.sequence(F.lit(1), F.size(parts)), ends), lambda at: F.transform(at, passage(at)))

    return _with(words, cut)


def passage_digests(text: Column) -> Column:
    """Distinct 64-bit digests of the passages of a text; null counts as empty."""
    return F.array_distinct(F.flatten(F.transform(F.split(F.coalesce(text, F.lit("")), "\n", -1), line_digests)))


def _checksum(digest: Column) -> Column:
    return F.xxhash64(digest, F.lit(3))


def _marks(digests: Column, cells: int, sign: int) -> Column:
    """What each digest adds, and to which cell of each part of the sketch: its row, and its place in that."""
    part = cells // PLACES

    def mark(d: Column) -> Column:
        at = [F.pmod(F.xxhash64(d, F.lit(j)), F.lit(part)).cast("int") for j in range(PLACES)]
        return _with(
            F.array(*at),
            lambda at: F.struct(
                F.lit(sign).alias("n"),
                d.alias("key"),
                _checksum(d).alias("check"),
                *[F.floor(F.get(at, F.lit(j)) / ROW).cast("int").alias(f"row{j}") for j in range(PLACES)],
                *[(F.get(at, F.lit(j)) % ROW).alias(f"cell{j}") for j in range(PLACES)],
            ),
        )

    return F.transform(digests, mark)


def _add(cells: Column, marks: Column, size: int, factor: int) -> Column:
    """The sketch with ``factor`` times the marks added."""
    rows = size // PLACES // ROW

    def added(old: Column, own: Column) -> Column:
        return F.aggregate(
            own,
            old,
            lambda c, m: F.struct(
                (c["n"] + factor * m["n"]).alias("n"),
                c["key"].bitwiseXOR(m["key"]).alias("key"),
                c["check"].bitwiseXOR(m["check"]).alias("check"),
            ),
        )

    def part(j: int) -> Column:
        def row(r: Column) -> Column:
            old = F.slice(cells, (r + j * rows) * ROW + 1, F.lit(ROW))
            cell = lambda own: lambda c, i: added(c, F.filter(own, lambda m: m[f"cell{j}"] == i))
            of_row = F.filter(marks, lambda m: m[f"row{j}"] == r)
            return _with(of_row, lambda own: F.when(F.size(own) == 0, old).otherwise(F.transform(old, cell(own))))

        return F.transform(F.sequence(F.lit(0), F.lit(rows - 1)), row)

    return F.flatten(F.concat(*[part(j) for j in range(PLACES)]))


def _empty(size: int) -> Column:
    zero = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))
    return F.array_repeat(zero, size)


def sketch(digests: Column, size: int = CELLS) -> Column:
    """``size`` cells ``(n, key, check)``; ``size`` is a multiple of ``PLACES``."""
    return _with(_marks(digests, size, 1), lambda marks: _add(_empty(size), marks, size, 1))


def subtract(left: Column, right: Column) -> Column:
    return F.zip_with(
        left,
        right,
        lambda a, b: F.struct(
            (a["n"] - b["n"]).alias("n"),
            a["key"].bitwiseXOR(b["key"]).alias("key"),
            a["check"].bitwiseXOR(b["check"]).alias("check"),
        ),
    )


def peel(difference: Column, size: int) -> Column:
    """The digests in one version only, from a subtracted sketch; null if it gets stuck."""
    start = F.struct(difference.alias("cells"), F.array().cast("array<bigint>").alias("found"), F.lit(True).alias("going"))

    def round_(state: Column, _: Column) -> Column:
        sole = lambda c, sign: (c["n"] == sign) & (c["check"] == _checksum(c["key"]))
        keys = lambda sign: F.array_distinct(F.transform(F.filter(state["cells"], lambda c: sole(c, sign)), lambda c: c["key"]))

        def remove(one: Column) -> Column:
            both = F.concat(_marks(one["left"], size, 1), _marks(one["right"], size, -1))
            cells = _with(both, lambda m: _add(state["cells"], m, size, -1))
            found = F.concat(state["found"], one["left"], one["right"])
            return F.struct(cells.alias("cells"), found.alias("found"), F.lit(True).alias("going"))

        end = F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(False).alias("going"))
        one = F.struct(keys(1).alias("left"), keys(-1).alias("right"))
        step = lambda one: F.when(F.size(one["left"]) + F.size(one["right"]) == 0, end).otherwise(remove(one))
        return F.when(state["going"], _with(one, step)).otherwise(state)

    def result(state: Column) -> Column:
        left = F.exists(state["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0))
        return F.when(~left, state["found"])

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, round_, result)


def block_count(n: Column) -> Column:
    """The least power of two of blocks that ``n`` digests fill to ``BLOCK`` at most."""
    return F.pow(F.lit(2), F.ceil(F.log2(F.greatest(n / BLOCK, F.lit(1.0))))).cast("int")


def dealt(digests: Column, blocks: Column) -> Column:
    """The digests of each block.  A mark before each block in sorted order tells where it starts."""
    entry = lambda block, digest: F.struct(block.cast("int").alias("block"), digest.cast("long").alias("digest"))
    own = F.transform(digests, lambda d: entry(F.pmod(F.xxhash64(d, F.lit(4)), blocks), d))
    marks = F.transform(F.sequence(F.lit(0), blocks - 1), lambda b: entry(b, F.lit(None)))

    def cut(entries: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(1), F.size(entries)), lambda i: F.get(entries, i - 1)["digest"].isNull())
        after = lambda s, i: F.coalesce(F.get(s, i + 1), F.size(entries) + 1)
        block = lambda s: lambda at, i: F.slice(entries, at + 1, after(s, i) - at - 1)["digest"]
        return _with(starts, lambda s: F.transform(s, block(s)))

    return _with(F.sort_array(F.concat(marks, own)), cut)


def sketches(digests: Column) -> Column:
    """The sketch of each block of a text's digests."""
    return F.transform(dealt(digests, block_count(F.size(digests))), lambda own: sketch(own))


def printed(blocks: Column) -> Column:
    """The sketches of all blocks as text.

    A cell is its count, digest and checksum in hexadecimal, or nothing if it
    is empty.  Dots part cells and slashes part blocks.
    """
    cell = lambda c: F.when(
        (c["n"] != 0) | (c["key"] != 0), F.concat_ws("-", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))
    ).otherwise("")
    return F.array_join(F.transform(blocks, lambda own: F.array_join(F.transform(own, cell), ".")), "/")


def fingerprint(digests: Column) -> Column:
    """The printed sketches of a text given by its digests."""
    return printed(sketches(digests))


def read_fingerprint(printed: Column) -> Column:
    """The sketch of each block of a printed fingerprint."""
    number = lambda parts, i: F.coalesce(F.conv(F.get(parts, F.lit(i)), 16, -10).cast("long"), F.lit(0).cast("long"))
    cell = lambda parts: F.struct(
        number(parts, 0).cast("int").alias("n"), number(parts, 1).alias("key"), number(parts, 2).alias("check")
    )
    filled = lambda text: F.when(text == "", _empty(1)[0]).otherwise(_with(F.split(text, "-"), cell))
    return F.transform(F.split(printed, "/"), lambda block: F.transform(F.split(block, r"\.", -1), filled))


def _folded(sketches: Column, block: Column, blocks: Column) -> Column:
    """The sketch that ``block`` would have if there were only so many ``blocks``."""
    together = lambda a, b: F.zip_with(
        a,
        b,
        lambda x, y: F.struct(
            (x["n"] + y["n"]).alias("n"),
            x["key"].bitwiseXOR(y["key"]).alias("key"),
            x["check"].bitwiseXOR(y["check"]).alias("check"),
        ),
    )
    others = F.filter(F.sequence(block, F.size(sketches) - 1, blocks), lambda i: i != block)
    return F.aggregate(others, F.get(sketches, block), lambda total, i: together(total, F.get(sketches, i)))


def _share(total: Column, apart: Column) -> Column:
    """Jaccard similarity of two sets with ``total`` members together, of which ``apart`` are in one only."""
    return (total - apart) / (total + apart)


def sketch_likeness(left: Column, right: Column) -> Column:
    """``likeness`` of two texts by the sketches of their blocks alone; null if they differ in too much."""

    def compare(a: Column, b: Column) -> Column:
        blocks = F.least(F.size(a), F.size(b))
        members = lambda s: F.aggregate(F.flatten(s), F.lit(0), lambda n, c: n + c["n"]) / PLACES
        differing_in = lambda i: F.size(peel(subtract(_folded(a, i, blocks), _folded(b, i, blocks)), CELLS))
        apart = F.aggregate(
            F.sequence(F.lit(0), blocks - 1), F.lit(0), lambda n, i: F.when(n.isNotNull(), n + differing_in(i))
        )
        return _with(apart, lambda d: F.when(d.isNotNull(), _share(members(a) + members(b), d)))

    return _with(F.struct(left.alias("a"), right.alias("b")), lambda p: compare(p["a"], p["b"]))


def fingerprint_likeness(left: Column, right: Column) -> Column:
    """``likeness`` of two texts by their printed fingerprints alone; null if they differ in too much."""
    return sketch_likeness(read_fingerprint(left), read_fingerprint(right))


def differing(left: Column, right: Column) -> Column:
    """Digests in only one of two sets, by ever larger sketches.

    Should even the largest get stuck, which takes digests that share all
    their cells, the sets themselves are compared.
    """
    tries = [peel(subtract(sketch(left, n), sketch(right, n)), n) for n in (CELLS << i for i in range(ATTEMPTS))]
    return F.coalesce(*tries, F.concat(F.array_except(left, right), F.array_except(right, left)))


def likeness(left: Column, right: Column) -> Column:
    """Share of the passages of two texts, given by their digests, that both have: 0 to 1."""
    total = F.size(left) + F.size(right)
    blocks = block_count(total)
    pairs = F.arrays_zip(dealt(left, blocks).alias("l"), dealt(right, blocks).alias("r"))
    return _share(total, F.aggregate(pairs, F.lit(0), lambda n, p: n + F.size(differing(p["l"], p["r"]))))


def version(digests: Column) -> Column:
    """``passages, sketches`` of a text given by its digests, to be printed and compared with other versions."""
    return _with(digests, lambda own: F.struct(own.alias("passages"), sketches(own).alias("sketches")))


def version_likeness(left: Column, right: Column) -> Column:
    """Likeness of two ``version`` columns: by their sketches, or by larger ones of the passages where these get stuck."""
    return F.coalesce(sketch_likeness(left["sketches"], right["sketches"]), likeness(left["passages"], right["passages"]))


def with_fingerprints(docs: DataFrame, versions: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint for each text column: ``{text column: new column}``.

    Equal texts have equal fingerprints.  A null text counts as empty, which
    is one empty passage; repeated passages count once.  Other columns stay,
    but for those named like a new one, and an empty table gives none.
    """
    return docs.withColumns({new: fingerprint(passage_digests(F.col(text))) for text, new in versions.items()})
