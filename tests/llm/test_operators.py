"""Corpus operators against brute-force versions, on small invented rows with nulls, empty and repeated texts."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sluice.llm import (
    exact_dedup,
    fingerprints,
    language_id,
    line_dedup,
    mixing,
    packing,
    repeated_passages,
    similarity_join,
    token_counts,
    vocabulary,
    warc,
)

SCHEMA = "doc_id long, text string, source string, id string, n long"


def invented(seed: int = 1) -> list[tuple]:
    """Random prose with exact and near copies, a shared passage, a periodic text and odd rows."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    passage = prose(120)
    texts = [None, "", " \n\t", "one", "One  two", "..!?", "ab " * 400, "ab " * 410]
    for _ in range(30):
        texts.append("\n".join(prose(rng.randint(1, 60)) for _ in range(rng.randint(1, 6))))
    texts += [texts[12]] * 12 + [f"{prose(50)} {passage} {prose(20)}" for _ in range(4)]
    base = prose(300).split(" ")
    for i in range(15):
        copy = list(base)
        for at in rng.sample(range(300), i // 2):
            copy[at] = "edited"
        texts.append(" ".join(copy))
    # `id` and `n` clash with names that the operators use inside.
    return [(i, text, [None, "b", "a", "a"][i % 4], "x", i) for i, text in enumerate(texts)]


ROWS = invented()
TEXTS = {row[0]: row[1] or "" for row in ROWS}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df) -> dict:
    rows = df.collect()
    assert len({r[0] for r in rows}) == len(rows)
    return {r[0]: tuple(r)[1:] for r in rows}


def test_token_counts_of_split_texts(docs, none):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER)
    whole = Tokenizer.from_file(file)
    got = by_id(token_counts.count_tokens(docs, file, batch_chars=500, piece_chars=40))
    for i, text in TEXTS.items():
        n = len(whole.encode(text, add_special_tokens=False))
        assert got[i] == (len(text.encode()), n, n > 1024)
    assert token_counts.count_tokens(none, file).count() == 0


def test_exact_groups(docs, none):
    got = by_id(exact_dedup.exact_groups(docs))
    for i, text in TEXTS.items():
        same = [j for j, other in TEXTS.items() if other == text]
        assert got[i] == (max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
    assert exact_dedup.exact_groups(none).count() == 0


def test_cuckoo_index_grows_deletes_and_finds():
    keys = np.random.default_rng(1).integers(0, 2**63, (5000, 4), dtype=np.uint64)
    index = exact_dedup.CuckooIndex(buckets=4)
    index.insert(keys[:4000], np.arange(4000), np.ones(4000, np.int64))
    assert (index.ids[index.find(keys[:4000])] == np.arange(4000)).all()
    assert (index.find(keys[4000:]) == -1).all()
    index.delete(keys[:1000])
    assert (index.find(keys[:1000]) == -1).all() and (index.find(keys[1000:4000]) >= 0).all()
    index.merge(keys[1000:1001], np.array([9999]), np.array([2]))
    entry = index.find(keys[1000:1001])[0]
    assert (index.ids[entry], index.copies[entry]) == (9999, 3)


@pytest.mark.parametrize("keep_first", [False, True])
def test_line_dedup(docs, none, keep_first):
    got = by_id(line_dedup.drop_repeated_lines(docs, min_docs=3, keep_first=keep_first))
    key = lambda line: "".join(c.lower() if c.isascii() else c for c in line.strip(line_dedup.BLANKS))
    where: dict[str, list] = {}
    for i, text in TEXTS.items():
        for at, line in enumerate(text.split("\n")):
            where.setdefault(key(line), []).append((i, at))
    for i, text in TEXTS.items():
        lines = text.split("\n")
        frequent = lambda k: k and len({d for d, _ in where[k]}) >= 3
        kept = [x for at, x in enumerate(lines) if not frequent(key(x)) or (keep_first and where[key(x)][0] == (i, at))]
        assert (got[i][0] or "", *got[i][1:]) == ("\n".join(kept), len(lines), len(lines) - len(kept))
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_line_bitmap_of_a_long_text(spark):
    text = "\n".join(f"line {i}" if i % 3 else "same" for i in range(200))
    docs = spark.createDataFrame([(i, text if i == 0 else "same", None, None, 0) for i in range(3)], SCHEMA)
    got = by_id(line_dedup.drop_repeated_lines(docs, min_docs=3))
    assert got[0] == ("\n".join(f"line {i}" for i in range(200) if i % 3), 200, 67)


def shingles(text: str, k: int) -> frozenset:
    words = text.encode().lower().split()
    k = min(k, len(words))
    return frozenset(tuple(words[i : i + k]) for i in range(len(words) - k + 1)) if k else frozenset()


def test_similar_documents(docs, none):
    sets = {i: shingles(text, 4) for i, text in TEXTS.items()}
    root = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert by_id(similarity_join.similar_documents(docs)) == {i: (len(sets[i]), root[i]) for i in sets}
    assert similarity_join.similar_documents(none).count() == 0


def test_repeated_passages(docs, none, monkeypatch):
    monkeypatch.setattr(repeated_passages, "SHARD_BLOCKS", 3)  # so that common anchors take several shards
    length = 120
    seen: dict[bytes, int] = {}
    data = {i: text.encode() for i, text in TEXTS.items()}
    for text in data.values():
        for at in range(len(text) - length + 1):
            seen[text[at : at + length]] = seen.get(text[at : at + length], 0) + 1
    expected = {}
    for i, text in data.items():
        gone = np.zeros(len(text) + 1, bool)
        for at in range(len(text) - length + 1):
            if seen[text[at : at + length]] > 1:
                gone[at : at + length] = True
        if gone.any():
            kept = bytes(b for b, g in zip(text, gone) if not g)
            expected[i] = (int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0]), kept)
    got = by_id(repeated_passages.without_repeats(docs, length=length))
    assert {i: (n, spans, bytes(kept)) for i, (n, spans, kept) in got.items()} == expected
    assert repeated_passages.without_repeats(none).count() == 0


def test_likeness_is_exact(spark):
    rng = random.Random(2)
    pick = lambda n: "\n".join(str(rng.randint(0, 60)) for _ in range(n))
    pairs = [(i, pick(rng.randint(1, 150)), pick(rng.randint(1, 150))) for i in range(25)] + [(25, None, ""), (26, "a", "a")]
    digest = fingerprints.passage_digests
    df = spark.createDataFrame(pairs, "doc_id int, a string, b string")
    got = by_id(df.select("doc_id", fingerprints.likeness(digest(F.col("a")), digest(F.col("b")))))
    for i, a, b in pairs:
        x, y = set((a or "").split("\n")), set((b or "").split("\n"))
        assert got[i][0] == pytest.approx(len(x & y) / len(x | y))


def test_printed_fingerprints_compare_without_the_texts(spark, tmp_path):
    long = [f"line-{i}" for i in range(900)]
    edited = [f"edited-{i}" if i % 4 == 0 else line for i, line in enumerate(long)]
    texts = [long, edited, long[:500], ["other"], [f"new-{i}" for i in range(900)]]
    rows = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "id int, text string")
    fingerprints.with_fingerprints(rows, {"text": "print"}).select("id", "print").write.parquet(f"{tmp_path}/prints")
    a, b = (spark.read.parquet(f"{tmp_path}/prints").toDF(f"{s}_id", s) for s in "ab")
    got = {r[:2]: r[2] for r in a.crossJoin(b).select("a_id", "b_id", fingerprints.fingerprint_likeness(F.col("a"), F.col("b"))).collect()}
    for (i, j), near in got.items():
        x, y = set(texts[i]), set(texts[j])
        assert near is None or near == pytest.approx(len(x & y) / len(x | y))
    assert got[0, 0] == 1 and None not in (got[0, 1], got[1, 0], got[0, 2], got[2, 0])


def test_an_edit_changes_only_passages_near_it(spark):
    rng = random.Random(4)
    prose = " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(4000))
    # Invented text without spaces, as in Chinese prose or encoded data.
    ideographs, encoded = "".join(chr(rng.randint(0x4E00, 0x9000)) for _ in range(8000)), "".join(rng.choices("0123456789abcdef", k=24000))
    pairs = [(i, t, "new " + t[: len(t) // 2] + " edited " + t[len(t) // 2 :]) for i, t in enumerate([prose, ideographs, encoded])]
    pairs += [(3, prose, prose[: len(prose) * 2 // 3] + encoded[:8000])]
    # Short texts have few passages, so one draw tells little: these are judged by their mean.
    pairs += [(4 + i, prose[at : at + 150], prose[at : at + 100] + encoded[:50]) for i, at in enumerate(range(0, 15_000, 300))]
    digest = fingerprints.passage_digests
    df = spark.createDataFrame(pairs, "id int, a string, b string")
    got = by_id(df.select("id", fingerprints.likeness(digest(F.col("a")), digest(F.col("b")))))
    assert min(got[i][0] for i in range(3)) > 0.8 and 0.3 < got[3][0] < 0.7
    assert np.mean([got[i][0] for i in range(4, len(pairs))]) > 0.25


def test_mix_meets_targets(docs, none):
    sized = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mix(sized).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == len(ROWS)
    for source in (None, "a", "b"):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["source_size"] == sum(r["size"] for r in own)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], abs=60)
    assert max(r["copies"] for r in rows) <= 2
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert mixing.mix(none.select("doc_id", "source", F.col("n").alias("size"))).count() == 0


def test_rates_balance_sources_and_languages(spark):
    """Against raking: scaling sources and languages in turn until both fit."""
    words = {("a", "x"): 700, ("a", "y"): 300, ("b", "x"): 100, ("b", "y"): 900, (None, "x"): 500, (None, None): 50}
    targets = {"a": 1300.0, "b": 700.0, None: 600.0}
    rate = dict.fromkeys(words, 1.0)
    total = sum(words.values())
    for _ in range(500):
        for at, goal in ((1, lambda l: sum(targets.values()) * sum(n for k, n in words.items() if k[1] == l) / total), (0, targets.get)):
            for name in {k[at] for k in words}:
                cells = [k for k in words if k[at] == name]
                scale = goal(name) / sum(words[k] * rate[k] for k in cells)
                rate.update({k: rate[k] * scale for k in cells})
    cells = spark.createDataFrame([(*k, n) for k, n in words.items()], "source string, lang string, words long")
    wanted = spark.createDataFrame([(s, 0, t) for s, t in targets.items()], "source string, source_size long, target double")
    got = {(r["source"], r["lang"]): r["rate"] for r in mixing.balanced_rates(cells, wanted, cap=10).collect()}
    for source, target in targets.items():
        assert sum(words[k] * r for k, r in got.items() if k[0] == source) == pytest.approx(target)
    assert got == {k: pytest.approx(r, rel=0.05) for k, r in rate.items()}
    assert got["a", "x"] != pytest.approx(got["a", "y"], rel=0.05)
    capped = mixing.balanced_rates(cells, wanted.withColumn("target", F.expr("CASE source WHEN 'a' THEN 2000D WHEN 'b' THEN 0D ELSE 900D END")))
    got = {(r["source"], r["lang"]): r["rate"] for r in capped.collect()}
    assert got["a", "x"] == got["a", "y"] == pytest.approx(2) and got["b", "x"] == got["b", "y"] == 0
    assert 500 * got[None, "x"] + 50 * got[None, None] == pytest.approx(900)


def test_packing_places_every_word_once(spark, docs, none):
    rng = random.Random(3)
    lengths = {i: rng.choice([0, 1, 50, 300, 1000, 9000]) for i in range(200)}
    places = packing.pack(spark.createDataFrame([*lengths.items(), (999, None)], "doc_id long, length long")).collect()
    parts, bins = {}, {}
    for p in places:
        parts.setdefault(p["doc_id"], []).append((p["start"], p["length"]))
        bins.setdefault((p["sequence_id"], p["capacity"]), []).append((p["offset"], p["length"]))
    for pieces, end in [(parts[i], n) for i, n in lengths.items() if n] + [(b, None) for b in bins.values()]:
        at = 0
        for start, length in sorted(pieces):
            assert start == at
            at += length
        assert end in (None, at)
    for (_, capacity), pieces in bins.items():
        used = sum(length for _, length in pieces)
        assert capacity == min(c for c in packing.COSTS if c >= used)
    assert packing.pack(none.select("doc_id", F.col("n").alias("length"))).count() == 0


def best_by_trial(lengths: list[int], costs: dict) -> list[int]:
    """What each sequence holds at the end, by looking at every open sequence for every piece."""
    room, used, changed = [], [], []
    for i, length in enumerate(lengths):
        if all(left < length for left in room):
            rest = sum(lengths[i + 1 :])
            size = min((c for c in costs if c >= length), key=lambda c: (costs[c] / (length + min(c - length, rest)), c))
            room.append(size)
            used.append(0)
            changed.append(i)
            b = len(room) - 1
        else:  # of equally full ones the last to have changed
            b = min(range(len(room)), key=lambda b: (room[b] < length, room[b], -changed[b]))
        room[b] -= length
        used[b] += length
        changed[b] = i
    return sorted(used)


def test_best_fit_fills_sequences_as_a_plain_search_does():
    rng = random.Random(8)
    costs = {8: 9.0, 16: 20.0, 32: 50.0}
    for _ in range(30):
        lengths = sorted((rng.randint(1, 32) for _ in range(rng.randint(1, 60))), reverse=True)
        bins, offsets, sizes = packing.best_fit(np.array(lengths), costs)
        filled = np.bincount(bins, lengths)
        assert sorted(filled) == best_by_trial(lengths, costs)
        assert [min(c for c in costs if c >= n) for n in filled] == sizes.tolist()


def test_packed_tokens_give_the_texts_back(spark, docs, none):
    file = os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.RANKS)
    tokenizer = vocabulary.byte_level(vocabulary.read_ranks(open(file, "rb").read()))
    twice = docs.union(docs.where("doc_id = 12"))
    costs = {64: 64.0, 128: 140.0}
    rows = packing.pack_texts(twice, file, costs).collect()
    pieces, sequences = {}, {}
    for r in rows:
        tokens = np.frombuffer(r["tokens"], "<u2").tolist()
        assert len(tokens) == r["length"]
        pieces.setdefault((r["doc_id"], r["start"]), []).append(tokens)
        sequences.setdefault((r["sequence_id"], r["capacity"]), []).append((r["offset"], r["length"]))
    for i, text in TEXTS.items():
        own = [pieces[key] for key in sorted(pieces) if key[0] == i]
        assert all(len(copies) == (2 if i == 12 else 1) for copies in own)
        assert tokenizer.decode([t for copies in own for t in copies[0]]) == text
    for (_, capacity), places in sequences.items():
        assert [at for at, _ in sorted(places)] == [0, *np.cumsum([n for _, n in sorted(places)])[:-1]]
        assert sum(n for _, n in places) <= capacity
    assert packing.pack_texts(none, file).count() == 0


def test_language_of_held_out_documents(spark, data_root):
    got = language_id.document_languages(spark, f"{data_root}/sf0.01").join(
        spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "lang"), "doc_id"
    )
    held = got.where("held_out").collect()
    assert sum(r["lang_pred"] == r["lang"] for r in held) >= 0.97 * len(held)


def test_language_of_odd_texts(docs, none):
    got = by_id(language_id.identify(docs.select("doc_id", "text"), [("xx", 97, 0)]).drop("text"))
    assert got[0] == got[1] == got[5] == ("und", 0.0) and got[3][0] == "xx"
    assert language_id.learn_profiles(none.withColumn("lang", F.lit("xx"))) == []


def test_archives_round_trip(spark, tmp_path):
    long = "<p>é</p>" * 40
    html = {1: long, 2: None, 3: "short", 4: "short", 5: long, 6: "x" * 3_000_000, 7: long}
    urls = {1: None, 2: "http://a.example/\r\nInjected: 1"}
    pages = spark.createDataFrame([(i, urls.get(i, "http://a.example/é"), h) for i, h in html.items()], "page_id long, url string, html string")
    exported = warc.export_pages(warc.with_revisits(pages.repartition(2)), f"{tmp_path}/raw", archive_bytes=1000)
    archives = warc.normalise_archives(exported, f"{tmp_path}/seekable")
    got = {int(r["record_id"][10:-1]): r for r in warc.read_archives(archives, f"{tmp_path}/seekable").collect()}
    assert got.keys() == html.keys()
    for i, h in html.items():
        data = (h or "").encode()
        assert (got[i]["payload_bytes"], got[i]["payload_digest"]) == (len(data), hashlib.sha256(data).hexdigest())
        first = None if i not in (5, 7) else "<urn:page:1>"
        assert got[i]["refers_to"] == first and got[i]["record_type"] == ("revisit" if first else "response")
        assert got[i]["payload"] == (None if first else data)
    assert warc.read_archives(warc.normalise_archives(warc.export_pages(warc.with_revisits(pages.limit(0)), f"{tmp_path}/e"), f"{tmp_path}/f"), f"{tmp_path}/f").count() == 0


def test_suffixes_are_tied_where_whole_windows_are_equal():
    rng = random.Random(8)
    for length in (9, 16, 17, 100):
        text = bytes(rng.choice(b"ab") for _ in range(150))  # made up for the test
        data = text + b"c" + text[20:140] + b"d" + text[:length] + b"e"
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        tied = repeated_passages.tied_suffixes(repeated_passages.words_at(data + bytes(7), ">"), len(data), length)
        whole = sorted(i for i in tied.tolist() if i < len(strings))
        assert whole == [i for i, s in enumerate(strings) if strings.count(s) > 1]
