"""Secrets in texts, by fixed patterns and a linear-chain conditional random field.

The patterns find assigned passwords and tokens, access keys and long
hexadecimal strings.  The random field finds secrets in other forms.  It tags
every token as the begin of a secret, inside one or outside, from the shapes
and words of the token and its neighbours and from what the file looks like.
It learns from places in the corpus where a pattern matches, and from invented
credentials put into clean places.

A token whose own score for *outside* exceeds all that changed transitions
could gain is outside in the best tagging for certain.  So Viterbi's algorithm
only has to run on the few stretches between such tokens.
"""

from __future__ import annotations

import hashlib
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import documents

#: Kinds of spans in the order in which they are listed; the last one is the random field's.
ASSIGN, ACCESS, HEX, TAGGED = KINDS = ("assign", "access", "hex", "tagged")

KEYWORD = r"password|passwd|secret|token|api_?key"
ASSIGNMENT = re.compile(rf"""({KEYWORD})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile(r"[0-9a-f]{24,}")
ANY_KEYWORD = re.compile(KEYWORD, re.IGNORECASE | re.ASCII)

#: The same for Spark, to find places to learn from.
ANY_SECRET = rf"""(?i:{KEYWORD})["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]{{6,}}|AKIA[A-Z0-9]{{16,}}|[0-9a-f]{{24,}}"""

#: A word with the signs that encodings use, or a run of other signs.
TOKEN = re.compile(r"[\w+/.~-]+=*|[^\w\s]+")

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

#: Neighbours that a tag looks at, as distances from its token.
NEIGHBOURS = (0, -1, -2, -3, 1)

#: Characters of a place to learn from, and of texts that are tagged together.
PLACE, BATCH_CHARS = 160, 1 << 20

#: Distinct tokens that a task remembers.
REMEMBERED = 500_000


def base_spans(text: str) -> list[tuple[int, int, str, int]]:
    """``start, kind, end, value start`` of every pattern match, in code points, the kind by its place in KINDS."""
    found = [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 6]
    for kind, pattern in ((1, ACCESS_KEY), (2, HEX_STRING)):
        found += [(m.start(), kind, m.end(), m.start()) for m in pattern.finditer(text)]
    return sorted(found)


class CharacterClasses(dict):
    """For ``str.translate``: ``a`` for small letters, ``A`` for capitals, ``x`` for others, ``0`` for digits; signs stay."""

    def __missing__(self, code: int) -> str:
        c = chr(code)
        self[code] = "a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "x" if c.isalpha() else c
        return self[code]


CLASSES = CharacterClasses()


def shape_features(shape: str) -> list[str]:
    """What a tag sees of a token in which classes stand for characters: its size, mix and changes of classes."""
    head = shape[:64]
    turns = [c for i, c in enumerate(head) if i == 0 or head[i - 1] != c]
    mixed = f"turns {min(len(turns) * 8 // len(head), 7)} {len(turns).bit_length()}"
    return [f"shape {''.join(turns[:6])}", f"size {len(shape).bit_length()}", f"mix {''.join(sorted(set(turns))[:5])}", mixed]


def word_feature(token: str) -> str:
    """A short token itself; nothing for a long one."""
    return f"word {token.lower()}" if len(token) <= 12 else ""


def file_features() -> list[Column]:
    """Whether a text has short lines, as code and settings do, and how long it is, both as powers of two."""
    lines = F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1
    power = lambda x: F.least(F.floor(F.log2(x + 1)), F.lit(15)).cast("int")
    return [power(F.length("text") / lines).alias("line_size"), power(F.length("text") / 64).alias("file_size")]


@dataclass
class RandomField:
    """Weights: ``features`` by name, neighbour, feature and tag; file features by kind, value and tag; tag changes."""

    features: dict[str, int]
    weights: np.ndarray
    file_weights: np.ndarray
    changes: np.ndarray

    def rows(self, tokens: list[str]) -> np.ndarray:
        """Feature numbers of each token; 0 stands for an unknown or absent one and weighs nothing."""
        number = lambda name: self.features.get(name, 0)
        shapes = [token.translate(CLASSES) for token in tokens]
        of_shape = {shape: list(map(number, shape_features(shape))) for shape in set(shapes)}
        rows = [[*of_shape[shape], number(word_feature(token))] for shape, token in zip(shapes, tokens)]
        return np.array(rows, np.int64).reshape(-1, 5)


def invented_secret(rng: random.Random) -> str:
    alphabets = ["0123456789abcdef", string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "!@$%^&*_-"]
    alphabet = rng.choice(alphabets)
    return "".join(rng.choices(alphabet, k=rng.randint(10, 44)))


def ordinary_value(words: list[str], rng: random.Random) -> str:
    """What isn't secret though it may look so: a word, address, link or number."""
    word, other, number = rng.choice(words), rng.choice(words), rng.randrange(10 ** rng.randint(1, 16))
    return rng.choice([word, word, f"{word}.{number % 100}@{other}.example.com", f"https://{word}.example/{other}?id={number}", str(number)])


def with_invented(place: str, rng: random.Random) -> tuple[str, list[tuple[int, int]]]:
    """A clean place with a credential put in, and where it is; half the time something ordinary takes its stead."""
    name = rng.choice(["password", "passwd", "pwd", "passphrase", "secret", "token", "key", "api key", "credential", "auth", "bearer", "login"])
    join, quote = rng.choice([" = ", "=", ": ", ":", " is ", " => ", " ", " -> "]), rng.choice(["", "", '"', "'"])
    words = place.split() or ["none"]
    real = rng.random() < 1 / 2
    value = invented_secret(rng) if real else ordinary_value(words, rng)
    cut = rng.choice([m.start() for m in re.finditer(r"\s", place)] or [0])
    front = f"{place[:cut]} {name}{join}{quote}"
    return f"{front}{value}{quote}{place[cut:]}", [(len(front), len(front) + len(value))] if real else []


def gold_tags(text: str, secrets: list[tuple[int, int]]) -> list[int]:
    """The tag of each token; a secret begins with the first token that it overlaps."""
    tags, last = [], None
    for token in TOKEN.finditer(text):
        secret = next((s for s in secrets if s[0] < token.end() and token.start() < s[1]), None)
        tags.append(OUTSIDE if secret is None else INSIDE if secret == last else BEGIN)
        last = secret
    return tags


def learn(places: list[tuple[str, int, int]], steps: int = 60, seed: int = 1) -> RandomField:
    """Fit by gradient ascent on the likelihood of the tags in ``text, line_size, file_size``."""
    rng = random.Random(seed)
    examples = []
    for text, *file in places:
        secrets = [(value, end) for _, _, end, value in base_spans(text)]
        examples.append((text, secrets, file))
        if not secrets:
            examples.append((*with_invented(text, rng), file))
    tokens = [TOKEN.findall(text) for text, _, _ in examples]
    distinct = {token: i for i, token in enumerate(sorted({t for ts in tokens for t in ts}), 1)}
    counts: dict[str, int] = {}
    for token in (token for ts in tokens for token in ts):
        for name in (*shape_features(token.translate(CLASSES)), word_feature(token)):
            counts[name] = counts.get(name, 0) + 1
    features = {name: i for i, name in enumerate(sorted(name for name, n in counts.items() if name and n >= 4), 1)}
    field = RandomField(features, np.zeros((len(NEIGHBOURS), len(features) + 1, 3)), np.zeros((2, 16, 3)), np.zeros((3, 3)))
    rows = np.vstack([np.zeros((1, 5), np.int64), field.rows(list(distinct))])

    n, pad = len(examples), 3
    longest = max(map(len, tokens), default=0)
    if not longest:
        return field
    numbers = np.zeros((n, longest + 2 * pad), np.int64)
    gold = np.zeros((n, longest, 3))
    for i, (text, secrets, _) in enumerate(examples):
        numbers[i, pad : pad + len(tokens[i])] = [distinct[t] for t in tokens[i]]
        gold[i, np.arange(len(tokens[i])), gold_tags(text, secrets)] = 1
    real = gold.any(axis=2)
    files = np.array([file for _, _, file in examples])
    shifted = [numbers[:, pad + d : pad + d + longest] for d in NEIGHBOURS]
    true_tags = np.where(real, gold.argmax(axis=2), OUTSIDE)
    true_tags = np.pad(true_tags, ((0, 0), (1, 1)))
    true_changes = np.bincount((true_tags[:, :-1] * 3 + true_tags[:, 1:]).ravel(), minlength=9).reshape(3, 3)

    parameters = [field.weights, field.file_weights, field.changes]
    means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
    for step in range(1, steps + 1):
        by_token = field.weights[:, rows].sum(axis=2)
        scores = sum(by_token[k][ids] for k, ids in enumerate(shifted)) + sum(field.file_weights[k][files[:, k]] for k in range(2))[:, None]
        scores = np.where(real[..., None], scores, [0, -1e9, -1e9])
        likely, changes = expected_tags(scores, field.changes)
        error = np.where(real[..., None], gold - likely, 0)
        up = [np.zeros_like(p) for p in parameters]
        for tag in TAGS:
            for k, ids in enumerate(shifted):
                by_number = np.bincount(ids.ravel(), error[..., tag].ravel(), len(rows))
                up[0][k, :, tag] = np.bincount(rows.ravel(), np.repeat(by_number, rows.shape[1]), len(features) + 1)
            for k in range(2):
                up[1][k, :, tag] = np.bincount(files[:, k], error[..., tag].sum(axis=1), 16)
        up[0][:, 0] = 0
        up[2] = true_changes - changes
        for p, g, mean, square in zip(parameters, up, means, squares):
            g -= 0.1 * p
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            p += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return field


def expected_tags(scores: np.ndarray, changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each tag of each token is, and how often each change is expected, by the forward-backward algorithm.

    Every sequence has an outside tag before and after it.  Sums over tags are
    kept at 1 for each token, which changes no likelihood.
    """
    own = np.exp(scores - scores.max(axis=2, keepdims=True)).transpose(1, 0, 2)
    change = np.exp(changes)
    ones = np.ones((3, 1))
    share = lambda x: x / (x @ ones)
    ahead, behind = np.zeros_like(own), np.zeros_like(own)
    ahead[0] = share(own[0] * change[OUTSIDE])
    for i in range(1, len(own)):
        ahead[i] = share(ahead[i - 1] @ change * own[i])
    behind[-1] = change[:, OUTSIDE]
    for i in range(len(own) - 2, -1, -1):
        behind[i] = share((own[i + 1] * behind[i + 1]) @ change.T)
    likely = share(ahead * behind)
    before, after = ahead[:-1], (own * behind)[1:]
    before = before / ((before @ change * after) @ ones)
    expected = change * (before.reshape(-1, 3).T @ after.reshape(-1, 3))
    expected[OUTSIDE] += likely[0].sum(axis=0)
    expected[:, OUTSIDE] += likely[-1].sum(axis=0)
    return likely.transpose(1, 0, 2), expected


def best_tags(scores: np.ndarray, changes: np.ndarray) -> np.ndarray:
    """The tagging with the highest sum of scores and changes, with outside tags before and after (Viterbi).

    Only stretches of tokens that aren't outside for certain are searched, all at once.
    """
    tags = np.zeros(len(scores), np.int64)
    gain = 2 * (changes.max() - changes.min())
    unsure = np.flatnonzero(scores[:, OUTSIDE] - scores[:, 1:].max(axis=1) <= gain)
    if not len(unsure):
        return tags
    first = np.flatnonzero(np.diff(unsure, prepend=-2) > 1)
    starts, lengths = unsure[first], np.diff(first, append=len(unsure))
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    going = lambda step: int(np.searchsorted(-lengths, -step, side="left"))  # stretches longer than so many tokens
    back = np.zeros((len(scores), 3), np.int8)
    best = scores[starts] + changes[OUTSIDE]
    for step in range(1, lengths[0]):
        n = going(step)
        ways = best[:n, :, None] + changes
        back[starts[:n] + step] = ways.argmax(axis=1)
        best[:n] = ways.max(axis=1) + scores[starts[:n] + step]
    at = (best + changes[:, OUTSIDE]).argmax(axis=1)
    for step in range(lengths[0] - 1, -1, -1):
        n = going(step)
        tags[starts[:n] + step] = at[:n]
        at[:n] = back[starts[:n] + step, at[:n]]
    return tags


class Scanner:
    """Finds the spans of many texts at once; remembers the scores of tokens."""

    def __init__(self, field: RandomField):
        self.field = field
        self._forget()

    def _forget(self) -> None:
        self.numbers = {"": 0}
        self.scores = np.zeros((len(NEIGHBOURS), 1, 3))
        #: Whether a pattern can match in a text that has the token.
        self.notable = np.zeros(1, bool)

    def _number(self, texts: list[str]) -> list[np.ndarray]:
        """Numbers of each text's tokens, with three zeros behind them to part it from the next text."""
        split = [TOKEN.findall(text) for text in texts]
        if new := list(set().union(*split) - self.numbers.keys()):
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            self.scores = np.concatenate([self.scores, self.field.weights[:, self.field.rows(new)].sum(axis=2)], axis=1)
            self.notable = np.r_[self.notable, [len(t) >= 20 or ANY_KEYWORD.search(t) is not None for t in new]]
        return [np.array([*map(self.numbers.__getitem__, tokens), 0, 0, 0]) for tokens in split]

    def spans(self, texts: list[str], files: np.ndarray) -> list[list[tuple[int, int, int]]]:
        """``start, kind, end`` of each text's secrets, in this order."""
        if len(self.numbers) > REMEMBERED:
            self._forget()
        numbered = self._number(texts)
        sizes = np.array([len(n) for n in numbered])
        numbers = np.concatenate([[0, 0, 0], *numbered])
        inner = slice(3, len(numbers) - 1)
        scores = sum(self.scores[k][numbers[inner.start + d : inner.stop + d]] for k, d in enumerate(NEIGHBOURS))
        of_file = sum(self.field.file_weights[k][files[:, k]] for k in range(2))
        scores += np.repeat(of_file, sizes, axis=0)[:-1]
        scores[numbers[inner] == 0] = [1e9, 0, 0]
        tags = np.r_[best_tags(scores, self.field.changes), OUTSIDE]
        ends = np.cumsum(sizes)
        notable = np.logical_or.reduceat(self.notable[numbers[3:]], ends - sizes)
        tagged = np.logical_or.reduceat(tags != OUTSIDE, ends - sizes)
        found = []
        for i, text in enumerate(texts):
            base = [span[:3] for span in base_spans(text)] if notable[i] else []
            more = tagged_spans(text, tags[ends[i] - sizes[i] : ends[i]]) if tagged[i] else []
            apart = [(s, 3, e) for s, e in more if all(e <= start or end <= s for start, _, end in base)]
            found.append(sorted(base + apart))
        return found


def tagged_spans(text: str, tags: np.ndarray) -> list[tuple[int, int]]:
    """Where the tagged secrets start and end."""
    spans: list[tuple[int, int]] = []
    before = OUTSIDE
    for token, tag in zip(TOKEN.finditer(text), tags.tolist()):
        if tag == INSIDE and before != OUTSIDE:
            spans[-1] = (spans[-1][0], token.end())
        elif tag != OUTSIDE:
            spans.append(token.span())
        before = tag
    return spans


def places_to_learn_from(docs: DataFrame, n: int) -> list[tuple[str, int, int]]:
    """Up to ``n`` places around a pattern match and ``n`` from texts without one, drawn by a hash of the text."""
    texts = docs.where(F.length("text") > 0).select("text", F.xxhash64("text").alias("draw"), *file_features())
    at = F.regexp_instr("text", F.lit(ANY_SECRET))
    anywhere = F.pmod("draw", F.greatest(F.length("text") - PLACE, F.lit(1))).cast("int") + 1
    start = F.when(F.col("at") > 0, F.greatest(F.col("at") - PLACE // 2, F.lit(1))).otherwise(anywhere)
    places = texts.withColumn("at", at).select(
        "draw", (F.col("at") > 0).alias("hit"), F.substring(F.col("text"), start, F.lit(PLACE)).alias("place"), "line_size", "file_size"
    )
    # Equal texts have equal places, so any one of them will do.
    first = F.row_number().over(Window.partitionBy("hit").orderBy("draw"))
    drawn = places.dropDuplicates(["draw"]).withColumn("nth", first).where(F.col("nth") <= n).orderBy("hit", "draw").collect()
    return [(r["place"], r["line_size"], r["file_size"]) for r in drawn]


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 1000) -> DataFrame:
    """``id_col, n_assign, n_access, n_hex, base_sha256, spans, n_tagged`` for each row of ``docs``.

    ``spans`` lists ``kind:start:end`` in code points, the end exclusive, by
    start and then kind, joined by commas.  Patterns give the kinds
    ``assign``, ``access`` and ``hex``; the random field adds ``tagged`` ones
    where no pattern matches.  ``base_sha256`` is the digest of the patterns'
    spans, listed likewise.

    The random field learns from at most ``sample`` places with a pattern
    match and ``sample`` without one; all texts are scanned whole.  A text that
    is null or empty has no spans.  Repeated rows each give a row, other
    columns are ignored, and an empty table gives none.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    field = learn(places_to_learn_from(texts, sample))
    names = ["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_tagged"]

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(field)
        printed = lambda spans: ",".join(f"{KINDS[k]}:{start}:{end}" for start, k, end in spans)
        for batch in batches:
            files = np.stack([batch.column(c).to_numpy() for c in (2, 3)], axis=1)
            own, start, held = batch.column(1).to_pylist(), 0, 0
            for end, text in enumerate(own, 1):
                held += len(text)
                if held >= BATCH_CHARS or end == len(own):
                    found = scanner.spans(own[start:end], files[start:end])
                    counts = [pa.array([sum(s[1] == k for s in spans) for spans in found], pa.int64()) for k in range(4)]
                    base = [hashlib.sha256(printed([s for s in spans if s[1] < 3]).encode()).hexdigest() for spans in found]
                    columns = [batch.column(0)[start:end], *counts[:3], pa.array(base), pa.array(map(printed, found), pa.string()), counts[3]]
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    start, held = end, 0

    schema = f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_tagged long"
    return texts.select("id", "text", *file_features()).mapInArrow(scanned, schema).withColumnRenamed("id", id_col)


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where the secrets of every document are."""
    return scan_secrets(documents(spark, sf_dir))
