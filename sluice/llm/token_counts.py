"""Token counts of whole texts, without keeping the tokens.

Texts reach the tokenizer in batches of about equal size in bytes.  A long
text is split first, at places where the tokenizer's own word pattern always
starts a new word, so that the counts of its pieces add up to the count of
the whole.  Only lengths leave the Python worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sluice.llm.storage import documents

#: A byte-level BPE vocabulary; its word pattern never joins a character to white space after it.
TOKENIZER = "byte_bpe_50k.json"

#: White space right after a visible character: a new word starts there.
BOUNDARY = re.compile(r"(?<=[^\s])(?=[ \n])")


def split_text(text: str, size: int) -> list[str]:
    """Pieces of about ``size`` characters or more, cut only at safe boundaries.

    Text without a boundary, such as one endless word, stays in one piece.
    """
    pieces, start = [], 0
    while len(text) - start > size:
        cut = BOUNDARY.search(text, start + size)
        if cut is None:
            break
        pieces.append(text[start : cut.start()])
        start = cut.start()
    pieces.append(text[start:])
    return pieces


def text_lengths(texts: list[str | None], tokenizer, batch_chars: int, piece_chars: int) -> list[int]:
    """Number of tokens of each text; None counts as empty."""
    counts = [0] * len(texts)
    owners: list[int] = []
    pieces: list[str] = []
    held = 0

    def flush() -> None:
        nonlocal held
        for owner, encoding in zip(owners, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            counts[owner] += len(encoding)
        owners.clear()
        pieces.clear()
        held = 0

    for i, text in enumerate(texts):
        for piece in split_text(text or "", piece_chars):
            owners.append(i)
            pieces.append(piece)
            held += len(piece)
            if held >= batch_chars:
                flush()
    flush()
    return counts


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 1024,
    batch_chars: int = 1 << 19,
    piece_chars: int = 1 << 15,
) -> DataFrame:
    """``id_col, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file of a byte-level BPE
    vocabulary, read on the driver and sent along (a few MB), so executors
    need no copy of it.  No begin, end or padding tokens are counted;
    special strings inside a text count as the library treats them by
    default.  A null text has no bytes and no tokens.  Repeated rows each
    give a row, other columns are ignored, and an empty table gives none.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives each core a worker of its own
        tokenizer = Tokenizer.from_str(model)
        for batch in batches:
            counts = text_lengths(batch.column(2).to_pylist(), tokenizer, batch_chars, piece_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    slim = docs.select(
        F.col(id_col).alias("id"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
        F.col(text_col).alias("text"),
    )
    kind = slim.schema["id"].dataType.simpleString()
    counted = slim.mapInArrow(lengths, f"id {kind}, n_bytes long, n_tokens long")
    return counted.select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokens of every document under the vocabulary in ``$TOKENIZER_DIR``."""
    return count_tokens(documents(spark, sf_dir), os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
