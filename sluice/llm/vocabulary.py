"""The byte-level tokenizer from a file of ranks."""

from __future__ import annotations

import base64

import tiktoken

#: The same byte-level vocabulary as in ``byte_bpe_50k.json``, as ranks, which encode several times as fast.
RANKS = "byte_bpe_50k.tiktoken"

#: How the tokenizer splits a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """The id of each token, given by its bytes."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


def byte_level(ids: dict[bytes, int]) -> tiktoken.Encoding:
    """Special strings inside a text are plain text to it."""
    return tiktoken.Encoding("ranks", pat_str=WORDS, mergeable_ranks=ids, special_tokens={})
