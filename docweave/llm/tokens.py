"""Token ids of whole documents by a byte-level tokenizer file."""

from __future__ import annotations

import functools
import json

import numpy as np
import tiktoken

# The split pattern of the byte-level vocabularies this library reads.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _bytes_of_symbols() -> dict[str, int]:
    """Byte-level vocabularies write a byte as itself where printable, else as the next free character from 256."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@functools.cache
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, encoding="utf-8") as file:
        tokenizer = json.load(file)
    special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
    symbols = _bytes_of_symbols()
    ranks = {bytes(symbols[c] for c in t): i for t, i in tokenizer["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def document_ids(path: str, text: str | None, end_id: int) -> np.ndarray:
    """The ids of a text by the tokenizer file at `path`, then `end_id`; null counts as empty.

    The file's added tokens have their single id wherever a text contains them.
    """
    return np.array([*_encoding(path).encode(text or "", allowed_special="all"), end_id], "<u4")
