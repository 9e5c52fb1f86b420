"""Byte-level BPE vocabularies in the tokenizers JSON format, and their pre-tokens."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from sys import getsizeof

import regex

# White space by Unicode's White_Space property; Python's own \s has four control characters more.
SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
# The split pattern of the byte-level BPE family, with white space spelled out.
PRE_TOKEN = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# A coarser cut that never divides a pre-token: a run without white space and the space before it.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

# What a table entry takes besides its key and value.
ENTRY_BYTES = 100


def default_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Token bytes by id, the id of each byte, and merges by pair of ids.

    ``merges[a, b]`` is the rank of joining tokens a and b (lower joins first) and
    ``joined[rank]`` the id of the result.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        alphabet = byte_alphabet()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or ()}
        self.token = {i: bytes(alphabet[c] for c in t) for t, i in ids.items() if t not in self.special}
        self.token |= {i: t.encode() for t, i in self.special.items()}
        self.byte_id = [ids[c] for c, _ in sorted(alphabet.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(ids[a], ids[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.joined = [ids[a + b] for a, b in pairs]
        self.parts = {ids[a + b]: (ids[a], ids[b]) for a, b in reversed(pairs)}
        self._cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")

    def sections(self, text: str) -> list[str]:
        """``text`` cut at special tokens, which stand at the odd places."""
        return self._cut.split(text) if any(s in text for s in self.special) else [text]


@lru_cache(maxsize=4)
def load(path: str) -> Vocabulary:
    """The vocabulary at ``path``, read once in each Python process."""
    return Vocabulary(path)


def words(chunk: str) -> list[str]:
    """The pre-tokens of ``chunk``, without the pattern for a plain word and the marks after it."""
    word = chunk.rstrip(".,;:!?")
    if word.removeprefix(" ").isalpha():
        return [word, chunk[len(word):]] if len(word) < len(chunk) else [word]
    return PRE_TOKEN.findall(chunk)


class Memo(dict):
    """Results of ``fn`` by argument, for the arguments used lately.

    Once its entries take ``max_bytes`` the table is put aside and a new one begun; what
    is asked for again moves over from the old table, the rest goes with it.
    """

    def __init__(self, fn, max_bytes: int = 96 << 20):
        super().__init__()
        self.fn, self.max_bytes, self.used, self.old = fn, max_bytes, 0, {}

    def __missing__(self, key):
        if self.used >= self.max_bytes:
            self.old = dict(self)
            self.clear()
            self.used = 0
        value = self.old.get(key)
        if value is None:
            value = self.fn(key)
        self[key] = value
        self.used += getsizeof(key) + getsizeof(value) + ENTRY_BYTES
        return value
