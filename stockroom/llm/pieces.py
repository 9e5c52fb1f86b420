"""SentencePiece encoding and decoding of whole texts, through a table of distinct words.

A space becomes the marker ``▁`` and stands at the start of the word after it.  No
piece reaches from one such marked word into the next, so a table holds the ids of each
distinct word, which is segmented once, and a text joins the entries of its words in
their order.  The table lives as long as the Python process, within a limit in bytes.
"""

from __future__ import annotations

import codecs
import heapq
import re
from array import array
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from stockroom.llm.batches import SLICE_BYTES, map_batches
from stockroom.llm.vocabulary import Memo

MARK = "▁"
LONG = 200
NEVER = float("inf")
BORDER = re.compile(f"[^{MARK}](?={MARK})")
PROBE = " ﬁ  É\n "  # a ligature, doubled spaces and a line break, which normalising models change

codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """Ids, scores and bytes of the pieces of a BPE model with byte fallback."""

    def __init__(self, path: str):
        own = sentencepiece.SentencePieceProcessor(model_file=path)
        if own.normalize(PROBE) != (MARK + PROBE).replace(" ", MARK) or own.is_unused(range(len(own))).count(True):
            raise ValueError(f"{path}: only models that keep texts as they are, and use all pieces, can be read")
        names = [own.id_to_piece(i) for i in range(len(own))]
        self.byte_id = [own.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.end = own.eos_id()
        as_byte = {i: b for b, i in enumerate(self.byte_id)}
        plain = [i for i in range(len(own)) if not (own.is_control(i) or own.is_unknown(i) or i in as_byte)]
        self.id_of = {names[i]: i for i in plain}
        # The best score joins first, so it is the smallest cost.
        self.cost = {names[i]: -own.get_score(i) for i in plain if len(names[i]) > 1}
        self.token = [bytes([as_byte[i]]) if i in as_byte else b"" if own.is_control(i)
                      else " ⁇ ".encode() if own.is_unknown(i) else name.replace(MARK, " ").encode()
                      for i, name in enumerate(names)]
        self.marked = {i for i in plain if names[i][0] == MARK}
        self.word = word_pattern(self.cost)
        self.known = Memo(lambda word: array("i", self.segment(word)).tobytes(), 64 << 20)

    def segment(self, word: str) -> list[int]:
        """The ids of one word: neighbours join by best score, of equal ones the leftmost first."""
        parts = (self.join_short if len(word) <= LONG else self.join_long)(list(word))
        return [i for part in parts for i in self.ids_of(part)]

    def join_short(self, parts: list[str]) -> list[str]:
        """Join by scanning the costs of neighbours, the fastest way for a short word."""
        cost_of = self.cost.get
        costs = [cost_of(a + b, NEVER) for a, b in zip(parts, parts[1:])]
        while costs and (best := min(costs)) < NEVER:
            at = costs.index(best)
            parts[at] += parts[at + 1]
            del parts[at + 1], costs[at]
            if at:
                costs[at - 1] = cost_of(parts[at - 1] + parts[at], NEVER)
            if at < len(costs):
                costs[at] = cost_of(parts[at] + parts[at + 1], NEVER)
        return parts

    def join_long(self, parts: list[str]) -> list[str]:
        """The same in n log n steps, for a word of any length."""
        n = len(parts)
        after, before = [*range(1, n + 1)], [*range(-1, n - 1)]
        heap = [(cost, i, a + b) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                if (cost := self.cost.get(a + b)) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, joined = heapq.heappop(heap)
            j = after[i]
            if not parts[i] or j >= n or parts[i] + parts[j] != joined:
                continue  # one of the two has changed since
            parts[i], parts[j], after[i] = joined, "", after[j]
            if after[i] < n:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b < n and (cost := self.cost.get(parts[a] + parts[b])) is not None:
                    heapq.heappush(heap, (cost, a, parts[a] + parts[b]))
        return [part for part in parts if part]

    def ids_of(self, part: str) -> Sequence[int]:
        """The id of a piece; a character without one is written as its bytes."""
        found = self.id_of.get(part)
        return [self.byte_id[b] for b in part.encode()] if found is None else [found]

    def encode(self, text: str, end: bool = True) -> bytes:
        """The ids of a whole text as packed 32-bit numbers."""
        ids = [b"".join(map(self.known.__getitem__, self.word.findall(part))) for part in marked_parts(text)]
        return b"".join([*ids, array("i", [self.end] * end).tobytes()])

    def decode(self, ids: Sequence[int]) -> str:
        """The text of ``ids``; the marker that encoding puts before a text is taken off again."""
        text = b"".join(map(self.token.__getitem__, ids)).decode(errors="each_byte")
        first = next((i for i in ids if self.token[i]), None)
        return text[1:] if first in self.marked else text


def word_pattern(pieces: Iterable[str]) -> re.Pattern:
    """What to look up as one word: a cut that divides none of ``pieces``.

    Words end at the next marker, beside characters of no piece, and between a letter
    or digit and a mark that follows none in any piece, so that ``end`` and ``end,``
    share an entry.
    """
    pairs = {pair for name in pieces for pair in zip(name, name[1:])}
    joining = {c for pair in pairs for c in pair} - {MARK}
    plain = {c for c in joining if c.isalnum()}
    follows = {b for a, b in pairs if a in plain} - plain - {MARK}
    letters, others, after, all_of = (
        "[" + "".join(map(re.escape, sorted(chars))) + "]" for chars in (plain, joining - plain, follows, joining))
    return re.compile(f"{MARK}*(?:{others}+{letters}*|{letters}+)(?:{after}{others}*{letters}*)*"
                      f"|{MARK}+|[^{MARK}{all_of[1:]}+")


def marked_parts(text: str, limit: int = SLICE_BYTES) -> Iterator[str]:
    """``text`` with its markers, cut between words into parts of about ``limit`` characters."""
    text, start = MARK + text.replace(" ", MARK) if text else "", 0
    while start < len(text):
        border = BORDER.search(text, start + limit)
        stop = border.end() if border else len(text)
        yield text[start:stop]
        start = stop


@lru_cache(maxsize=4)
def load(path: str) -> PieceModel:
    """The model at ``path``, read once in each Python process."""
    return PieceModel(path)


def encode(docs: DataFrame, model: str, end: bool = True) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, the last of them the end id unless ``end`` is false.

    ``model`` is the path of a SentencePiece BPE model, readable on every executor.  A
    null text counts as empty: its only id is the end id.  Names of special pieces in a
    text are ordinary text.  Repeated rows and null ids of documents stay as they are;
    other columns are left out.
    """
    def run(batch: pa.RecordBatch) -> dict:
        rows = [load(model).encode(t or "", end) for t in batch.column("text").to_pylist()]
        offsets = np.cumsum([0, *map(len, rows)]) // 4
        return {"ids": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(rows), "i4")))}

    return map_batches(docs.select("doc_id", "text"), run, "ids array<int>")


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with its decoded ``text``; null ids give an empty text."""
    def run(batch: pa.RecordBatch) -> dict:
        # As whole numpy rows: values taken one by one from Arrow cost more than decoding them.
        lists = batch.column("ids")
        ids, stops = lists.flatten().to_numpy(), np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False))
        return {"text": [load(model).decode(row.tolist()) for row in np.split(ids, stops[:-1])]}

    return map_batches(encoded.select("doc_id", "ids"), run, "text string", text="ids", carry=("doc_id", "ids"))
