"""Exact token counts of texts and of all their prefixes, by dynamic programming.

The byte-pair encoding of a prefix ends in exactly one token, and without that
token it is the encoding of a shorter prefix.  So one pass over a word finds, for
each of its prefixes, the last token and the number of tokens.  A token can follow
another if no merge ever joins across their border; that is read off the merge
table and remembered.  With the counts at every prefix stored, cutting a text to a
budget of tokens, or pricing a cut text, needs no further encoding.
"""

from __future__ import annotations

import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from stockroom.llm.batches import map_batches
from stockroom.llm.vocabulary import SPACE, Memo, Vocabulary, load, words

# White space and the word after it.  No token reaches from one such unit into the next.
UNIT = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING = re.compile(f"[{SPACE}]*")
ALWAYS = 1 << 40
HEAD = 6
TABLE_BYTES = 40 << 20


class TokenCounter:
    """Counts tokens of texts under one vocabulary, as encoding them would."""

    def __init__(self, vocab: Vocabulary):
        self.vocab = vocab
        self.formed = {i: vocab.merges[pair] for i, pair in vocab.parts.items()}
        self.apart = Memo(self._stay_apart)
        # A token that its own merges do not yield never occurs in an encoding.
        self.id_of = {t: i for i, t in vocab.token.items()
                      if i not in vocab.special.values() and (i not in vocab.parts or self._stay_whole(i))}
        self.endings = {t[i:] for t in self.id_of for i in range(len(t))}
        # Many words begin alike, and what is known of a beginning holds for all of them.
        self.heads = Memo(lambda head: self._extend(head, [0], [-1]), TABLE_BYTES)
        # The same word stands before many marks, so words are remembered as well as units.
        self.word_totals = Memo(lambda word: self.word_counts(word.encode())[-1], TABLE_BYTES)
        self.totals = Memo(lambda unit: sum(map(self.word_totals.__getitem__, words(unit))), TABLE_BYTES)

    def _stay_whole(self, token: int) -> bool:
        return self._stay_apart(self.vocab.parts[token], below=self.formed[token])

    def _stay_apart(self, pair: tuple[int, int], below: int = ALWAYS) -> bool:
        """True if no merge of a rank under ``below`` joins ``pair`` across its border.

        Goes back in time from the finished tokens.  At each step the two parts at
        the border existed together until one of them was merged on; a merge of
        both with a smaller rank would have come first.  Of equal ranks, the merge
        further left comes first.
        """
        left, right = pair
        left_until = right_until = below
        while True:
            rank = self.vocab.merges.get((left, right))
            if rank is not None and rank < left_until and (rank < right_until or rank == right_until < below):
                return False
            a, b = self.formed.get(left, -1), self.formed.get(right, -1)
            if a < 0 and b < 0:
                return True
            if a > b:
                left, left_until = self.vocab.parts[left][1], a
            else:
                right, right_until = self.vocab.parts[right][0], b

    def word_counts(self, word: bytes) -> list[int]:
        """The number of tokens of ``word[:n]`` for n from 0 to its length."""
        return self._extend(word, *(self.heads[word[:HEAD]] if len(word) > HEAD else ([0], [-1])))[0]

    def _extend(self, word: bytes, counts: list[int], last: list[int]) -> tuple[list[int], list[int]]:
        """``counts`` and the ``last`` tokens of a beginning of ``word``, carried on to its end."""
        counts, last = counts.copy(), last.copy()
        id_of, apart, endings = self.id_of.get, self.apart, self.endings
        for end in range(len(counts), len(word) + 1):
            start = end - 1
            while (part := word[start:end]) in endings:  # else no longer part is a token either
                token = id_of(part)
                if token is not None and (not start or apart[last[start], token]):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
                start -= 1
        return counts, last

    def unit_counts(self, unit: str) -> list[int]:
        """The same for one unit; a cut inside its white space makes that the last word."""
        space = LEADING.match(unit)[0]
        counts = [0]
        for word in words(unit):
            own = self.word_counts(word.encode())
            if len(word) == 3 and word[0] == "'" and word[1:].isalpha():
                own[2] = 2  # half of 're, 've or 'll is an apostrophe and a letter
            counts += [counts[-1] + n for n in own[1:]]
        if len(space) > 1:
            own = self.word_counts(space.encode())
            counts[:len(own)] = own
        return counts

    def prefix_counts(self, text: str) -> list[int]:
        """The number of tokens of each prefix of ``text``, by its length in UTF-8 bytes."""
        counts, tail = [0], ""
        for k, section in enumerate(self.vocab.sections(text)):
            if k % 2:
                # Cut short, the name of a special token is ordinary text after the last unit.
                own = self.unit_counts(tail + section)
                before = counts[-1] - self.unit_counts(tail)[-1]
                total = counts[-1] + 1
                counts += [before + n for n in own[len(tail.encode()) + 1:-1]] + [total]
                tail = ""
                continue
            for unit in UNIT.findall(section):
                base, tail = counts[-1], unit
                counts += [base + n for n in self.unit_counts(unit)[1:]]
        return counts

    def count(self, text: str) -> int:
        """The number of tokens of the whole text."""
        return sum(sum(map(self.totals.__getitem__, UNIT.findall(s))) if k % 2 == 0 else 1
                   for k, s in enumerate(self.vocab.sections(text)))

    def fitting_bytes(self, text: str, budget: int) -> int:
        """The bytes of the longest prefix, in whole characters, of at most ``budget`` tokens."""
        if any(s in text for s in self.vocab.special):
            counts, start = self.prefix_counts(text), 0
        else:
            units = UNIT.findall(text)
            sums = accumulate(map(self.totals.__getitem__, units), initial=0)
            at = next((i for i, n in enumerate(sums) if n > budget), None)
            if at is None:
                return len(text.encode())
            # The prefix ends in the unit that passes the budget: each later one adds a token.
            start = len("".join(units[:at - 1]).encode())
            base = sum(map(self.totals.__getitem__, units[:at - 1]))
            counts, text = [base + n for n in self.unit_counts(units[at - 1])], units[at - 1]
        ends = accumulate((len(c.encode()) for c in text), initial=0)
        return start + max((n for n in ends if counts[n] <= budget), default=0)


@lru_cache(maxsize=4)
def counter(path: str) -> TokenCounter:
    return TokenCounter(load(path))


def count_tokens(docs: DataFrame, vocabulary: str, budget: int = 512, prefixes: bool = False) -> DataFrame:
    """Token counts of every whole text: ``doc_id``, ``n_bytes``, ``n_tokens``, ``fitting_bytes``.

    ``fitting_bytes`` is the length of the longest prefix of at most ``budget``
    tokens.  With ``prefixes``, ``prefix_tokens`` holds the count at every byte (at
    index n, of the first n bytes; inside a character, of its bytes so far), about
    four bytes for each byte of text.  A null text counts as empty and has no tokens.
    Repeated rows stay; other columns are left out.
    """
    def run(batch: pa.RecordBatch) -> dict:
        own = counter(vocabulary)
        texts = [t or "" for t in batch.column("text").to_pylist()]
        sizes, counts = [len(t.encode()) for t in texts], [own.count(t) for t in texts]
        return {"n_bytes": sizes, "n_tokens": counts,
                "fitting_bytes": [size if n <= budget else own.fitting_bytes(t, budget)
                                  for t, size, n in zip(texts, sizes, counts)],
                "prefix_tokens": [own.prefix_counts(t) for t in texts] if prefixes else None}

    schema = "n_bytes bigint, n_tokens bigint, fitting_bytes bigint"
    return map_batches(docs.select("doc_id", "text"), run, schema + ", prefix_tokens array<int>" * prefixes)
