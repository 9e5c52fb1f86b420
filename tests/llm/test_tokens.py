"""Encoding, decoding and counting against the tokenizers library."""

import random
from itertools import accumulate

import pytest
from tokenizers import Tokenizer

from stockroom.llm import bpe, token_counts
from stockroom.llm.vocabulary import default_path, load
from tests.llm.conftest import TEXTS


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_path())


def random_texts(n):
    rng = random.Random(5)
    return ["".join(rng.choice(" \n\t'stredlmv<|endoftext|>a1½é中\xa0\x1e!?") for _ in range(50)) for _ in range(n)]


def test_encoding_and_decoding_equal_the_library(library):
    codec = bpe.codec(default_path())
    for text in [t or "" for t in TEXTS] + random_texts(500):
        ids = library.encode(text, add_special_tokens=False).ids
        packed = codec.encode(text)
        assert memoryview(packed).cast("I").tolist() == ids
        assert codec.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_counts_of_all_prefixes_equal_encoding_each(library):
    counter = token_counts.TokenCounter(load(default_path()))
    for text in [(t or "")[:200] for t in TEXTS] + random_texts(60):
        counts = counter.prefix_counts(text)
        ends = list(accumulate((len(c.encode()) for c in text), initial=0))
        exact = [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(len(text) + 1)]
        assert [counts[n] for n in ends] == exact
        assert counter.count(text) == exact[-1]
        assert counter.fitting_bytes(text, 7) == max(n for n, tokens in zip(ends, exact) if tokens <= 7)


def test_tables(docs, none, library):
    expected = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids))
                      for t in [*TEXTS, TEXTS[0], "no id here"])
    counts = token_counts.count_tokens(docs, default_path(), prefixes=True).collect()
    assert sorted((r.n_bytes, r.n_tokens) for r in counts) == expected
    assert all(r.prefix_tokens[-1] == r.n_tokens and len(r.prefix_tokens) == r.n_bytes + 1 for r in counts)
    decoded = bpe.decode(bpe.encode(docs, default_path()), default_path()).collect()
    assert sorted(r.text for r in decoded) == sorted(t or "" for t in [*TEXTS, TEXTS[0], "no id here"])
    assert token_counts.count_tokens(none, default_path()).count() == 0
    assert bpe.encode(none, default_path()).count() == 0
