"""SentencePiece ids and decoded texts against the sentencepiece library."""

import random

import pytest
import sentencepiece

from stockroom.llm import pieces, vocabulary
from tests.llm.conftest import PROSE, TEXTS


@pytest.fixture(scope="module")
def path():
    return vocabulary.default_path("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def library(path):
    return sentencepiece.SentencePieceProcessor(model_file=path)


def odd_texts(n):
    """Made-up mixes of markers, spaces, control characters, scripts and names of special pieces."""
    rng = random.Random(3)
    mixed = ["".join(rng.choices(list(" ▁ \n\t\0abteh'<s>é中😀𒀀\xa0"), k=rng.randrange(60))) for _ in range(n)]
    return mixed + [" " * k + "t" + " " * j for k in range(36) for j in range(0, 36, 5)]


def unpack(ids):
    return memoryview(ids).cast("i").tolist()


def test_ids_and_texts_equal_the_library(path, library):
    model = pieces.PieceModel(path)
    for text in [t or "" for t in TEXTS] + odd_texts(800):
        ids = unpack(model.encode(text))
        assert ids == library.encode(text, add_eos=True)
        assert unpack(model.encode(text, end=False)) == ids[:-1]
        assert model.decode(ids) == library.decode(ids)


def test_no_word_border_divides_a_piece(path):
    model = pieces.PieceModel(path)
    assert all(model.word.findall(name) == [name] for name in model.cost)


def test_parts_of_a_long_text_join_to_the_same_ids(path, library, monkeypatch):
    text = "  ".join([PROSE] * 40)
    monkeypatch.setattr(pieces.marked_parts, "__defaults__", (50,))
    assert len(list(pieces.marked_parts(text))) > 100
    assert "".join(pieces.marked_parts(text)) == ("▁" + text).replace(" ", "▁")
    assert unpack(pieces.PieceModel(path).encode(text)) == library.encode(text, add_eos=True)


def test_long_words_join_as_short_ones(path):
    model = pieces.PieceModel(path)
    for text in odd_texts(200):
        assert model.join_long(list(text)) == model.join_short(list(text))


def test_remembered_words_stay_within_their_bytes():
    memo = vocabulary.Memo(lambda word: word * 2, max_bytes=100_000)
    for i in range(2000):  # words as long as those of scripts without spaces
        assert memo[f"{i}中" * 50] == f"{i}中" * 100
        assert len(memo) + len(memo.old) < 400


def test_tables(docs, none, path, library):
    encoded = pieces.encode(docs, path)
    assert encoded.columns == ["doc_id", "ids"]
    rows = pieces.decode(encoded, path).collect()
    texts = sorted(t or "" for t in [*TEXTS, TEXTS[0], "no id here"])
    assert sorted(r.text for r in rows) == texts
    assert sorted(r.ids for r in rows) == sorted(library.encode(texts, add_eos=True))
    assert pieces.encode(none, path).count() == 0
