"""Cases at the edges: passages across section borders, texts of numbers, corpora without labels."""

import numpy as np
import pytest

import corpus_pipeline
from stockroom.llm import anchors, html_text, language
from tests.llm.conftest import PROSE


@pytest.mark.parametrize("border", [anchors.SECTION, 1 << 20])
def test_windows_meet_at_the_same_anchors_across_borders(border):
    """A made-up repetitive passage has many equal grams, so ties decide where its anchors are."""
    rng = np.random.default_rng(3)
    passage = np.frombuffer((b"ab" * 60 + b"repeat me " * 17), np.uint8)
    whole = rng.integers(97, 123, border + 1000).astype(np.uint8)
    expected = None
    for start in (500, border - 140, border - 60):
        data = whole.copy()
        data[start:start + len(passage)] = passage
        hashes, starts, sizes = anchors.anchored_runs(data, 200)
        inside = {int(first) - start + k: int(h) for h, first, n in zip(hashes, starts, sizes) for k in range(n)
                  if start <= first + k <= start + len(passage) - 200}
        assert len(inside) == len(passage) - 199 and sizes.sum() == len(data) - 199
        expected = expected or inside
        assert inside == expected


def test_number_signs_are_no_letters():
    classify = language.Classifier((("en", PROSE.encode()),), language.DEFAULTS).classify
    assert classify("½ 12 ² Ⅷ") == (language.UNKNOWN, 0.0, True)
    assert classify("½ cup")[0] == "en"


def test_language_stage_keeps_unlabelled_texts_and_other_columns(spark):
    rows = [(1, PROSE, None, "web", 10, 7.5, True), (2, "12 ½", None, None, 4, 1.5, False), (3, None, None, "web", 0, 2.5, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                       "score double, rejected boolean")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == rows[:1]


def test_line_stage_keeps_other_columns(spark):
    rows = [(i, f"Shared line\nown line {i}", "en", "web", 1, i * 10) for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, n_dropped bigint")
    kept = corpus_pipeline.drop_shared_lines(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [(i, f"own line {i}", "en", "web", len(f"own line {i}"), i * 10) for i in range(12)]


def test_near_copy_and_benchmark_stages(spark, folder):
    rows = [(5, PROSE, 3), (2, PROSE + " more", 4), (9, PROSE[::-1], 1), (None, PROSE, 2)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, leaks int")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[3]], key=str)
    spark.createDataFrame([(1, PROSE[::-1])], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_leaks(spark, docs, folder)
    assert sorted(map(tuple, clean.collect()), key=str) == sorted([rows[0], rows[1], rows[3]], key=str)
    assert corpus_pipeline.encode_texts(spark, docs.where("false"), folder).count() == 0


def test_an_article_keeps_its_own_header_and_topics():
    """Made-up page: inside an article, a header is the article's and a class may name a topic."""
    page = ("<div class='header'>Site name</div><article><header class='entry-header'><h1>Title</h1></header>"
            "<div class='article-header'><p>The lead.</p></div><p class='social'>On social questions.</p>"
            f"<p>{PROSE}</p><div class='social'>Share this</div></article>")
    assert html_text.text_at(html_text.blocks_of(page), None).split("\n\n") == ["Title", "The lead.", "On social questions.", PROSE]
