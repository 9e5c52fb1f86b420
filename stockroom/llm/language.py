"""Language identification by compression.

Each language has a dictionary of raw text.  A text is compressed once with each
dictionary, and the one that makes it smallest names its language: the compressor
finds the longest and most familiar matches there.  Long texts are compressed in
pieces, since a compressor learns from what it has read and would soon need no
dictionary.  Only lower-case words count, each once in a piece, so that marks,
capitals and endless repeats do not blur the comparison.  Where languages do
almost equally well, the text is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.llm.batches import map_batches

UNKNOWN = "und"
WORD = regex.compile(r"\p{L}+")


@dataclass(frozen=True)
class LanguageSettings:
    """``samples`` labelled texts make a dictionary, with ``sample_chars`` of each at most.

    These two bound what is learned from, so that the dictionaries (under 512 KB
    each) can go to every executor.  Texts are compressed ``piece_words`` at a time.
    A text of ``min_words`` or more is rejected if its score is under ``min_score``;
    in a shorter one no margin means much, and it keeps the best guess.  The score is a
    half where the best language saves ``margin`` bytes for each byte of text against the
    second: few texts in one language save less, and most in two languages do.
    """

    samples: int = 64
    sample_chars: int = 4000
    piece_words: int = 600
    level: int = 6
    min_match: int = 3
    min_words: int = 20
    min_score: float = 0.5
    margin: float = 0.035


DEFAULTS = LanguageSettings()


def learn_dictionaries(labelled: DataFrame, settings: LanguageSettings = DEFAULTS) -> dict[str, bytes]:
    """A dictionary for each ``lang`` of ``labelled`` (``doc_id``, ``text``, ``lang``).

    From each language and each of ``samples`` hash buckets the text with the
    smallest hash is taken, so the choice depends on the rows alone, not on their
    order.  Rows without text or label are left out; no rows give no dictionaries.
    The language of most rows comes first, and wins where sizes tie.
    """
    rows = (labelled.where(F.col("lang").isNotNull() & (F.length("text") > 0))
            .select("lang", F.xxhash64("doc_id").alias("hash"), "text"))
    best = (rows.groupBy("lang", F.pmod("hash", F.lit(settings.samples)).alias("bucket"))
            .agg(F.min("hash").alias("hash"), F.count("*").alias("rows")))
    chosen = rows.join(F.broadcast(best), ["lang", "hash"])  # languages times samples rows
    # The middle of a long text: its start may be a notice that many texts share.
    n = settings.sample_chars
    chosen = chosen.select("lang", "hash", F.expr(
        f"substring(text, greatest(1, (length(text) - {n}) div 2), {n})").alias("text"), "rows").distinct()
    found: dict[str, list[str]] = {}
    rows_of: dict[str, int] = {}
    for lang, _, text, count in sorted(chosen.collect()):
        found.setdefault(lang, []).append(packed(WORD.findall(text.lower())))
        rows_of[lang] = rows_of.get(lang, 0) + count
    return {lang: b"".join(found[lang]) for lang in sorted(found, key=lambda x: (-rows_of[x], x))}


def packed(words: list[str]) -> bytes:
    """The distinct ``words`` in order, with a space around each."""
    return f" {' '.join(dict.fromkeys(words))} ".encode()


class Classifier:
    def __init__(self, dictionaries: tuple[tuple[str, bytes], ...], settings: LanguageSettings):
        self.settings = settings
        self.languages = [lang for lang, _ in dictionaries]
        self.compress = []
        for _, content in dictionaries:
            # No magic number, size or checksum: only what the text itself needs.
            params = zstandard.ZstdCompressionParameters.from_level(
                settings.level, min_match=settings.min_match, source_size=8 * settings.piece_words, dict_size=len(content),
                format=zstandard.FORMAT_ZSTD1_MAGICLESS, write_content_size=False, write_checksum=False,
                write_dict_id=False)
            words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            self.compress.append(zstandard.ZstdCompressor(dict_data=words, compression_params=params).compress)

    def classify(self, text: str | None) -> tuple[str, float, bool]:
        """The language of ``text``, a score and whether it is rejected.

        The score grows from 0 to 1 with the margin to the second language, relative to the text's length.
        """
        words = WORD.findall(text.lower()) if text else []
        if not words or not self.languages:
            return UNKNOWN, 0.0, not words
        n = self.settings.piece_words
        pieces = [packed(words[i:i + n]) for i in range(0, len(words), n)]
        sizes = [sum(map(len, map(compress, pieces))) for compress in self.compress]
        least, *others = sorted(sizes)
        saved = (others[0] - least) / sum(map(len, pieces)) if others else 1.0
        score = saved / (saved + self.settings.margin)
        narrow = len(words) >= self.settings.min_words and score < self.settings.min_score
        return self.languages[sizes.index(least)], score, narrow


@lru_cache(maxsize=2)
def classifier(dictionaries: tuple[tuple[str, bytes], ...], settings: LanguageSettings) -> Classifier:
    return Classifier(dictionaries, settings)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], settings: LanguageSettings = DEFAULTS,
             carry: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The columns ``carry``, ``lang_pred``, ``score`` (0 to 1) and ``rejected`` for every whole text.

    ``lang_pred`` is a key of ``dictionaries``, or ``und`` with score 0 if the text is null or has no letter.  Those
    are rejected, and texts between two languages.  Without dictionaries every text is ``und``, and none is
    rejected that has a letter.  Repeated rows stay.
    """
    fixed = tuple(dictionaries.items())

    def run(batch: pa.RecordBatch) -> dict:
        own = classifier(fixed, settings)
        found = [own.classify(t) for t in batch.column("text").to_pylist()]
        return {"lang_pred": [x[0] for x in found], "score": [x[1] for x in found], "rejected": [x[2] for x in found]}

    return map_batches(docs.select(*{"text": 0} | dict.fromkeys(carry)), run, "lang_pred string, score double, rejected boolean", carry=carry)
