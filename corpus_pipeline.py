"""Preparation of a text corpus, from raw documents to token ids.

``STAGES`` names the steps in order.  Each takes ``(spark, docs, sf_dir)``, where
``docs`` is what the step before kept, and returns a DataFrame.  All but the last return
the columns of ``documents``.  ``run`` applies them to the documents of a folder and
stores each result before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import bpe, decontamination, language, line_dedup, simhash
from stockroom.llm.batches import read_table, store
from stockroom.llm.queries import fold
from stockroom.llm.vocabulary import default_path
from stockroom.session import run_dir


def set_aside(docs: DataFrame, *made: str) -> DataFrame:
    """``docs`` with other names for the columns that an operator would replace by its own ``made`` ones."""
    return docs.withColumnsRenamed({c: f"own {c}" for c in docs.columns if c in made})


def put_back(found: DataFrame, docs: DataFrame, *made: str) -> DataFrame:
    """The columns of ``docs`` from an operator's result."""
    return found.select([F.col(f"own {c}" if c in made else c).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters or between two languages; without any labels, only the former.

    Repeated rows are judged alike, and no documents stay none.
    """
    dictionaries, made = language.learn_dictionaries(docs.where(fold() != 0)), ("lang_pred", "score", "rejected")
    own = set_aside(docs, *made)
    found = language.identify(own, dictionaries, carry=own.columns)
    return put_back(found.where(~F.col("rejected")), docs, *made)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents share; ``n_chars`` follows the text.

    Repeated rows of one document count once, and every document stays, if only with an empty text.
    """
    table, made = store(line_dedup.count_references(docs), run_dir(spark, "line-references")), ("n_lines", "n_dropped")
    own = set_aside(docs, *made)
    found = put_back(line_dedup.drop_common_lines(own, table, carry=own.columns), docs, *made)
    return found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and those without an id."""
    groups = simhash.group(simhash.fingerprints(docs), run_dir(spark, "near-copies"))
    first = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").select(docs.columns).union(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark; an empty benchmark drops none."""
    items = decontamination.with_answer(read_table(spark, sf_dir, "benchmark"))
    own = set_aside(docs, "leaks")
    found = decontamination.find_leaks(own, items, carry=own.columns)
    return put_back(found.where(F.size("leaks") == 0), docs, "leaks")


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each text, packed as little-endian 32-bit numbers."""
    encoded = bpe.encode(docs, default_path())
    return encoded.withColumn("n_tokens", F.expr("length(ids) div 4").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_shared_lines),
    ("near_copies", keep_one_of_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs, folder = read_table(spark, sf_dir, "documents"), run_dir(spark, "pipeline")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
