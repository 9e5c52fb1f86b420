"""The operators applied to the tables of a folder, one function for each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.llm import (bpe, decontamination, html_text, language, line_dedup, pieces, simhash,
                           substring_dedup, token_counts)
from stockroom.llm.batches import read_table, store
from stockroom.llm.vocabulary import default_path
from stockroom.session import run_dir


def fold(doc_id: str = "doc_id") -> Column:
    """A fixed fifth of the documents each: the CRC-32 of the id as text, modulo 5."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5


def token_budget(spark: SparkSession, folder: str) -> DataFrame:
    """The exact token count of every document, and which do not fit into 512 tokens."""
    counts = token_counts.count_tokens(read_table(spark, folder, "documents"), default_path())
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fitting_bytes")


def encode_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as token ids and decoded again, as digests that show both are exact."""
    encoded = bpe.encode(read_table(spark, folder, "documents"), default_path())
    return bpe.decode(encoded, default_path()).select(
        "doc_id", F.expr("length(ids) div 4").cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as ids of a SentencePiece model and decoded again, as digests of both."""
    model = default_path("piece_bpe_32k.model")
    encoded = pieces.encode(read_table(spark, folder, "documents"), model)
    return pieces.decode(encoded, model).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    dictionaries = language.learn_dictionaries(docs.where(fold() != 0))
    found = language.identify(docs, dictionaries)
    return found.select("doc_id", (fold() == 0).alias("held_out"), "lang_pred", "score", "rejected")


def common_lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that ten or more documents share."""
    docs = read_table(spark, folder, "documents")
    table = store(line_dedup.count_references(docs), run_dir(spark, "line-references"))
    cleaned = line_dedup.drop_common_lines(docs, table)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the smallest id among all it is linked with."""
    marks = simhash.fingerprints(read_table(spark, folder, "documents"))
    return (simhash.group(marks, run_dir(spark, "near-copies"))
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items stand in which documents; clean documents have no row."""
    items = decontamination.with_answer(read_table(spark, folder, "benchmark"))
    found = decontamination.find_leaks(read_table(spark, folder, "documents"), items)
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = html_text.extract(read_table(spark, folder, "pages"), run_dir(spark, "host-paths"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes that also occur elsewhere."""
    found = substring_dedup.remove_repeats(read_table(spark, folder, "documents"), run_dir(spark, "repeats"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
