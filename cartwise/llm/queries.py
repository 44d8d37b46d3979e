"""Corpus jobs over the tables of one location: each reads whole tables and returns a digest.

The operators keep texts, spans and files; the digests (counts, checksums and
ids per document) let two runs, or a run and another implementation, be
compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.grammar_store import read_store, write_store
from cartwise.llm.language_id import with_language
from cartwise.llm.line_quality import judged_documents
from cartwise.llm.near_duplicates import near_duplicate_groups
from cartwise.llm.packing import packed_rows
from cartwise.llm.periodic_runs import with_repetition
from cartwise.llm.repeated_spans import without_repeats
from cartwise.llm.shards import interleaved_shards
from cartwise.llm.similarity_join import similar_documents
from cartwise.llm.source_mix import balanced_copies, word_count
from cartwise.llm.token_alignment import aligned_tokens
from cartwise.session import new_run_dir
from cartwise.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def line_quality(spark: SparkSession, location: str) -> DataFrame:
    """Counts and verdicts per document from line-first cleaning."""
    judged = judged_documents(read_table(spark, location, "documents").select("doc_id", "text"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_lost_words")
    return judged.select("doc_id", *(f"quality.{c}" for c in counts))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that a mix of all sources to target weights takes from each document."""
    units = read_table(spark, location, "documents").select(F.col("doc_id").alias("id"), "source", word_count("text").alias("size"))
    return balanced_copies(spark, units).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def packed_documents(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    pieces = packed_rows(read_table(spark, location, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """The token ids of each document, written to a grammar store and read back."""
    path = f"{new_run_dir(spark, 'grammar-store')}/shards"
    write_store(read_table(spark, location, "documents"), tokenizer_path("word_bpe_49k.json"), path)
    return read_store(spark, path).select(
        "doc_id", "start", (F.length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_spans(spark: SparkSession, location: str) -> DataFrame:
    """What remains of each document without passages that occur more than once."""
    left = without_repeats(spark, read_table(spark, location, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def sharded_documents(spark: SparkSession, location: str) -> DataFrame:
    """The shard and slot of each document; shards hold equal numbers of documents and the same mixture."""
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = read_table(spark, location, "documents").select(
        "doc_id", "source", (F.length(data) + 8).cast("bigint").alias("size"), F.crc32(data).alias("text_crc32"))
    return interleaved_shards(spark, rows).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "source")


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of near-duplicates: doc_id, n_shingles, component_id, kept."""
    groups = near_duplicate_groups(spark, read_table(spark, location, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_table(spark, location, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    labelled = documents.where(~F.col("held_out"))
    predicted = with_language(spark, documents.drop("lang"), labelled)
    return predicted.select("doc_id", F.coalesce("held_out", F.lit(False)).alias("held_out"), "lang_pred", "score")


def token_alignment(spark: SparkSession, location: str) -> DataFrame:
    """How two tokenizers cut every document, and how common their linked ids are in all documents."""
    documents = read_table(spark, location, "documents").select("doc_id", "text")
    found = aligned_tokens(spark, documents, tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))


def similarity_join(spark: SparkSession, location: str) -> DataFrame:
    """Every document's group of documents that share four fifths of their word shingles: no link is missed."""
    return similar_documents(spark, read_table(spark, location, "documents").select("doc_id", "text"))


def repeating_words(documents: DataFrame) -> DataFrame:
    """The runs of repeating words of each document of (doc_id, text) and what is left without the repeats.

    The run described is the one with the most repeats, of equal ones the first and then the shorter period.
    """
    found = with_repetition(documents).select("doc_id", "repetition.runs", "repetition.collapsed")
    # A quotient of whole numbers is rounded alike for equal ratios, so ties stay ties.
    rank = F.transform("runs", lambda r: F.struct(r["length"] / r["period"], -r["start"], -r["period"], r["length"]))
    most = found.withColumn("most", F.array_max(rank)).select(
        "*", (-F.col("most.col2")).alias("start"), F.col("most.length").alias("length"), (-F.col("most.col3")).alias("period"))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return most.select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "start", "length", "period",
        F.expr("1000 * length div period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
