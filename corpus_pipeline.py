"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before kept.  Its result is
written to the shared work folder and read back, so a stage is never computed
twice and its output can be looked at afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.llm.line_quality import judged_documents
from cartwise.llm.near_duplicates import without_near_duplicates
from cartwise.llm.packing import packed_rows
from cartwise.llm.queries import tokenizer_path
from cartwise.llm.repeated_spans import without_repeats
from cartwise.llm.source_mix import mixed_documents
from cartwise.session import new_run_dir
from cartwise.sources.tables import read_table


def clean_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without their failing lines."""
    return _with_text(docs, judged_documents(_folded(docs)).where("quality.kept"), F.col("quality.clean_text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(spark, docs)


def drop_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the long passages that occur more than once."""
    return _with_text(docs, without_repeats(spark, _folded(docs), as_text=True), F.col("kept"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    return mixed_documents(spark, docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of the documents' token ids, placed in training sequences."""
    return packed_rows(docs, tokenizer_path("byte_bpe_50k.json"))


STAGES = [
    ("quality_rules", clean_lines),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_spans", drop_repeated_spans),
    ("source_mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of one location; returns the packed pieces."""
    folder = new_run_dir(spark, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


def _folded(docs: DataFrame) -> DataFrame:
    """``docs`` with all but ``doc_id`` and ``text`` in one column ``others``, out of reach of the columns that operators add."""
    return docs.select("doc_id", "text", F.struct(*(c for c in docs.columns if c not in ("doc_id", "text"))).alias("others"))


def _with_text(docs: DataFrame, changed: DataFrame, text: Column) -> DataFrame:
    """The columns of ``docs`` from ``changed``, its folded form, with a new text and its length."""
    new = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.length(text).cast("bigint")}
    return changed.select(*(new.get(c, F.col("others").getField(c)).alias(c) for c in docs.columns))
