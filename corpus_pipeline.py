"""Preparing a text corpus for training, from raw documents to packed sequences.

Each stage takes ``(spark, docs, tables_dir)`` and the documents that the stage
before it kept. Its result is written and read again before the next one
starts, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.llm import language, lines, packing, simhash, toxicity
from pollumetry.llm.common import in_training, stored
from pollumetry.llm.queries import tokenizer_path
from pollumetry.sources.tables import read_table


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the stored labels, does not find toxic."""
    model = toxicity.fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(in_training()))
    return toxicity.score_toxicity(docs, model).where("not toxic").select(docs.columns)


def in_known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not too far from every language of the corpus."""
    model = language.fit_languages(docs.where(in_training()))
    return language.identify_languages(docs, model).where("not rejected").select(docs.columns)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, each repeated line kept only where it comes first; ``n_chars`` follows the text."""
    cut = lines.without_repeated_lines(docs)
    n_chars = F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.withColumn("n_chars", n_chars).select(docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group with nearly equal fingerprints."""
    spare = simhash.near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(spare, "doc_id", "left_anti").select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The tokens of each remaining document and where they lie in the training sequences."""
    rows = packing.packed_documents(docs, tokenizer_path("word_bpe_49k.json"))
    return rows.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset", "ids")


STAGES = [
    ("toxicity", without_toxic),
    ("language", in_known_language),
    ("lines", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
