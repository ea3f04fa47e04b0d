"""The corpus jobs over stored tables, each ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pollumetry.llm import decontamination, exact, extract, language, lines, packing, pieces, resampling, simhash, suffix_tree, topk, toxicity
from pollumetry.llm.common import id_fold, in_training
from pollumetry.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into as few 4096-token training sequences as possible; a checksum stands for each piece's ids."""
    packed = packing.packed_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most two bits."""
    return simhash.near_duplicates(read_table(spark, tables_dir, "documents"))


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group documents that are equal apart from white space and say which one stays."""
    return exact.exact_duplicates(read_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents for toxicity; one fold of four is held out of training."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(in_training()))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (~in_training()).alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of all documents; one fold of four is held out of training."""
    docs = read_table(spark, tables_dir, "documents")
    found = language.identify_languages(docs.select("doc_id", "text"), language.fit_languages(docs.where(in_training())))
    return found.select("doc_id", (~in_training()).alias("held_out"), "lang_pred", "score", "rejected")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors, by inner product, of every hundredth one."""
    return topk.top_matches(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of all documents under a suffix tree and a word-frequency model; one fold of five is held out."""
    return suffix_tree.text_scores(read_table(spark, tables_dir, "documents"), id_fold(F.col("doc_id"), 5) == 1)


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with only the first of lines that repeat across the corpus, exactly or within two edits."""
    return lines.without_repeated_lines(read_table(spark, tables_dir, "documents"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of all web pages."""
    texts = extract.page_texts(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut all documents into pieces: count and checksum of the best segmentation, whether it decodes to the same text, its ids, and the scores and differences of the next best ones."""
    whole = pieces.encoded(read_table(spark, tables_dir, "documents").select("doc_id", "text"), tokenizer_path("piece_bpe_32k.model"))
    count = (F.octet_length("piece_ids") / 4).cast("long")
    restored = F.coalesce("restored", F.lit(True))
    return whole.select("doc_id", count.alias("n_pieces"), F.crc32("piece_ids").alias("ids_crc32"), "scores", restored.alias("restored"), "piece_ids", "changes")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of the longer documents, those whose words resemble the benchmark texts most often."""
    return resampling.resampled(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say for all documents how many of their words lie in passages of benchmark items, and of which; a checksum stands for the item ids."""
    found = decontamination.benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("passages", F.lit(0).cast("long"), lambda total, passage: total + passage["n_words"])
    counted = found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"), F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"))
    return counted.withColumn("contaminated", F.col("n_hit") > 0)
