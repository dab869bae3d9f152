"""Batch jobs over a data folder with ``documents``, ``labels`` and ``pages`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import near_duplicates as near
from postlens.llm import fingerprints, mixing, personal_data, piece_codec, piece_counts, quality_rules, toxicity, warc
from postlens.llm.repeated_passages import remove_repeated
from postlens.llm.vector_links import link_vectors
from postlens.llm.vocabulary import load_vocabulary
from postlens.session import new_run_dir
from postlens.sources.tables import read_table

TOXIC_FROM = 0.7


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document; a third of the labels is held out for judging it."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~toxicity.held_out())
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page and list the records of the archives, one per page."""
    return warc.archive_round_trip(read_table(spark, data_dir, "pages"), new_run_dir(spark, "page_archives"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the training mix takes from each document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""
    vocabulary = load_vocabulary()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    decoded = piece_codec.decode_documents(piece_codec.encode_documents(docs, vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"), "piece_ids",
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"))


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and greedy word pieces of every document."""
    return piece_counts.count_pieces(read_table(spark, data_dir, "documents"), load_vocabulary())


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in personal_data.KINDS],
                        F.sha2(F.col("base_spans"), 256).alias("base_sha256"), "spans")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it, and estimate how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 per cent of their three-word shingles."""
    return near.near_duplicates(read_table(spark, data_dir, "documents"), width=3, percent=85)


def vector_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of each document without the 400-byte strings that occur elsewhere."""
    return remove_repeated(read_table(spark, data_dir, "documents")).drop("kept")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents to keep for training, by fixed rules and by rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    judged = quality_rules.judge_quality(docs, quality_rules.fit_rules(docs, read_table(spark, data_dir, "labels")))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
