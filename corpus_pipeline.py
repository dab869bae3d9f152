"""Prepare documents for training: drop toxic ones and near copies, mask personal data, mix sources, encode.

Each stage takes the session, the documents that the stage before kept, and the
data folder, and returns a DataFrame. All but the last return the columns of
``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.llm import jobs, mixing, near_duplicates, personal_data, piece_codec, toxicity
from postlens.llm.vocabulary import load_vocabulary
from postlens.plans.io import write_table
from postlens.session import new_run_dir
from postlens.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = toxicity.fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where(F.col("_toxicity") < jobs.TOXIC_FROM).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 per cent of its five-word shingles."""
    copies = near_duplicates.near_duplicates(docs).where(~F.col("kept")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and n_chars counted anew."""
    return personal_data.mask_personal_data(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's share of the word budget takes them."""
    return mixing.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix with each document's piece ids."""
    return piece_codec.encode_documents(docs, load_vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each stage's output is kept as a table of its own."""
    docs, folder = read_table(spark, data_dir, "documents"), new_run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, data_dir), f"{folder}/{name}")
    return docs
