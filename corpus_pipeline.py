"""From raw documents to token ids for training, stage by stage.

Each stage is a function of (spark, docs, folder) that returns the next stage's
documents; run() writes every stage's result before the next one reads it, so a
lost executor costs no more than the stage at hand.  What a stage has written on
its way is removed when it ends.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import bpe, mixing, privacy, quality, similarity
from airlake.llm.storage import passing_tables, stored


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject documents that are too short, repeat themselves or hold little but boilerplate; cut the boilerplate of the others."""
    passed = quality.word_statistics(docs).where(~quality.basic_failure()).select(*docs.columns)
    cleaned = quality.drop_frequent_lines(passed, quality.frequent_lines(docs)).where("not depleted")
    return _with_lengths(cleaned, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates."""
    copies = similarity.near_duplicates(docs).where("component_id < doc_id").select("doc_id")
    return docs.join(stored(copies, "copies"), "doc_id", "left_anti").select(*docs.columns)


def remove_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data, and terms that reveal it, in every text."""
    return _with_lengths(privacy.sanitise(docs, spans="_spans"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat, keep or leave out documents so that sources share the words at weights 5, 2 and 1."""
    return _with_lengths(mixing.emit(docs, stored(mixing.mix(docs, [5, 2, 1]), "mix")), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every text, 4 bytes each, and whether decoding them gives the text back."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    # The ids are written first, so that a task needs memory for one Python worker at a time.
    done = bpe.decode(stored(bpe.encode(docs, ranks), "ids"), ranks)
    exact = F.col("data") == F.coalesce("text", F.lit("")).cast("binary")
    return done.select("doc_id", "lang", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", exact.alias("exact"))


def _with_lengths(docs: DataFrame, like: DataFrame) -> DataFrame:
    """docs with the columns of `like`, the length brought up to date."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*like.columns)


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", remove_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents below folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = stored(stage(spark, docs, folder), name.replace(" ", "-"), lasting=True)
    return docs
