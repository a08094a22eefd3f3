"""One job per operator: each applies it to a whole table and returns a digest of the full result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlake.llm import bpe, exact, language, mixing, passages, privacy, quality, resharding, sampling, similarity, vectors, warc, whitening
from airlake.session import run_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(data: Column) -> Column:
    return F.sha2(data.cast("binary"), 256)


def resharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents moved from 12 shards, dealt by content, to 16 of nearly equal bytes.

    The shards are written; the result lists what they hold: doc_id, size,
    text_crc32, law, shard, slot, grown_shard.  The law is `bytes`.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    old = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(12))
    written = resharding.rewrite(resharding.reshard(docs, old, 16))
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    listed = written.withColumns({"size": resharding.text_bytes(), "text_crc32": crc}).drop("text")
    return resharding.with_slots(listed, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Word statistics of every document, and whether it passes the basic rules and keeps enough text of its own."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "source")
    docs = quality.word_statistics(docs)
    docs = quality.drop_frequent_lines(docs, quality.frequent_lines(docs))
    docs = docs.withColumn("base_failed", quality.basic_failure())
    return docs.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", (~F.col("base_failed") & ~F.col("depleted")).alias("kept")
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to WARC archives, read back and assembled: what each capture's response holds."""
    path = run_dir(spark, "warc")
    warc.write_captures(_table(spark, folder, "pages"), path, "2025-01-01T00:00:00Z")
    captures = warc.payloads(warc.assemble(warc.read_records(spark, path)))
    page = lambda metadata: warc.http_header(F.concat(F.lit("\r\n"), F.col(metadata).cast("string")), "page-id").cast("long")
    return captures.select(
        page("metadata").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to_metadata").alias("refers_to"), "target_uri"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources at weights 5, 2 and 1 takes from every document."""
    return mixing.mix(_table(spark, folder, "documents"), [5, 2, 1])


def _ranks(ranks_file: str | None) -> str:
    return ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encoded_documents(spark: SparkSession, folder: str, ranks_file: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens and digests of the ids and the bytes."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    docs = bpe.decode(bpe.encode(docs, _ranks(ranks_file)).drop("text"), _ranks(ranks_file))
    return docs.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), _sha256(F.col("ids")).alias("ids_sha256"), _sha256(F.col("data")).alias("decoded_sha256")
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 13 words or more that a document with a smaller id holds."""
    docs = passages.remove_repeats(_table(spark, folder, "documents"))
    return docs.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest id among those it is linked with by near-equal wording."""
    return similarity.near_duplicates(_table(spark, folder, "documents"))


def _scaled_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The embeddings with their components in units of 1/256, rounded down; null where one is null or not finite."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(256 * x.cast("double"))))
    return _table(spark, folder, "embeddings").withColumn("vector", scaled)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 vectors with the largest inner products for every fiftieth, in units of 1/256."""
    return vectors.nearest(_scaled_vectors(spark, folder), F.col("vec_id") % 50 == 0, 5)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """All vectors, in units of 1/256, along their 4 leading components at equal variance."""
    return whitening.whiten(_scaled_vectors(spark, folder))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the id that stays of those with the same text."""
    return exact.duplicate_groups(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the ranks of the 5 % drawn by it."""
    return sampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def sanitised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data and terms that reveal it.

    spans lists kind:start:end; base_sha256 is a digest of those found by form
    alone, and the n_ columns count them.
    """
    docs = privacy.sanitise(_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of = lambda kinds: F.filter("spans", lambda s: s["kind"].isin(kinds))
    counts = [F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in privacy.KINDS]
    return docs.select("doc_id", *counts, _sha256(listed(of(privacy.KINDS))).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is to a model that learns from six sevenths of them, chosen by a checksum of their ids."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = language.score(_table(spark, folder, "documents"), ~held_out)
    return docs.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
