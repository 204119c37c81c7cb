"""The jobs of this package as functions of (spark, data_dir).

`data_dir` holds the tables as `<name>.parquet`.  Each job runs one operator over its whole
table, with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import (
    language_id, mixing, neighbours, packing, personal_data, quality, ranked_search, secret_scan, sharding,
    simhash, similarity_join, spans,
)

VOCABULARY = "word_bpe_49k.json"


def _documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet").select(*columns)


def tokenizer_path(folder: str | None = None) -> str:
    """The vocabulary in `folder`, by default the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of them; the rest are marked held_out."""
    docs = _documents(spark, data_dir, "doc_id", "text", "lang")
    filters = language_id.fit(docs.where(~language_id.held_out()))
    return language_id.identify(docs.select("doc_id", "text", language_id.held_out().alias("held_out")), filters)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the quality rules measure in every document, and whether its host and its text let it stay."""
    measured = quality.measure(_documents(spark, data_dir, "doc_id", "source", "text")).checkpoint()
    judged = quality.judge(measured, quality.host_rates(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "host_rate")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds passwords, tokens and keys, with counts by kind."""
    found = secret_scan.scan(_documents(spark, data_dir, "doc_id", "text"))
    base = ["assign", "access", "hex"]
    secrets = F.col("secrets")
    return found.select(
        "doc_id", *[spans.count_of(secrets, kind).alias(f"n_{kind}") for kind in base],
        spans.digest(spans.of_kinds(secrets, base)).alias("base_sha256"), spans.as_text(secrets).alias("spans"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty contiguous shards of the documents with nearly equal bytes, and each document's slot in its shard."""
    sizes = sharding.row_sizes(_documents(spark, data_dir, "doc_id", "text"))
    return sharding.balanced_shards(sizes, 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix takes in which the sources have their target weights."""
    docs = mixing.with_order(_documents(spark, data_dir, "doc_id", "source", "text"))
    sized = mixing.word_counts(docs).checkpoint()
    selected, sources = mixing.selection(sized)
    taken = mixing.with_copies(sized, selected).withColumn("taken", (F.col("size") * F.col("copies")).cast("long"))
    return mixing.join_null_safe(taken, F.broadcast(sources), ["source"]).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    cut = packing.pieces(_documents(spark, data_dir, "doc_id", "text"), tokenizer_path())
    return packing.pack(cut).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds e-mail and IP addresses, card and phone numbers, and what resembles them."""
    found = personal_data.find(_documents(spark, data_dir, "doc_id", "text"))
    rank = F.create_map(*[F.lit(x) for i, kind in enumerate([*personal_data.BASE, "number", "address"]) for x in (kind, i)])

    def ordered(given: Column) -> Column:
        keyed = F.transform(given, lambda s: F.struct(s["start"], rank[s["kind"]], s["kind"].alias("kind"), s["end"].alias("end")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))

    base = F.transform("base", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    found = found.select("doc_id", ordered(base).alias("base"), ordered(F.concat(base, "added")).alias("all"))
    return found.select(
        "doc_id", *[spans.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.BASE],
        spans.digest(F.col("base")).alias("base_sha256"), spans.as_text(F.col("all")).alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product."""
    vectors = neighbours.usable(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    return neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=20)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of similar documents each document belongs to, and how many are similar to it."""
    return similarity_join.similar_documents(_documents(spark, data_dir, "doc_id", "text"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and the component of near duplicates it belongs to."""
    return simhash.near_duplicates(_documents(spark, data_dir, "doc_id", "text"))


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by weighted terms."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return ranked_search.rank_documents(items, _documents(spark, data_dir, "doc_id", "text"), k=10)
