"""From raw documents to packed training sequences.

Each stage is a function of (spark, docs, data_dir).  Its result is written as Parquet and
read again as the documents of the next stage, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import mixing, packing, quality, secret_scan, similarity_join
from tickertape.llm.jobs import tokenizer_path
from tickertape.session import new_location


_USED = ["doc_id", "source", "text"]


def _folded(docs: DataFrame) -> DataFrame:
    """`docs` with all columns but the used ones in `_others`, where they clash with no column of an operator."""
    others = [F.col(f"`{name}`") for name in docs.columns if name not in _USED]
    return docs.select(*_USED, F.struct(F.lit(True).alias("_any"), *others).alias("_others"))


def _unfolded(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """`rows` with the columns of `docs` again."""
    return rows.select(*[F.col(name) if name in _USED else F.col("_others")[name].alias(name) for name in docs.columns])


def drop_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, which are stricter for hosts that often fail them."""
    rates = quality.host_rates(quality.measure(docs.select("source", "text")))
    return _unfolded(quality.judge(quality.measure(_folded(docs), drop_text=False), rates).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of similar ones."""
    return _unfolded(similarity_join.one_of_each(_folded(docs)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with passwords, tokens and keys replaced by their kind."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in the sources' target shares: some left out, some taken twice."""
    sized = mixing.word_counts(mixing.with_order(docs.select("doc_id", "source", "text"))).checkpoint()
    selected, _ = mixing.selection(sized)
    taken = mixing.with_copies(mixing.word_counts(mixing.with_order(_folded(docs)), drop_text=False), selected)
    return _unfolded(taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The place of every piece of every document in sequences of 4096 tokens."""
    return packing.pack(packing.pieces(docs.select("doc_id", "text"), tokenizer_path()))


STAGES = [
    ("quality rules", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("secret scan", redact_secrets),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of `data_dir`; the packed sequences."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_location(spark, "corpus")
    for place, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{place}")
        docs = spark.read.parquet(f"{folder}/{place}")
    return docs
