"""Turn a folder of raw documents into packed training sequences, one stage after another.

Quality rules drop bad documents, near duplicates and repeated passages go,
sources are mixed to their weights, and what is left is packed. Each stage is
written as Parquet and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.llm import mixing, neardup, packing, quality, repeats, tokens
from joinery.llm.tables import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules, with limits learned from the labels table."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return quality.keep_good_by_labels(docs.select(COLUMNS), labels, tokens.vocabulary_file("piece_bpe_32k.model"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id."""
    kept = neardup.near_duplicates(docs).filter("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").select(COLUMNS)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the 100-byte strings that occur earlier; those of which nothing is left go."""
    left = repeats.remove_repeats(docs, also=("lang", "source")).filter("text != ''")
    return left.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of all sources takes them."""
    copies = (mixing.mix(docs).filter("taken > 0").groupBy("doc_id")
              .agg((F.max("taken") / F.max("size")).cast("int").alias("copies")))
    return (docs.join(copies, "doc_id").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select(COLUMNS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their place in training sequences of 1024 tokens."""
    return packing.pack(docs, tokens.vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``, which also has a labels table; the result tells where each piece is packed."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
