"""Jobs ``(spark, root) -> DataFrame`` that run the text operators over the tables in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery.llm import (audit, extract, licenses, mixing, neardup, packing, quality, repeats, tokens, topk, toxicity, urls,
                         whitening)

# Host, path and verdict of the URL rules.
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words each document gives to a mix of all sources at weights 1, 2, 3 in turn."""
    return mixing.mix(table(spark, root, "documents"))


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page by its URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return urls.judge_urls(table(spark, root, "pages"), rules)


def pack_documents(spark: SparkSession, root: str) -> DataFrame:
    """Pack all documents into sequences of 1024 tokens."""
    return packing.pack(table(spark, root, "documents"), tokens.vocabulary_file("byte_bpe_50k.json"))


def judge_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality statistics and verdict of every document, with limits learned from the labelled ones that are not held out."""
    return quality.judge_by_labels(table(spark, root, "documents"), table(spark, root, "labels"), tokens.vocabulary_file("piece_bpe_32k.model"))


def count_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document, and whether they pass 1024."""
    return tokens.count_tokens(table(spark, root, "documents"), tokens.vocabulary_file("byte_bpe_50k.json"))


def score_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones that are not held out."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return neardup.near_duplicates(table(spark, root, "documents"))


def remove_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its 100-byte strings that occur earlier."""
    return repeats.remove_repeats(table(spark, root, "documents")).drop("text")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding."""
    return topk.top_k(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def extract_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract.extract_text(table(spark, root, "pages"))


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses that every document names or quotes."""
    return licenses.scan_licenses(table(spark, root, "documents"))


def whiten_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding along the 32 directions of greatest variance, each scaled to variance 1."""
    return whitening.whiten(table(spark, root, "embeddings"))


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove per language, in each order in which they could run."""
    return audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))
