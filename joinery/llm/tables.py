"""Intermediate tables of the text operators, kept where every executor can read them."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from zstandard import ZstdCompressor, ZstdDecompressor

from joinery.llm.text import utf8
from joinery.session import work_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    This cuts the lineage, so a lost executor does not repeat the work before,
    and what reads the result more than once does not compute it again.
    """
    path = work_dir(df.sparkSession, "text")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def packed(docs: DataFrame, *also: str) -> DataFrame:
    """Documents with their texts as compressed bytes, to travel in a shuffle, and the columns ``also``."""
    docs = docs.select("doc_id", "text", *also)

    def run(batches):
        squeeze = ZstdCompressor(level=1).compress
        for batch in batches:
            texts = [squeeze(t) for t in utf8(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary()), *batch.columns[2:]],
                                             ["doc_id", "packed", *also])

    fields = [StructField("doc_id", LongType()), StructField("packed", BinaryType()), *(docs.schema[c] for c in also)]
    return docs.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(run, StructType(fields))


def unpack(data: bytes) -> bytes:
    """The UTF-8 bytes of a text that ``packed`` made."""
    return ZstdDecompressor().decompress(data)
