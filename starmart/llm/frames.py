"""Reading corpus tables and staging intermediate results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared run folder and read back.

    Cuts the lineage of results that several later steps read: a lost executor
    costs a re-read of a shared file, never the work before it.
    """
    spark = df.sparkSession
    path = run_folder(spark, f"llm/{job}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def texts(docs: DataFrame, *keys: str) -> DataFrame:
    """The key columns and the text as UTF-8 bytes, a null text as an empty one."""
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    return docs.select(*keys, body.alias("text"))


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents that no model learns from."""
    key = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    return F.crc32(key.cast("binary")) % 3 == 1
