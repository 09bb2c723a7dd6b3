"""Stream results kept as one folder per micro-batch and combined on reading.

A micro-batch writes only its own rows, whatever days or users they touch, so
its cost does not depend on how much the stream has stored before. A batch
that is replayed after a failure is stored beside the earlier attempt, and
readers take one finished attempt of each batch, so it counts once. Nothing
that an earlier run stored is replaced or removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH = "batch_id"
ATTEMPT = "attempt"


def write_batch(rows: DataFrame, path: str, batch_id: int) -> None:
    """Store the rows of one micro-batch in a folder of this attempt's own."""
    rows.write.mode("errorifexists").parquet(f"{path}/{BATCH}={batch_id}/{ATTEMPT}={uuid.uuid4().hex}")


def finished_batches(spark: SparkSession, path: str) -> dict[int, str]:
    """The id of each stored micro-batch with the folder of its latest finished attempt."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{path}/{BATCH}=*/{ATTEMPT}=*/_SUCCESS")
    files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    latest: dict[int, tuple[int, str]] = {}
    for file in files or []:
        folder = file.getPath().getParent()
        batch = int(folder.getParent().getName().split("=")[1])
        this = (file.getModificationTime(), folder.toString())
        latest[batch] = max(latest.get(batch, this), this)
    return {batch: folder for batch, (_, folder) in latest.items()}


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all micro-batches with their ``batch_id``; none before the first batch."""
    batch = StructField(BATCH, LongType())
    folders = finished_batches(spark, path).values()
    if not folders:
        return spark.createDataFrame([], StructType([*schema.fields, batch]))
    full = StructType([*schema.fields, batch, StructField(ATTEMPT, StringType())])
    return spark.read.schema(full).option("basePath", path).parquet(*folders).drop(ATTEMPT)
