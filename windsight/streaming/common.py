"""Shared pieces of the streaming jobs: sources, event time, idempotent
micro-batch sinks and merge-on-read of upserted tables.

Sinks are written from ``foreachBatch`` into ``<table>/batch_id=<n>``,
overwriting that folder.  A micro-batch that is replayed after a failure
(same batch id, same rows, from the checkpoint) rewrites the same folder, so
every batch lands exactly once.  Tables that are upserted by key keep every
batch's version of a key and are read back with the latest version per key
(merge on read), which needs no rewrite of earlier batches.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from windsight.sources.tables import table_path
from windsight.session import path_exists

BATCH_COL = "batch_id"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 schema: StructType | None = None,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of one table in ``data_dir``.

    A table may be a single Parquet file or a folder of files named
    ``<name>*.parquet``; new files are picked up in arrival order.
    """
    single = table_path(data_dir, name)
    if schema is None:
        schema = spark.read.parquet(single if path_exists(spark, single)
                                    else f"{data_dir}/{name}*.parquet").schema
    reader = spark.readStream.schema(schema).option("basePath", data_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    # a glob rather than the file itself: file streams watch a folder
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")


def event_time(col: Column) -> Column:
    """A watermark needs a TIMESTAMP; wall-clock NTZ times are read as
    session-zone times, which keeps their order."""
    return col.cast("timestamp")


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by=()) -> None:
    """Write one micro-batch as ``<table>/batch_id=<n>``, replacing an
    earlier attempt of the same batch."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/{BATCH_COL}={int(batch_id)}")


def run_available(stream: DataFrame, handle_batch, checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now, then stop; progress and state are
    kept in ``checkpoint`` so a later run resumes where this one ended."""
    query = (stream.writeStream.outputMode(output_mode)
             .foreachBatch(handle_batch)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All batches written to ``table`` (an empty frame before the first)."""
    if not path_exists(spark, table):
        fields = list(schema.fields) + [StructField(BATCH_COL, LongType())]
        return spark.createDataFrame([], StructType(fields))
    return spark.read.parquet(table)


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The row with the greatest ``order`` for each key (merge on read)."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def persisted(df: DataFrame) -> DataFrame:
    """Keep a micro-batch for its several writes."""
    return df.persist(StorageLevel.MEMORY_AND_DISK)
