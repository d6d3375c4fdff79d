"""Streaming file sources for Parquet and raw Avro directories."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from comeback.sources import files
from comeback.sources.landed_files import parse_day_from_path, decode_files

# Cap the micro-batch size for backlogs, which limits the work lost if a query is interrupted.
MAX_BATCH_BYTES = 256 * 2**30

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


def _build_stream_reader(
    spark: SparkSession,
    schema: StructType | str,
    files_per_batch: int | None,
    batch_bytes: int,
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", batch_bytes)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream a single Parquet file, or the existing and new files in a directory."""
    if files.exists(spark, path) and not files.is_folder(spark, path):
        # The file source accepts only directories and globs, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", r"{\g<0>}", path)
    return (
        _build_stream_reader(spark, schema, files_per_batch, batch_bytes)
        .parquet(path)
        .select(*schema.names)
    )


def stream_avro_log(
    spark: SparkSession,
    root: str,
    files_per_batch: int | None = None,
    batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream events from raw Avro files as they land in a collector's day partitions.

    Each file is read only once, so it must be closed before it gets its visible name. The single
    read also rules out validation ahead of Spark's Avro source, so a task loads the whole file.
    """
    reader = _build_stream_reader(
        spark, _BINARY_FILE_SCHEMA, files_per_batch, batch_bytes
    ).format("binaryFile")
    binary_df = reader.load(root, recursiveFileLookup=True)
    # Parse the day from the path: partition discovery only works if partitions exist at startup.
    files_df = binary_df.select(
        col("path").alias("file_id"), parse_day_from_path("path"), "content"
    )
    return decode_files(files_df).drop("file_id")
