"""Readers for raw Avro files stored one per row in a binary `content` column.

The readers are map-only, so they also work on streams. Corruption is logged and never fails a task;
a valid file is either read in full or fails the job.
"""

import logging
import sys
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import AccumulatorParam, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    element_at,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    sha2,
    split,
    xxhash64,
)

from comeback.functions.times import parse_integer
from comeback.schema import DAY_COLUMN, EVENT_FIELDS
from comeback.sources import avro_bytes

logger = logging.getLogger(__name__)

# Pickle the helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(avro_bytes)
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _WarningAccumulatorParam(AccumulatorParam):
    """Collects warnings in tasks. The driver logs them as each task finishes and retains none."""

    def zero(self, value: list[str]) -> list[str]:
        return []

    def addInPlace(self, acc: list[str], new_warnings: list[str]) -> list[str]:
        if TaskContext.get():
            return acc + new_warnings
        for warning in new_warnings:
            logger.warning(warning)
        return acc


def parse_day_from_path(path: Column | str) -> Column:
    """Extract the partition date from a file path, or null if there is none."""
    return (
        regexp_extract(path, rf".*/{DAY_COLUMN}=([0-9-]+)/", 1)
        .try_cast("date")
        .alias(DAY_COLUMN)
    )


def _strip_scheme(uri_col: str) -> Column:
    return regexp_replace(uri_col, r"^[\w+.-]+:/+", "/").alias("path")


def find_empty_files(binary_df: DataFrame) -> DataFrame:
    """Return the `path` of each zero-byte file, which `binaryFile` lists but emits no row for."""
    input_uris = pa.table({"uri": pa.array(binary_df.inputFiles(), pa.string())})
    non_empty_paths_df = binary_df.select(_strip_scheme("_metadata.file_path"))
    all_paths_df = binary_df.sparkSession.createDataFrame(input_uris).select(
        _strip_scheme("uri")
    )
    return all_paths_df.subtract(non_empty_paths_df)


def read_landing_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read a collector's `d=<day>/<subfolder>/` files, one per row, for auditing or loading.

    `file_id` is the file name if it is numeric, and otherwise a hash of the path.
    """
    binary_df = spark.read.load(root, format="binaryFile")
    files_df = binary_df.select(_strip_scheme("_metadata.file_path"), "content")
    files_df = files_df.union(
        find_empty_files(binary_df).withColumn("content", lit(b""))
    )
    path_segments = split("path", "/")
    numeric_id = parse_integer(
        regexp_replace(element_at(path_segments, -1), r"\.avro$", "")
    )
    return files_df.select(
        coalesce(numeric_id, xxhash64("path")).alias("file_id"),
        parse_day_from_path("path"),
        element_at(path_segments, -2).alias("subfolder"),
        "content",
    )


def _iter_file_warnings(
    file: avro_bytes.AvroFile, fields: Sequence[str]
) -> Iterator[str]:
    if file.status == "unreadable":
        yield "has no valid header and is skipped"
    if file.status == "damaged":
        yield f"is damaged after {file.record_count} records"
    if retyped_fields := file.retyped(fields):
        yield f"has integers in {', '.join(retyped_fields)}, which are read as text"


def decode_files(
    files_df: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Decode Avro files into one row per record: `file_id`, `fields` as strings, and `d`.

    Fields are matched by name, so writer schemas may reorder, add or omit them. A corrupt file
    yields the complete blocks before the corruption, a file without a valid header is skipped, and
    a field whose type changed to integer is read as a decimal string; all three cases are logged.
    An unknown codec or any other type change fails the job.
    """
    warnings = files_df.sparkSession.sparkContext.accumulator(
        [], _WarningAccumulatorParam()
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            avro_files = avro_bytes.open_files(batch["content"])
            named_files = list(
                zip(batch["file_id"].to_pylist(), avro_files, strict=True)
            )
            for name, file in named_files:
                if unsupported_reason := file.obstacle(fields):
                    raise ValueError(f"Avro file {name} has {unsupported_reason}")
            for file_indices, columns in avro_bytes.read_records(avro_files, fields):
                file_id = batch["file_id"].take(file_indices)
                day = batch[DAY_COLUMN].take(file_indices)
                yield pa.record_batch(
                    [file_id, *columns, day], ["file_id", *fields, DAY_COLUMN]
                )
            issues = (
                (name, issue)
                for name, file in named_files
                for issue in _iter_file_warnings(file, fields)
            )
            warnings.add([f"Avro file {name} {issue}" for name, issue in issues])

    fields_ddl = ", ".join(f"`{name}` string" for name in fields)
    return files_df.select("file_id", DAY_COLUMN, "content").mapInArrow(
        decode_batches,
        f"file_id {dict(files_df.dtypes)['file_id']}, {fields_ddl}, {DAY_COLUMN} date",
    )


def inspect_files(
    files_df: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return each file's size, digest, `status`, `record_count`, `field_names`, `retyped_fields`.

    The status is `unreadable` without a valid header, `unsupported` if `decode_files` would reject
    the codec or the type of one of `fields`, `damaged` if anything other than complete, valid
    blocks follows the header, and `ok` otherwise.
    """

    def inspect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        string_list_type = pa.list_(pa.string())
        for batch in batches:
            avro_files = avro_bytes.open_files(batch["content"])
            for _ in avro_bytes.read_records(avro_files, fields=()):
                pass
            statuses = [
                "unsupported" if file.obstacle(fields) else file.status
                for file in avro_files
            ]
            results = {
                "status": pa.array(statuses, pa.string()),
                "record_count": pa.array(
                    [file.record_count for file in avro_files], pa.int64()
                ),
                "field_names": pa.array(
                    [file.field_names for file in avro_files], string_list_type
                ),
                "retyped_fields": pa.array(
                    [file.retyped(fields) for file in avro_files], string_list_type
                ),
            }
            metadata = batch.drop_columns(["content"])
            yield pa.record_batch(
                [*metadata.columns, *results.values()],
                [*metadata.schema.names, *results],
            )

    with_metadata_df = files_df.select(
        "file_id",
        DAY_COLUMN,
        length("content").cast("long").alias("byte_count"),
        sha2("content", 256).alias("digest"),
        "content",
    )
    return with_metadata_df.mapInArrow(
        inspect_batches,
        f"{with_metadata_df.drop('content').schema.toNullable().toDDL()}, status string, record_count long, "
        "field_names array<string>, retyped_fields array<string>",
    )


def find_unreadable_files(files_df: DataFrame) -> DataFrame:
    """Return the files without a valid header, dropping `content`. No records are decoded."""

    def filter_unreadable(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            avro_files = avro_bytes.open_files(batch["content"])
            is_unreadable = pa.array(
                (file.status == "unreadable" for file in avro_files), pa.bool_()
            )
            yield batch.drop_columns(["content"]).filter(is_unreadable)

    with_size_df = files_df.withColumn("byte_count", length("content").cast("long"))
    return with_size_df.mapInArrow(
        filter_unreadable, with_size_df.drop("content").schema
    )
