"""Read the event log from any of its three storage formats.

- Parquet, unpartitioned or partitioned by day.
- Raw Avro files landed by a collector in `d=<day>/<subfolder>/`.
- A Parquet table of such Avro files, one per row (see `landed_files`).

Every format is read with a fixed schema, so files may contain more fields than the jobs need. The
result has the ten string fields of an event, plus `d` if the log has a day column.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from comeback import schema
from comeback.schema import DAY_COLUMN, EVENT_FIELDS, LANDED_FILE_SCHEMA, LOG_SCHEMA
from comeback.sources import files
from comeback.sources.day_folders import Days, day_partition_path, list_partition_days
from comeback.sources.landed_files import (
    parse_day_from_path,
    decode_files,
    find_empty_files,
    inspect_files,
)

logger = logging.getLogger(__name__)

# The class name works without the optional package that registers the short name "avro".
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"

# Avro files above this size are never loaded into memory, so they are read without validation.
MAX_CHECKED_BYTES = 256 * 2**20

_PACKED_COLUMNS = {"file_id", "content"}
_PARQUET_MAGIC = b"PAR1"
_AVRO_MAGIC = b"Obj\x01"


def load_reader_schema(spark: SparkSession, schema_file: str | None = None) -> str:
    """Return the Avro reader schema JSON from `schema_file`, defaulting to the bundled schema."""
    if schema_file:
        return files.read_text(spark, schema_file)
    return resources.files(__package__).joinpath("app_event.avsc").read_text()


def detect_file_format(spark: SparkSession, path: str) -> str | None:
    """Return `parquet`, `avro` or `unknown` for the files at `path`, or None if there are none."""
    file_format = None
    for file in files.iter_data_files(spark, path):
        magic = files.read_first_bytes(spark, file, len(_PARQUET_MAGIC))
        if magic == _PARQUET_MAGIC:
            return "parquet"
        if magic == _AVRO_MAGIC or file.endswith(".avro"):
            return "avro"
        file_format = "unknown"
    return file_format


def _get_parquet_columns(
    spark: SparkSession, paths: Sequence[str], **options: str
) -> set[str]:
    """Return the column names, merging schemas only if the first file lacks expected columns."""
    for merge in (False, True):
        columns = set(
            spark.read.options(**options).parquet(*paths, mergeSchema=merge).columns
        )
        if columns >= _PACKED_COLUMNS or columns >= set(LOG_SCHEMA.names):
            break
    return columns


def has_parquet_event_fields(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains Parquet data with all event fields as columns."""
    is_parquet = detect_file_format(spark, path) == "parquet"
    return is_parquet and set(EVENT_FIELDS) <= _get_parquet_columns(spark, [path])


def _filter_days(df: DataFrame, days: Days | None) -> DataFrame:
    if days is None:
        return df
    schema.require_columns(df.columns, [DAY_COLUMN], "The event log")
    return df.where(days.condition())


def _read_parquet(
    spark: SparkSession,
    paths: list[str],
    days: Days | None,
    fields: list[str],
    **options: str,
) -> DataFrame:
    columns = _get_parquet_columns(spark, paths, **options)
    reader = spark.read.options(**options)
    if columns >= _PACKED_COLUMNS:
        packed_df = reader.schema(LANDED_FILE_SCHEMA).parquet(*paths)
        return decode_files(_filter_days(packed_df, days), fields)
    read_schema = StructType([field for field in LOG_SCHEMA if field.name in columns])
    return _filter_days(reader.schema(read_schema).parquet(*paths), days)


def _read_avro(
    spark: SparkSession,
    paths: list[str],
    avro_schema: str,
    fields: list[str],
    **options: str,
) -> DataFrame:
    """Read valid files with Spark's Avro source and recover readable records from the rest.

    That source can only ignore all errors or none, so it runs in strict mode. Files that a
    validation pass flags as corrupt or as having changed field types go to `decode_files` instead.
    """
    uri = col("_metadata.file_path")
    files_df = spark.read.load(paths, "binaryFile", **options)
    for (path,) in find_empty_files(files_df).toLocalIterator():
        logger.warning("Avro file %s is empty", path)
    file_columns = (uri.alias("file_id"), parse_day_from_path(uri), "content")
    status_df = inspect_files(
        files_df.where(col("length") <= MAX_CHECKED_BYTES).select(*file_columns)
    )
    # Safe to collect: this is a subset of the paths that Spark has already listed on the driver.
    invalid_files = (
        status_df.where("status <> 'ok' OR size(retyped_fields) > 0")
        .select("file_id")
        .collect()
    )
    df = spark.read.load(
        paths, AVRO_FORMAT, avroSchema=avro_schema, ignoreCorruptFiles=False, **options
    )
    if not invalid_files:
        return df
    is_invalid = uri.isin([file.file_id for file in invalid_files])
    columns = [*fields, *{DAY_COLUMN}.intersection(df.columns)]
    recovered_df = decode_files(
        files_df.where(is_invalid).select(*file_columns), fields
    )
    return df.where(~is_invalid).select(*columns).union(recovered_df.select(*columns))


def read_log(
    spark: SparkSession,
    path: str,
    days: Days | None = None,
    schema_file: str | None = None,
    unused: Sequence[str] = (),
) -> DataFrame:
    """Read the log at a path or glob, optionally filtered to `days`. Missing days are ignored.

    Other partitions are neither listed nor opened. Avro files use the reader schema in
    `schema_file`. A corrupt file is logged and read up to the corruption, but a read failure
    fails the job. `unused` fields are returned as nulls to avoid decoding them.
    """
    partition_days = list_partition_days(spark, path)
    options = {"basePath": path} if partition_days else {}
    folders = [
        day_partition_path(path, day)
        for day in partition_days
        if days is None or day in days
    ]
    paths_by_format = defaultdict(list)
    for folder in folders if partition_days else [path]:
        paths_by_format[detect_file_format(spark, folder)].append(folder)
    if paths_by_format[None] == [path] and not files.exists(spark, path):
        raise FileNotFoundError(f"There is no event log at {path}")
    # Reading these as Avro would skip them all as corrupt and overwrite a run with empty output.
    if paths_by_format["unknown"] and not paths_by_format["avro"]:
        raise ValueError(
            f"{paths_by_format['unknown'][0]} holds neither Parquet nor Avro files"
        )

    avro_schema = load_reader_schema(spark, schema_file)
    dfs = []
    fields = [field["name"] for field in json.loads(avro_schema)["fields"]]
    fields = [name for name in fields if name not in unused]
    if paths := paths_by_format["parquet"]:
        dfs.append(_read_parquet(spark, paths, days, fields, **options))
    if paths := paths_by_format["avro"] + paths_by_format["unknown"]:
        options = options or {"recursiveFileLookup": "true"}
        dfs.append(
            _filter_days(_read_avro(spark, paths, avro_schema, fields, **options), days)
        )

    def select_log_columns(df: DataFrame) -> DataFrame:
        df = df.withColumns({name: lit(None).cast("string") for name in unused})
        schema.require_columns(df.columns, EVENT_FIELDS, f"The event log at {path}")
        return df.select(*(name for name in LOG_SCHEMA.names if name in df.columns))

    return reduce(
        DataFrame.union,
        map(select_log_columns, dfs or [schema.create_empty_df(spark, LOG_SCHEMA)]),
    )
