r"""Read and write results as headerless TSV, with `NULL` for null.

Tabs, line breaks and backslashes inside a value are escaped as `\t`, `\n`, `\r` and `\\`, the
convention of MySQL's `LOAD DATA` and PostgreSQL's `COPY`. Unlike quoting, this keeps every row on
one line, so files of any size are splittable. A marker file identifies directories written this way.
In unmarked directories, such as another tool's output, backslashes are read literally.
"""

from collections.abc import Iterable, Sequence
from datetime import date
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_extract,
    size,
    when,
)
from pyspark.sql.types import StructType

from comeback.functions import text
from comeback.operators.ordering import add_row_number_by_key
from comeback.schema import DAY_COLUMN
from comeback.sources import files
from comeback.sources.day_folders import (
    day_partition_path,
    list_partition_days,
    replacing_days,
)
from comeback.workspace import checkpoint

ESCAPED_MARKER = "_ESCAPED"

_LINE_KEY = "line_key"


def line_key(key: Sequence[str]) -> Column:
    """Serialize the `key` columns as the escaped prefix of a TSV line."""
    return text.join_escaped(*map(col, key)).alias(_LINE_KEY)


def write_tsv(
    df: DataFrame, path: str, key: Sequence[str] = (), by_day: bool = False
) -> None:
    """Write `df` as TSV, partitioned by day if `by_day` is set. Fails if `path` already exists.

    If `key` is given, its columns come first and lines are sorted bytewise by the serialized key.
    The sort is range-partitioned, so the part files are globally sorted when read in name order.
    Input with a `line_key` column must already be range-partitioned on it, and is only sorted
    within partitions.
    """
    partition_by = [DAY_COLUMN] if by_day else []
    value_cols = [
        col(name) for name in df.columns if name not in (*key, *partition_by, _LINE_KEY)
    ]
    serialized_values = (
        [text.join_escaped(*value_cols).alias("rest")] if value_cols else []
    )
    if _LINE_KEY in df.columns:
        lines_df = df.select(*partition_by, _LINE_KEY, *serialized_values)
        lines_df = lines_df.sortWithinPartitions(*partition_by, _LINE_KEY)
    elif key:
        # Checkpoint because a range sort reads its input twice, first to sample the boundaries.
        lines_df = checkpoint(
            df.select(*partition_by, line_key(key), *serialized_values)
        )
        lines_df = lines_df.orderBy(*partition_by, _LINE_KEY)
    else:
        lines_df = df.select(*partition_by, *serialized_values)
    lines_df = lines_df.select(
        *partition_by, concat_ws(text.TAB, *lines_df.columns[len(partition_by) :])
    )
    lines_df.write.partitionBy(*partition_by).text(path)
    spark = df.sparkSession
    for folder in (
        [day_partition_path(path, day) for day in list_partition_days(spark, path)]
        if by_day
        else [path]
    ):
        files.publish_text(spark, f"{folder}/{ESCAPED_MARKER}", "")


def _is_escaped(lines_df: DataFrame) -> Column:
    """Return whether each line's source directory contains the escape marker file."""
    folders = {uri.rpartition("/")[0] for uri in lines_df.inputFiles()}
    spark = lines_df.sparkSession
    escaped_folders = {
        uri
        for uri in folders
        if files.exists(spark, f"{unquote(uri)}/{ESCAPED_MARKER}")
    }
    if escaped_folders in (folders, set()):
        return lit(bool(escaped_folders))
    folder = regexp_extract("_metadata.file_path", r"^[^/]*(?://[^/]*)?(.*)/", 1)
    return folder.isin([urlsplit(uri).path for uri in escaped_folders])


def _parse_lines(
    lines_df: DataFrame, schema: StructType, *passthrough_cols: str
) -> DataFrame:
    parts = col("parts")
    error_message = concat(
        lit(f"Expected {len(schema)} tab-separated fields in every line of "),
        col("file"),
    )
    validated_parts = when(size(parts) == len(schema), parts).otherwise(
        raise_error(error_message)
    )
    columns = (
        text.parse_null(parts[position]).cast(field.dataType).alias(field.name)
        for position, field in enumerate(schema)
    )
    return (
        lines_df.withColumn("file", col("_metadata.file_path"))
        .withColumn("parts", text.split_escaped(col("value"), _is_escaped(lines_df)))
        .withColumn("parts", validated_parts)
        .select(*passthrough_cols, *columns)
    )


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read TSV, matching fields by position. A line with the wrong field count fails the job."""
    return _parse_lines(spark.read.text(path), schema)


def overwrite_run(df: DataFrame, root: str, day: date, key: Sequence[str] = ()) -> None:
    """Overwrite the run partition `d=<day>` with `df`, even if `df` is empty."""
    with replacing_days(df.sparkSession, root, [day]) as staging_dir:
        write_tsv(df, day_partition_path(staging_dir, day), key)


def overwrite_runs(
    df: DataFrame, root: str, days: Iterable[date], key: Sequence[str] = ()
) -> None:
    """Like `overwrite_run`, for all `days` in one job; `run_day` selects each row's partition."""
    with replacing_days(df.sparkSession, root, days) as staging_dir:
        write_tsv(
            df.withColumnRenamed("run_day", DAY_COLUMN), staging_dir, key, by_day=True
        )


def read_run(
    spark: SparkSession, root: str, day: date, schema: StructType
) -> DataFrame:
    """Read the run partition for `day`."""
    return read_tsv(spark, day_partition_path(root, day), schema)


def _read_run_text(spark: SparkSession, root: str) -> DataFrame:
    lines_df = spark.read.text(
        [root] if list_partition_days(spark, root) else [], lineSep="\n"
    )
    run_day = col(DAY_COLUMN) if DAY_COLUMN in lines_df.columns else lit(None)
    return lines_df.withColumn("run_day", run_day.cast("date"))


def read_runs(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """Read all runs, with `run_day` as the first column."""
    return _parse_lines(_read_run_text(spark, root), schema, "run_day")


def read_run_lines(spark: SparkSession, root: str) -> DataFrame:
    """Read all runs as `(line_id, run_day, line_text, is_escaped)`, including malformed lines.

    Each run's lines are numbered from 1, by file name and then by position in the file.
    """
    lines_df = _read_run_text(spark, root)
    order_cols = {
        "file": col("_metadata.file_path"),
        "split": col("_metadata.file_block_start"),
        "position": monotonically_increasing_id(),
    }
    with_position_df = checkpoint(
        lines_df.withColumns({"is_escaped": _is_escaped(lines_df), **order_cols})
    )
    numbered_df = add_row_number_by_key(
        with_position_df, ["run_day"], list(order_cols), "line_id"
    )
    return numbered_df.select(
        "line_id", "run_day", col("value").alias("line_text"), "is_escaped"
    )
