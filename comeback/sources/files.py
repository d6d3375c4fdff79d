"""Directory and small-file operations on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing, contextmanager
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Spark defaults to a huge size when it has no statistics, so treat larger estimates as unknown.
_MAX_ESTIMATED_BYTES = 2**40


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isDirectory(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def input_bytes(df: DataFrame) -> int:
    """Return the total size of the input files of `df`."""
    return sum(total_bytes(df.sparkSession, unquote(uri)) for uri in df.inputFiles())


def estimated_input_bytes(df: DataFrame) -> int:
    """Return `input_bytes`, falling back to Spark's estimate (e.g. for a micro-batch), then 0."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return input_bytes(df) or (estimate if estimate <= _MAX_ESTIMATED_BYTES else 0)


def modification_time(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getModificationTime()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"Could not create {path}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in `folder`, or an empty list if it is not a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory to `target`, which must not exist yet."""
    fs, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(target_path.getParent())
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file, such as a schema."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file. It must not exist yet."""
    temp_path = f"{path}.{uuid4().hex}.draft"
    fs, hadoop_path = _get_fs_and_path(spark, temp_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    move(spark, temp_path, path)


def read_first_bytes(spark: SparkSession, path: str, count: int) -> bytes:
    """Read the first `count` bytes of a file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(count))


def iter_data_files(spark: SparkSession, pattern: str) -> Iterator[str]:
    """Lazily list the non-empty files that Spark would read at a path or glob."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)

    def walk(status) -> Iterator[str]:
        if status.isDirectory():
            for child in fs.listStatus(status.getPath()):
                if not child.getPath().getName().startswith(("_", ".")):
                    yield from walk(child)
        elif status.getLen():
            yield status.getPath().toString()

    for match in fs.globStatus(hadoop_path) or []:
        yield from walk(match)


@contextmanager
def staging_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a new directory in `parent` that Spark's readers ignore, and delete it on exit."""
    folder = f"{parent}/_staging_{uuid4().hex}"
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        fs, hadoop_path = _get_fs_and_path(spark, folder)
        fs.delete(hadoop_path, True)


@contextmanager
def creating(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path for a new directory, then rename it to `path` on success."""
    if exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    parent = fs.makeQualified(hadoop_path).getParent().toString()
    with staging_folder(spark, parent) as staging:
        yield f"{staging}/folder"
        move(spark, f"{staging}/folder", path)
