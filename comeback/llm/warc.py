"""Read and write WARC archives as a table of record chunks, so no record has to fit in memory.

Each row is one chunk of a record's payload, keyed by `record_id` and `chunk_number`. The writer
streams rows into one gzip member per record. The reader streams them back, adding a running digest
of the payload to each row.
"""

import io
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1
from itertools import chain
from typing import BinaryIO
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from comeback.llm import arrays
from comeback.sources import files

CHUNK_BYTES = 1 << 20

CHUNK_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "chunk_number": pa.int32(),
        "is_last": pa.bool_(),
        # The record's WARC header and optional HTTP header, each including its trailing blank line.
        "warc_header": pa.string(),
        "http_header": pa.binary(),
        "data": pa.binary(),
        # Cumulative length and base32 SHA-1 of the payload, up to and including this chunk.
        "bytes_so_far": pa.int64(),
        "digest_so_far": pa.string(),
    }
)

_MAX_HEADER_BYTES = 1 << 20
_RECORD_END = b"\r\n\r\n"
_GZIP_FORMAT = 16 + zlib.MAX_WBITS


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


def _write_records(
    stream: BinaryIO, batches: Iterator[pa.RecordBatch], compression_level: int
) -> int:
    record_count, expected_key = 0, None
    for batch in batches:
        for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            record_id, chunk_number, is_last, warc_header, http_header, data = row
            if (record_id, chunk_number) != (expected_key or (record_id, 0)):
                raise ValueError(
                    f"Chunk {chunk_number} of record {record_id} is out of order"
                )
            if chunk_number == 0:
                compressor = zlib.compressobj(compression_level, wbits=_GZIP_FORMAT)
                stream.write(
                    compressor.compress(warc_header.encode() + (http_header or b""))
                )
            stream.write(compressor.compress(data or b""))
            expected_key = None if is_last else (record_id, chunk_number + 1)
            if is_last:
                stream.write(compressor.compress(_RECORD_END) + compressor.flush())
                record_count += 1
    if expected_key:
        raise ValueError(
            f"Record {expected_key[0]} lacks its chunks from {expected_key[1]} on"
        )
    return record_count


def write_chunks(
    chunks: DataFrame,
    output_dir: str,
    in_order: bool = False,
    compression_level: int = 3,
) -> int:
    """Write chunks as `.warc.gz` files to a new `output_dir` and return the record count.

    Chunks are repartitioned by record, deduplicated and sorted, unless `in_order` indicates that
    they already are. Incomplete records raise an error. The directory is published only after all
    writes succeed, and a retried task overwrites its own file. Any file system accessible to both
    Spark and Arrow is supported.
    """
    chunks = chunks.select(*CHUNK_SCHEMA.names[:6])
    if not in_order:
        key = ["record_id", "chunk_number"]
        chunks = (
            chunks.repartition("record_id")
            .dropDuplicates(key)
            .sortWithinPartitions(*key)
        )
    with files.creating(chunks.sparkSession, output_dir) as staging_dir:
        files.make_folder(chunks.sparkSession, staging_dir)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batches = arrays.split_batches_by_bytes(batches, "data")
            if (first_batch := next(batches, None)) is None:
                return
            file_system, path = _resolve_filesystem(staging_dir)
            # Write outside the staging directory so a lost executor's files are never published.
            attempt_path = f"{path}-{uuid4().hex}"
            with file_system.open_output_stream(
                attempt_path, None, CHUNK_BYTES
            ) as stream:
                record_count = _write_records(
                    stream, chain([first_batch], batches), compression_level
                )
            file_system.move(
                attempt_path,
                f"{path}/part-{TaskContext.get().partitionId():05}.warc.gz",
            )
            yield pa.record_batch({"records": [record_count]})

        return (
            chunks.mapInArrow(write_partition, "records long")
            .groupBy()
            .sum()
            .first()[0]
            or 0
        )


def _read_header(stream: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, consuming at most `limit` bytes."""
    lines = []
    while line := stream.readline(limit):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _read_records(stream: BinaryIO, uri: str, chunk_bytes: int) -> Iterator[tuple]:
    while header := _read_header(stream, _MAX_HEADER_BYTES).decode(errors="replace"):
        if header.isspace():
            continue
        lines = (line.partition(":") for line in header.split("\n"))
        fields = {key.lower(): value.strip() for key, _, value in lines}
        if (
            not header.startswith("WARC/")
            or not fields.get("content-length", "").isdecimal()
        ):
            raise ValueError(f"{uri} has no valid WARC header at {header[:60]!r}")
        record_id = fields.get("warc-record-id")
        payload_bytes = int(fields["content-length"])
        http_header = None
        if fields.get("content-type", "").startswith("application/http"):
            http_header = _read_header(stream, min(payload_bytes, _MAX_HEADER_BYTES))
            payload_bytes -= len(http_header)
        hasher = sha1()
        for chunk_number, start in enumerate(
            range(0, max(payload_bytes, 1), chunk_bytes)
        ):
            end = min(start + chunk_bytes, payload_bytes)
            data = stream.read(end - start)
            if start + len(data) < end:
                raise ValueError(f"{uri} ends inside record {record_id}")
            hasher.update(data)
            running_digest = b32encode(hasher.digest()).decode()
            yield record_id, chunk_number, end == payload_bytes, header, http_header, data, end, running_digest


def read_chunks(
    spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the archives at `path` into a `CHUNK_SCHEMA` DataFrame, decompressing `.gz` files.

    Memory use per task is a small multiple of `chunk_bytes`, regardless of record size. A record
    with no payload yields one empty chunk. A corrupt archive fails the job, and an empty directory
    returns no rows.
    """

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch(list(zip(*rows, strict=True)), CHUNK_SCHEMA)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
            file_system, file_path = _resolve_filesystem(uri)
            with io.BufferedReader(
                file_system.open_input_stream(file_path), 1 << 16
            ) as stream:
                for row in _read_records(stream, uri, chunk_bytes):
                    rows.append(row)
                    buffered_bytes += len(row[3]) + len(row[5])
                    if buffered_bytes >= CHUNK_BYTES:
                        yield to_batch(rows)
                        rows, buffered_bytes = [], 0
        if rows:
            yield to_batch(rows)

    # Spark lists the files and balances them across tasks by size, without opening them.
    archives = spark.read.format("binaryFile").load(path).select("path")
    return archives.mapInArrow(read_partition, from_arrow_schema(CHUNK_SCHEMA))
