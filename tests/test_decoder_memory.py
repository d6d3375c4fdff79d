"""Tests that Python worker memory during Avro decoding does not grow with the file count."""

import json
from datetime import date

import pyarrow as pa

from comeback import session
from comeback.plans.text_runs import recurrence_range_run
from comeback.schema import LANDED_FILE_SCHEMA
from comeback.sources import avro_bytes

RECORD_BYTES = 1_000


def encode_length_prefixed(data: bytes) -> bytes:
    """Prefix `data` with its length, encoded as an Avro zigzag varint."""
    zigzag, prefix = len(data) << 1, b""
    while zigzag > 0x7F:
        zigzag, prefix = zigzag >> 7, prefix + bytes([zigzag & 0x7F | 0x80])
    return prefix + bytes([zigzag]) + data


def make_single_record_file(schema_name: str) -> bytes:
    """Build a synthetic Avro file containing one record with a long `app_id`."""
    fields = [{"name": "app_id", "type": "string"}]
    sync = b"s" * 16
    schema = json.dumps(
        {"type": "record", "name": schema_name, "fields": fields}
    ).encode()
    header = (
        b"Obj\x01\x02"
        + encode_length_prefixed(b"avro.schema")
        + encode_length_prefixed(schema)
        + b"\x00"
        + sync
    )
    return (
        header
        + b"\x02"
        + encode_length_prefixed(encode_length_prefixed(b"a" * RECORD_BYTES))
        + sync
    )


def test_block_buffer_limit_is_shared_across_schemas(monkeypatch):
    original_blocks = avro_bytes.AvroFile.blocks
    decompressed_files = []

    def spy_blocks(file):
        decompressed_files.append(file)
        return original_blocks(file)

    monkeypatch.setattr(avro_bytes.AvroFile, "blocks", spy_blocks)
    files = avro_bytes.open_files(
        pa.array(make_single_record_file(f"v{n % 20}") for n in range(200))
    )
    decoded_indices = []
    for file_indices, _ in avro_bytes.read_records(
        files, ["app_id"], 10 * RECORD_BYTES
    ):
        assert len(decompressed_files) - len(decoded_indices) <= 10
        decoded_indices.extend(file_indices)
    assert sorted(decoded_indices) == list(range(200))


def test_run_decodes_files_in_small_batches(spark, tmp_path, monkeypatch):
    original_open_files = avro_bytes.open_files
    day = date(2014, 5, 20)

    def open_files_with_limit(contents):
        if len(contents) > 20:
            raise MemoryError(f"{len(contents)} files were held at once")
        return original_open_files(contents)

    monkeypatch.setattr(avro_bytes, "open_files", open_files_with_limit)
    monkeypatch.setattr(session, "PYTHON_BATCH_BYTES", 10 * RECORD_BYTES, raising=False)
    rows = [
        (file_id, day, "00", make_single_record_file("v1")) for file_id in range(200)
    ]
    spark.createDataFrame(rows, LANDED_FILE_SCHEMA).coalesce(1).write.parquet(
        f"{tmp_path}/files"
    )
    conf_before = spark.conf.getAll
    result_df = recurrence_range_run(
        spark, f"{tmp_path}/files", day, day, f"{tmp_path}/runs"
    )
    assert [row.app_id for row in result_df.collect()] == ["a" * RECORD_BYTES]
    assert spark.conf.getAll == conf_before
