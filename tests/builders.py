"""Test data builders. All identifiers, files and corruption are synthetic."""

import bz2
import json
import lzma
import zlib
from collections.abc import Iterable, Sequence
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from comeback.operators.normalize import normalize_events
from comeback.schema import EVENT_FIELDS, LOG_SCHEMA

HOUR, DAY = 3_600, 86_400
START_DAY = date(2014, 5, 22)
START_EPOCH_SECONDS = 1_400_716_800

EDGE_CASE_STRINGS = (
    "",
    " ",
    " padded ",
    "tab\tinside",
    "two\nlines",
    "dos\r\nlines\r",
    '"quoted"',
    "back\\slash\\",
    "\\t\\\t\\\\n",
    "null",
    "café 東京 🙂",
    "\N{BYTE ORDER MARK}marked",
    "x" * 4_000,
)

AVRO_SYNC_MARKER = bytes(range(16))
CODECS = {
    "null": bytes,
    "deflate": lambda data: zlib.compress(data, wbits=-zlib.MAX_WBITS),
    "bzip2": bz2.compress,
    "snappy": lambda data: pa.compress(data, "snappy", asbytes=True)
    + zlib.crc32(data).to_bytes(4),
    "xz": lzma.compress,
    "zstandard": lambda data: pa.compress(data, "zstd", asbytes=True),
}


def day(offset: int) -> date:
    return START_DAY + timedelta(offset)


def make_event(offset: int | None, annotation: str | None = None, **fields) -> dict:
    """Build a log row `offset` seconds after `START_EPOCH_SECONDS`; `d` defaults to the event date."""
    return {
        "app_id": "app",
        "network_id": "net",
        "site_id": "site",
        "ios_ifa": "phone",
        "android_id": None,
        "open_udid": None,
        "event_name": "open",
        "event_type": "use",
        "event_annotation": annotation,
        "timestamp": None if offset is None else str(START_EPOCH_SECONDS + offset),
        "d": day((offset or 0) // DAY),
    } | fields


def make_install(offset: int | None, **fields) -> dict:
    return make_event(offset, "install", **fields)


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[dict | tuple],
    schema: StructType | str = LOG_SCHEMA,
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_normalized_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return normalize_events(make_df(spark, rows))


def write_parquet(
    path: Path, rows: Iterable[dict | tuple], schema: StructType = LOG_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, schema), path)
    return str(path)


def avro_long(value: int) -> bytes:
    value = (value << 1) ^ (value >> 63)
    encoded = bytearray()
    while value >= 0x80:
        encoded.append(value & 0x7F | 0x80)
        value >>= 7
    return bytes([*encoded, value])


def avro_bytes(value: bytes) -> bytes:
    return avro_long(len(value)) + value


def avro_header(
    fields: Sequence[str | dict] = EVENT_FIELDS, codec: str = "null"
) -> bytes:
    """Build an Avro container header. Fields given by name are declared as nullable strings."""
    field_schemas = [
        {"name": field, "type": ["null", "string"]} if isinstance(field, str) else field
        for field in fields
    ]
    schema = json.dumps({"type": "record", "name": "AppEvent", "fields": field_schemas})
    metadata = (
        avro_bytes(text.encode())
        for text in ("avro.schema", schema, "avro.codec", codec)
    )
    return (
        b"Obj\x01" + avro_long(2) + b"".join(metadata) + avro_long(0) + AVRO_SYNC_MARKER
    )


def avro_raw_block(record_count: int, payload: bytes) -> bytes:
    return avro_long(record_count) + avro_bytes(payload) + AVRO_SYNC_MARKER


def avro_block(
    rows: Sequence[dict], fields: Sequence[str] = EVENT_FIELDS, codec: str = "null"
) -> bytes:
    values = (row.get(name) for row in rows for name in fields)
    payload = b"".join(
        b"\0" if v is None else b"\2" + avro_bytes(v.encode()) for v in values
    )
    return avro_raw_block(len(rows), CODECS[codec](payload))


def avro_file(
    *blocks: Sequence[dict], fields: Sequence[str] = EVENT_FIELDS, codec: str = "null"
) -> bytes:
    return avro_header(fields, codec) + b"".join(
        avro_block(b, fields, codec) for b in blocks
    )


def write_landed_files(root: Path, files: Iterable[tuple]) -> str:
    """Write `(file_id, d, subfolder, content)` rows as files in the collector's directory layout."""
    for file_id, landing_day, subfolder, content in files:
        path = root / f"d={landing_day}" / subfolder / f"{file_id}.avro"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def read_output_lines(output_dir: Path) -> list[bytes]:
    """Read the lines of all part files in `output_dir`, in file name order."""
    parts = sorted(output_dir.glob("part-*"))
    return [line for part in parts for line in part.read_bytes().split(b"\n")[:-1]]
