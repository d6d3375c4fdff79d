"""Test reading raw Avro files from a packed table and date partitions. All corruption is intentional."""

import json
import struct

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from pyspark.sql.functions import input_file_name, regexp_extract
from pyspark.sql.types import StructType

from comeback.operators.audits import audit_landed_files
from comeback.queries import devices, quality, recurrence, retention, streams, tables
from comeback.queries.tables import RUN_FIRST_DAY, RUN_LAST_DAY
from comeback.schema import EVENT_FIELDS, EVENT_SCHEMA, LANDED_FILE_SCHEMA, LOG_SCHEMA
from comeback.sources import avro_bytes as decoder
from comeback.sources import event_log
from comeback.sources.avro_bytes import BATCH_BYTES, open_files, read_records
from comeback.sources.day_folders import DayRange
from comeback.sources.event_log import AVRO_FORMAT, read_log, load_reader_schema
from comeback.sources.landed_files import (
    decode_files,
    inspect_files,
    find_unreadable_files,
)
from tests.builders import (
    EDGE_CASE_STRINGS,
    CODECS,
    avro_block,
    avro_bytes,
    avro_file,
    avro_header,
    avro_long,
    avro_raw_block,
    day,
    make_event,
    make_df,
    write_landed_files,
    write_parquet,
)
from tests.compare import assert_matches_sql, assert_same_rows

TWO = [make_event(1), make_event(2)]
ONE = [make_event(3)]
VALID_AVRO_FILE = avro_file(TWO, ONE)
EXPECTED_TIMESTAMPS = [row["timestamp"] for row in TWO + ONE]
OLD_FIELDS = [name for name in reversed(EVENT_FIELDS) if name != "site_id"]

# Case name -> (file content, expected status, expected record count)
FILE_CASES = {
    "whole": (VALID_AVRO_FILE, "ok", 3),
    **{codec: (avro_file(TWO, ONE, codec=codec), "ok", 3) for codec in CODECS},
    "header only": (avro_header(), "ok", 0),
    "empty block": (avro_file(TWO, [], ONE), "ok", 3),
    "cut in a block": (VALID_AVRO_FILE[:-20], "damaged", 2),
    "cut in a marker": (VALID_AVRO_FILE[:-1], "damaged", 2),
    "trailing byte": (VALID_AVRO_FILE + b"\0", "damaged", 3),
    "wrong marker": (avro_file(TWO)[:-1] + b"?" + avro_block(ONE), "damaged", 0),
    "bad record": (
        avro_file(TWO) + avro_raw_block(1, b"\6" * 10) + avro_block(ONE),
        "damaged",
        2,
    ),
    "short block": (avro_header() + avro_raw_block(2, b"\0" * 10), "damaged", 0),
    **{
        f"bad {codec}": (
            avro_file(TWO, codec=codec) + avro_raw_block(1, b"\x77" * 9),
            "damaged",
            2,
        )
        for codec in CODECS
    },
    "zero bytes": (b"", "unreadable", 0),
    "cut header": (avro_header()[:-1], "unreadable", 0),
    "plain text": (b"service unavailable", "unreadable", 0),
    "bad schema": (VALID_AVRO_FILE.replace(b'"fields"', b'"fielda"'), "unreadable", 0),
    "unknown type": (
        VALID_AVRO_FILE.replace(b'"string"', b'"strong"', 1),
        "unreadable",
        0,
    ),
}


def read_field(contents, field_name, batch_bytes=BATCH_BYTES) -> list[tuple[str, list]]:
    """Decode the files together and return each file's status and values for `field_name`."""
    files = open_files(pa.array(contents))
    values = [[] for _ in contents]
    for file_indices, (column,) in read_records(files, [field_name], batch_bytes):
        column.validate(full=True)
        for file_index, value in zip(file_indices, column.to_pylist(), strict=True):
            values[file_index].append(value)
    assert [file.record_count for file in files] == list(map(len, values))
    return [(file.status, file_values) for file, file_values in zip(files, values)]


@pytest.mark.parametrize("batch_bytes", [1, 300, BATCH_BYTES])
def test_reads_complete_blocks_up_to_first_corruption(batch_bytes):
    actual = read_field(
        [content for content, *_ in FILE_CASES.values()], "timestamp", batch_bytes
    )
    expected = {
        case: (status, EXPECTED_TIMESTAMPS[:record_count])
        for case, (_, status, record_count) in FILE_CASES.items()
    }
    assert dict(zip(FILE_CASES, actual)) == expected


def test_large_block_is_decoded_atomically_in_few_steps(monkeypatch):
    rows = [make_event(n, site_id="x" * (n % 200)) for n in range(5_000)]
    valid_file = avro_file(ONE, rows)
    step_calls = []
    original_step = decoder._BlockCursors.step
    monkeypatch.setattr(
        decoder._BlockCursors,
        "step",
        lambda *args: step_calls.append(original_step(*args)),
    )
    corrupt_file = valid_file[:-28] + b"\6" + valid_file[-27:]
    timestamps = [row["timestamp"] for row in ONE + rows]
    assert read_field([valid_file, corrupt_file], "timestamp") == [
        ("ok", timestamps),
        ("damaged", timestamps[:1]),
    ]
    assert len(step_calls) < len(rows)


def test_replaces_invalid_utf8_bytes():
    content = VALID_AVRO_FILE.replace(b"phone", b"ph\xffne", 1)
    assert read_field([content], "ios_ifa") == [
        ("ok", ["ph\ufffdne", "phone", "phone"])
    ]


@hypothesis_settings(max_examples=500, database=None, deadline=None)
@given(
    st.integers(0, len(VALID_AVRO_FILE) - 1), st.binary(max_size=12), st.integers(0, 12)
)
def test_corruption_never_raises_or_affects_other_files(
    position, inserted, num_removed
):
    spliced = (
        VALID_AVRO_FILE[:position]
        + inserted
        + VALID_AVRO_FILE[position + num_removed :]
    )
    overwritten = (
        VALID_AVRO_FILE[:position]
        + inserted
        + VALID_AVRO_FILE[position + len(inserted) :]
    )
    actual = read_field(
        [spliced, VALID_AVRO_FILE, overwritten, VALID_AVRO_FILE], "timestamp"
    )
    assert actual[1] == actual[3] == ("ok", EXPECTED_TIMESTAMPS)


def test_skips_extra_fields_of_any_type():
    place_schema = {
        "type": "record",
        "name": "x.Place",
        "fields": [{"name": "height", "type": "double"}],
    }
    extras = [
        (place_schema, struct.pack("<d", 1.5)),
        (
            {"type": "array", "items": "x.Place"},
            avro_long(-1) + avro_bytes(bytes(8)) + b"\0",
        ),
        (
            {"type": "map", "values": "boolean"},
            avro_long(1) + avro_bytes(b"key") + b"\1\0",
        ),
        ({"type": "fixed", "name": "Four", "size": 4}, b"abcd"),
        ({"type": "enum", "name": "Kind", "symbols": ["A", "B"]}, avro_long(1)),
        (["long", "null"], avro_long(0) + avro_long(-(2**40))),
    ]
    fields = [
        {"name": f"extra{n}", "type": avro_type}
        for n, (avro_type, _) in enumerate(extras)
    ]
    record = b"".join(value for _, value in extras) + b"\2" + avro_bytes(b"app")
    blocks = avro_raw_block(2, record * 2) + avro_raw_block(1, record)
    content = avro_header([*fields, "app_id"]) + blocks
    assert read_field([content], "app_id") == [("ok", ["app"] * 3)]


def test_audit_reports_status_schema_drift_and_duplicates(spark):
    drifted = avro_file(ONE, fields=[*OLD_FIELDS, "kit", "Extra"])
    contents = [
        VALID_AVRO_FILE,
        drifted,
        b"",
        VALID_AVRO_FILE,
        VALID_AVRO_FILE[:-1],
        b"",
    ]
    files = make_df(
        spark,
        [(n, day(n), "00", c) for n, c in enumerate(contents)],
        LANDED_FILE_SCHEMA,
    )
    assert_same_rows(
        audit_landed_files(inspect_files(files)),
        [
            (0, day(0), len(VALID_AVRO_FILE), "ok", 3, [], [], 0),
            (1, day(1), len(drifted), "ok", 1, ["site_id"], ["Extra", "kit"], 1),
            (2, day(2), 0, "unreadable", 0, None, None, 2),
            (3, day(3), len(VALID_AVRO_FILE), "ok", 3, [], [], 0),
            (4, day(4), len(VALID_AVRO_FILE) - 1, "damaged", 2, [], [], 4),
            (5, day(5), 0, "unreadable", 0, None, None, 2),
        ],
    )
    assert_same_rows(
        find_unreadable_files(files), [(2, day(2), "00", 0), (5, day(5), "00", 0)]
    )


def test_file_larger_than_one_batch_is_fully_read(spark):
    num_blocks = BATCH_BYTES // 400_000 + 3
    block = avro_block([make_event(0, site_id="x" * 4_000)] * 100, codec="deflate")
    large_file = avro_header(codec="deflate") + block * num_blocks
    files = make_df(
        spark,
        [(1, day(0), "00", large_file), (2, day(0), "00", VALID_AVRO_FILE)],
        LANDED_FILE_SCHEMA,
    )
    counts = decode_files(files.coalesce(1)).groupBy("file_id").count()
    assert_same_rows(counts, [(1, 100 * num_blocks), (2, 3)])


@pytest.fixture(params=["folders", "packed"])
def store(request, tmp_path):
    """Provide a function that writes file rows in either storage layout and returns the log path."""
    if request.param == "folders":
        return lambda files: write_landed_files(tmp_path / "the log", files)
    return lambda files: write_parquet(
        tmp_path / "log.parquet", files, LANDED_FILE_SCHEMA
    )


def test_both_layouts_handle_mixed_schemas_and_corrupt_files(spark, store):
    edge_case_events = [
        make_event(0, site_id=text) for text in (*EDGE_CASE_STRINGS, "NULL", None)
    ]
    path = store(
        [
            (1, day(0), "00", avro_file(edge_case_events, codec="deflate")),
            (2, day(0), "07", avro_file([make_event(4)], fields=OLD_FIELDS)),
            (
                3,
                day(0),
                "07",
                avro_file([make_event(5)], fields=["kit", *EVENT_FIELDS]),
            ),
            (4, day(0), "08", VALID_AVRO_FILE[:-20]),
            (5, day(0), "09", b"service unavailable"),
            (6, day(0), "09", b""),
            (7, day(2), "00", avro_file([make_event(2 * 86_400)])),
            (8, day(3), "00", VALID_AVRO_FILE),
        ]
    )
    expected = [
        *edge_case_events,
        make_event(4, site_id=None),
        make_event(5),
        *TWO,
        make_event(2 * 86_400),
    ]
    assert_same_rows(
        read_log(spark, path, DayRange(day(0), day(2))), make_df(spark, expected)
    )
    missing_day = read_log(spark, path, DayRange.single(day(1)))
    assert (missing_day.columns, missing_day.count()) == (LOG_SCHEMA.names, 0)


def test_both_layouts_read_all_codecs_and_log_corrupt_files(spark, store, caplog):
    path = store(
        [
            (n, day(0), "00", content)
            for n, (content, *_) in enumerate(FILE_CASES.values())
        ]
    )
    expected = [
        (timestamp,)
        for *_, record_count in FILE_CASES.values()
        for timestamp in EXPECTED_TIMESTAMPS[:record_count]
    ]
    assert_same_rows(read_log(spark, path).select("timestamp"), expected)
    assert caplog.text.count("Avro file") == sum(
        status != "ok" for _, status, _ in FILE_CASES.values()
    )


@pytest.mark.parametrize("codec", ["snappy", "zstandard", "bzip2", "xz"])
def test_decodes_files_compressed_by_spark(spark, tmp_path, codec):
    events_df = (
        make_df(spark, [make_event(n) for n in range(300)]).drop("d").coalesce(1)
    )
    events_df.write.save(str(tmp_path / "log"), AVRO_FORMAT, compression=codec)
    (file,) = (tmp_path / "log").glob("part-*")
    assert read_field([file.read_bytes()], "ios_ifa") == [("ok", ["phone"] * 300)]


def retyped(avro_type: str, value: bytes) -> bytes:
    header = avro_header([{"name": "timestamp", "type": ["null", avro_type]}])
    return header + avro_raw_block(2, b"\2" + value + b"\0")


def test_integer_timestamp_is_read_as_string_and_logged(spark, store, caplog):
    path = store([(1, day(0), "00", retyped("long", avro_long(-(2**40))))])
    assert_same_rows(
        read_log(spark, path).select("timestamp"), [(str(-(2**40)),), (None,)]
    )
    assert "has integers in timestamp" in caplog.text


@pytest.mark.parametrize(
    "content, complaint",
    [
        (retyped("double", bytes(8)), "integers in timestamp"),
        (avro_header(codec="new"), "codec"),
    ],
    ids=["type", "codec"],
)
def test_valid_but_unsupported_file_fails_job(spark, store, content, complaint):
    files = [(1, day(0), "00", content)]
    assert (
        inspect_files(make_df(spark, files, LANDED_FILE_SCHEMA)).first().status
        == "unsupported"
    )
    with pytest.raises(Exception, match=complaint):
        read_log(spark, store(files)).collect()


@pytest.mark.parametrize("max_checked_bytes", [0, 2**20])
def test_read_error_fails_job(spark, tmp_path, monkeypatch, max_checked_bytes):
    monkeypatch.setattr(event_log, "MAX_CHECKED_BYTES", max_checked_bytes)
    root = write_landed_files(tmp_path, [(1, day(0), "00", VALID_AVRO_FILE)])
    folder = tmp_path / f"d={day(0)}" / "01"
    make_df(spark, TWO * 300).drop("d").coalesce(1).write.save(str(folder), AVRO_FORMAT)
    log = read_log(spark, root)
    assert log.count() == 603
    (checksum_file,) = folder.glob(".part-*.crc")
    checksum_file.write_bytes(checksum_file.read_bytes()[:-4] + b"oops")
    with pytest.raises(Exception, match="FAILED_READ_FILE|Checksum"):
        log.collect()


def test_partition_with_only_unreadable_files_does_not_fail_job(spark, tmp_path):
    (tmp_path / f"d={day(0)}").mkdir()
    (tmp_path / f"d={day(0)}" / "events.1").write_text("service unavailable")
    assert (
        read_log(
            spark, write_landed_files(tmp_path, [(1, day(1), "", VALID_AVRO_FILE)])
        ).count()
        == 3
    )


def test_partition_read_is_independent_of_other_partition_schemas_and_formats(
    spark, tmp_path
):
    narrow_schema = StructType(
        [field for field in EVENT_SCHEMA if field.name != "site_id"]
    )
    for day_offset in range(8):
        schema = EVENT_SCHEMA if day_offset == 5 else narrow_schema
        write_parquet(tmp_path / f"d={day(day_offset)}" / "part.parquet", ONE, schema)
    root = write_landed_files(tmp_path, [(1, day(8), "00", avro_file(ONE))])
    assert read_log(spark, root, DayRange.single(day(5))).count() == 1
    days_with_site = read_log(spark, root).dropna(subset="site_id").select("d")
    assert_same_rows(days_with_site, [(day(5),), (day(8),)])


def test_reader_schema_is_loaded_from_file(spark, store, tmp_path):
    schema = json.loads(load_reader_schema(spark))
    schema["fields"].pop()
    (tmp_path / "narrow.avsc").write_text(json.dumps(schema))
    path = store([(1, day(0), "00", VALID_AVRO_FILE)])
    with pytest.raises(ValueError, match="timestamp"):
        read_log(spark, path, schema_file=str(tmp_path / "narrow.avsc"))


def test_prunes_partitions_and_supports_globs(spark, tmp_path):
    root = write_landed_files(
        tmp_path, [(n, day(n), "00", VALID_AVRO_FILE) for n in range(3)]
    )
    (input_file,) = read_log(spark, root, DayRange.single(day(1))).inputFiles()
    assert input_file.endswith("/1.avro")
    assert read_log(spark, f"{root}/d=2014-05-2[23]/*/*").count() == 6
    assert read_log(spark, f"{root}/d=2014-05-22").count() == 3


def test_decoded_sample_files_match_spark_avro_reader(spark, medium_dir, tmp_path):
    files = tables.read(spark, medium_dir, "landed_files")
    read_options = {"avroSchema": load_reader_schema(spark), "ignoreCorruptFiles": True}
    expected_df = spark.read.load(
        write_landed_files(tmp_path, files.collect()), AVRO_FORMAT, **read_options
    )
    file_id = regexp_extract(input_file_name(), r"(\d+)\.avro$", 1).cast("long")
    assert_same_rows(decode_files(files), expected_df.select(file_id, "*"))


class TestQueriesOverFiles:
    """The edge-case tables store the same events both as an event log and as Avro files."""

    @pytest.mark.parametrize(
        "query", [quality.load_landed_files, streams.stream_landed_files]
    )
    def test_loaded_events_match_event_log(self, spark, odd_dir, query):
        assert_same_rows(
            query(spark, odd_dir).drop("file_id"), tables.read_event_log(spark, odd_dir)
        )

    def test_audit_record_count_matches_event_log(self, spark, odd_dir):
        audit = quality.landed_file_audit(spark, odd_dir).collect()
        assert {row.status for row in audit} == {"ok", "damaged", "unreadable"}
        assert (
            sum(row.record_count for row in audit)
            == tables.read_event_log(spark, odd_dir).count()
        )

    @pytest.mark.parametrize(
        "query, last_day, statement",
        [
            (
                retention.retention_from_landed_files,
                RUN_LAST_DAY,
                retention.INSTALL_RETENTION_SQL,
            ),
            (
                recurrence.recurrence_day_run,
                RUN_FIRST_DAY,
                recurrence.EVENT_RECURRENCE_SQL,
            ),
            (
                devices.count_device_events,
                RUN_FIRST_DAY,
                devices.TEST_HANDSET_EVENT_COUNT_SQL,
            ),
            (
                recurrence.recurrence_range_run,
                RUN_LAST_DAY,
                recurrence.EVENT_RECURRENCE_SQL,
            ),
            (retention.cohort_mask_run, RUN_LAST_DAY, retention.COHORT_MASKS_SQL),
        ],
        ids=["retention", "recurrence", "count", "recurrence range", "cohort masks"],
    )
    def test_results_match_reference_sql(
        self, spark, odd_dir, tmp_path, query, last_day, statement
    ):
        events_df = tables.read_event_log(spark, odd_dir).where(
            DayRange(RUN_FIRST_DAY, last_day).condition()
        )
        events_df.write.parquet(tables.path(str(tmp_path), "attribution"))
        result = query(spark, odd_dir)
        assert_matches_sql(result, statement, str(tmp_path))
        assert any(row[-1] for row in result.collect())
