"""Generate synthetic tables dominated by edge cases.

Values are drawn from small pools to force key collisions and timestamp ties. Timestamps fall on
and next to band boundaries, and one row is duplicated often enough to count as a hot key.
"""

import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

from comeback.queries.devices import TEST_APP, TEST_HANDSET
from comeback.queries.tables import SCHEMAS
from comeback.schema import EVENT_FIELDS, IDENTIFIER_FIELDS
from tests.builders import (
    DAY,
    HOUR,
    START_EPOCH_SECONDS,
    avro_block,
    avro_file,
    avro_header,
    make_event,
    make_install,
    write_parquet,
)

APPS = ["a", "a", "a", "b", "c", "A", "", "NULL", None]
NETWORKS = ["n", "n", "n", "m", "", "NULL", None, None]
SITES = ["s", "s", "s", "t\tab", "li\nne\\", "", "NULL", None]
IDENTIFIERS = [f"id{n:x}" for n in range(40)] + ["ID1", "é", "", "NULL", "00-00", "0"]
ANNOTATIONS = (
    [None] * 8 + ["install"] * 2 + ["registration", "payment", "Install", "NULL", ""]
)
INVALID_TIMESTAMPS = [
    None,
    "NULL",
    "",
    "0",
    "-0",
    "-1",
    "-86401",
    "+5",
    "7.5",
    " 1400716800",
    "140071680 ",
]
INVALID_TIMESTAMPS += [
    "140071680\n",
    "1e9",
    "٣",
    "soon",
    "9999999999",
    "00000000001",
    "2147483648",
]
DAYS = [date(2014, 3, 28), date(2014, 4, 2), *(date(2014, 5, n) for n in range(18, 30))]


def _generate_timestamp(rng: random.Random, base_seconds: int) -> str | None:
    if rng.random() < 0.06:
        return rng.choice(INVALID_TIMESTAMPS)
    seconds = (
        base_seconds
        + rng.randrange(7) * DAY
        + rng.choice([-1, 0, 0, 1, 1800, 3601, 12 * HOUR])
    )
    return f"{seconds}{rng.choice(['', '', '', '123', '.5'])}"


def _generate_event_log(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(400):
        base_seconds = (
            START_EPOCH_SECONDS
            - rng.choice([0, 0, 1, 3, 20, 45]) * DAY
            + rng.choice([0, 5 * HOUR])
        )
        base_fields = {
            "app_id": rng.choice(APPS),
            "network_id": rng.choice(NETWORKS),
            "site_id": rng.choice(SITES),
            "ios_ifa": None,
        }
        for field in rng.sample(IDENTIFIER_FIELDS, rng.choice([0, *[1] * 30, 3])):
            base_fields[field] = rng.choice(IDENTIFIERS)
        install_seconds = rng.choice([*[base_seconds] * 5, 0])
        rows.append(
            make_install(
                0, **base_fields, timestamp=str(install_seconds), d=rng.choice(DAYS)
            )
        )
        for _ in range(rng.randrange(10)):
            overrides = [
                {"site_id": rng.choice(SITES)},
                {"network_id": rng.choice(NETWORKS)},
            ]
            row = make_event(
                0,
                rng.choice(ANNOTATIONS),
                **base_fields | rng.choice([{}] * 8 + overrides),
                event_name=rng.choice(["open", "open", "buy\t", "NULL", None]),
                timestamp=_generate_timestamp(rng, base_seconds),
            )
            rows += [
                row | {"d": rng.choice(DAYS)} for _ in range(rng.choice([1, 1, 1, 2]))
            ]
    hot_key = {
        "app_id": "a",
        "ios_ifa": "00-00",
        "open_udid": "00-00",
        "network_id": None,
    }
    rows += [make_install(8 * DAY, **hot_key)] + [
        make_event(9 * DAY + 1, **hot_key, d=DAYS[-1])
    ] * 14_000
    test_device = {
        "app_id": TEST_APP,
        "android_id": TEST_HANDSET,
        "open_udid": TEST_HANDSET,
    }
    rows += [
        make_event(-days * DAY, network_id=n, **test_device)
        for days in (1, 2)
        for n in NETWORKS
    ]
    rng.shuffle(rows)
    return rows


def _generate_avro_files(rng: random.Random, log: list[dict]) -> list[tuple]:
    """Encode the event log as Avro files with three schemas, some ending in a truncated block."""
    legacy_fields = [name for name in reversed(EVENT_FIELDS) if name != "site_id"]
    writer_schemas = [EVENT_FIELDS, ["kit_version", *EVENT_FIELDS], legacy_fields]
    grouped = defaultdict(list)
    for row in log:
        grouped[row["d"], rng.randrange(2 + (row["site_id"] is None))].append(row)
    files = []
    for (landing_date, schema_index), rows in grouped.items():
        encoding = {
            "fields": writer_schemas[schema_index],
            "codec": rng.choice(["null", "deflate"]),
        }
        corrupt_suffix = rng.choice([b"", avro_block(rows, **encoding)[:-17]])
        files.append(
            (
                landing_date,
                "00",
                avro_file(rows[:1], rows[1:], **encoding) + corrupt_suffix,
            )
        )
        files.append(
            (landing_date, "01", rng.choice([b"", b"try again", avro_header()]))
        )
    return [(file_id, *file) for file_id, file in enumerate(files)]


def _generate_result_row(rng: random.Random, flags: list) -> list:
    pools = [APPS, [*IDENTIFIERS[-12:], None], NETWORKS, SITES, flags, flags, flags]
    return [rng.choice(pool) for pool in pools]


def _generate_result_line(rng: random.Random) -> str:
    line = "\t".join(
        "NULL" if value is None else value
        for value in _generate_result_row(rng, ["0", "1"])
    )
    malformed_lines = [
        "",
        line[:9],
        line + "\t",
        line + "\r",
        line + "\n",
        line[:-1] + "2",
        line + "1",
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def write(output_dir: Path, seed: int = 7) -> None:
    """Write all standard tables to `output_dir`, each as three Parquet files."""
    rng = random.Random(seed)
    log = _generate_event_log(rng)
    tables = {
        "attribution": log,
        "landed_files": _generate_avro_files(rng, log),
        "fact_user_retention": [
            (
                *_generate_result_row(rng, [0, 0, 1, 1, 2, None]),
                rng.choice(["ios_ifa", "NULL", None]),
            )
            for _ in range(300)
        ],
        "result_lines": [
            (
                i,
                date(2014, 3, 1) + timedelta(rng.randrange(3)),
                _generate_result_line(rng),
            )
            for i in range(200)
        ],
        "device_lookups": [
            (i, rng.choice(APPS), rng.choice([*IDENTIFIERS, None])) for i in range(200)
        ],
    }
    for name, rows in tables.items():
        for part in range(3):
            path = output_dir / f"{name}.parquet" / f"part-{part}.parquet"
            write_parquet(path, rows[part::3], SCHEMAS[name])
