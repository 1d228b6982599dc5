"""Helpers for building test input tables. All contact details and texts are synthetic."""

import random
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daymark.sources.tables import DEVICES, LIVE_META, SCHEMAS, SNAPSHOTS, USERS

DAY = 86_400
YESTERDAY = 1_709_942_400
TODAY = YESTERDAY + DAY


def at(text: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def user(
    id, uuid=None, channel="BSNL", created_at=TODAY, status=0, mobile=None, email=None
):
    """Build an account row."""
    return (id, uuid, channel, created_at, status, mobile, email)


def sign_in(user_id, device_type=1, device_id=None, linked_at=TODAY):
    """Build a device row."""
    return (user_id, device_type, device_id, linked_at)


def counter(meta_id, value, timestamp="2024-03-10 09:00", name="APP_DOWNLOADS"):
    """Build a key/value metadata row."""
    return (meta_id, name, value, at(timestamp))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame, where `schema` is an input table name or a DDL string."""
    struct = SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(struct, rows), struct)


def with_failing_task(df: DataFrame) -> DataFrame:
    """Append a partition whose task raises an error, so that a job fails partway through."""
    failing_df = df.repartition(1).where(
        "raise_error(string(spark_partition_id())) IS NULL"
    )
    return df.union(failing_df)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples with timezone-aware timestamps, preserving row order."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, sorted with nulls last."""
    return sorted(collect_rows(df), key=nulls_last)


def nulls_last(row: Sequence) -> tuple:
    """Return a row sort key that orders nulls last."""
    return tuple((value is None, value) for value in row)


def write_file(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Atomically write rows of an input table to a Parquet file."""
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(SCHEMAS[table_name], rows), temp_path)
    temp_path.rename(path)


def write_tables(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all four input tables to a folder. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_file(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_adversarial_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate small tables with hot keys and edge cases. Only primary key constraints hold."""
    rng = random.Random(seed)
    uuids = [None, "", " ", "A", "a", "é", "～", "😀", *(f"u{n}" for n in range(260))]
    return {
        USERS: _generate_edge_case_users(rng, uuids),
        DEVICES: _generate_edge_case_devices(rng, uuids),
        LIVE_META: [
            (
                meta_id,
                rng.choice(_NAMES),
                _generate_valid_counter_json(rng),
                rng.choice([None, at("2023-01-01")]),
            )
            for meta_id in range(-2, 12)
        ],
        SNAPSHOTS: _generate_edge_case_snapshots(rng),
    }


_EDGE_TIMES = [
    *(None, -(2**63), -1, 0, 1, 2**31 - 1, 2**31, TODAY * 1000, 2**63 - 1),
    *(YESTERDAY - 1, YESTERDAY, TODAY - 1, TODAY, TODAY + DAY - 1, TODAY + DAY),
    *(TODAY - 19_801, TODAY - 19_800, 1_693_526_399, 1_693_526_400),
]
_CHANNELS = [
    *["BSNL", "BBNL"] * 6,
    *(None, "", "Total", "WEB", "bsnl", " BBNL ", "BſNL", "BSNL\t", "～", "😀"),
]
_NAMES = [*["APP_DOWNLOADS"] * 6, None, "", "app_downloads", "APP_DOWNLOADS ", "FLAGS"]
_COUNTER_KEYS = [
    "Android",
    "android",
    "Fire_TV",
    "Fire TV",
    "Total",
    "Roku",
    "LG",
    "",
    r"Té_l\"e",
    "😀",
]

# Synthetic counter payloads that are intentionally malformed.
MALFORMED_JSON_TEXTS = [
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "plain text",
        "[]",
        '[{"LG":1}]',
        "{'LG':1}",
        '{"LG":1',
    ),
    *(
        '{"LG":1} x',
        '{"LG":1}{"LG":2}',
        '{"LG":1},{"LG":2}',
        '{"LG":1}]',
        '{"LG":01}',
        "{LG:1}",
    ),
]
MALFORMED_COUNTER_VALUES = [
    *(
        '"N/A"',
        '"12,480"',
        '""',
        '" 5"',
        r'"5\n"',
        '"+5"',
        '"-"',
        '"٣"',
        '"null"',
        "12.5",
    ),
    *(
        "1.0",
        "1e3",
        "true",
        "[1]",
        '{"a":1,"a":2}',
        "9223372036854775808",
        '"1' + "0" * 19 + '"',
    ),
]


def _to_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def _random_timestamp(rng: random.Random) -> int | None:
    lookback_seconds = rng.choice([1800, 3 * DAY, 40 * DAY, 240 * DAY, None])
    return (
        rng.choice(_EDGE_TIMES)
        if lookback_seconds is None
        else TODAY + 900 - rng.randrange(lookback_seconds)
    )


def _generate_edge_case_users(rng: random.Random, uuids: list) -> list[tuple]:
    def random_mobile() -> str | None:
        number = rng.randrange(900)
        return rng.choice(
            [None, "", "_", " ", "٣", f"+9 {number}", f"9{number}", f"9-{number}"]
        )

    def random_email() -> str | None:
        local_part = rng.choice(["x", "X", "é", "É", "k", "K", "a_b"]) + str(
            rng.randrange(90)
        )
        variants = [
            f"{local_part}@a.test",
            f" {local_part}@A.test ",
            f"\t{local_part}@a.test",
        ]
        return rng.choice([None, "", "_", local_part, *variants])

    return [
        (
            row_id * 2**40,
            "hot" if rng.random() < 0.3 else rng.choice(uuids),
            rng.choice(_CHANNELS),
            _random_timestamp(rng),
            rng.choice([0] * 12 + [1, -2, None]),
            random_mobile(),
            random_email(),
        )
        for row_id in rng.sample(range(-900, 700), 500)
    ]


def _generate_edge_case_devices(rng: random.Random, uuids: list) -> list[tuple]:
    rows = [
        (
            "hot" if rng.random() < 0.3 else rng.choice([*uuids, None, "stranger"]),
            rng.choice([1, 1, 2, 3, 4, 5, 7, 8, 10, 0, 6, -1, 65, 2**31 - 1, None]),
            rng.choice([None, "", f"d{rng.randrange(500)}", f"d{rng.randrange(500)}"]),
            _random_timestamp(rng),
        )
        for _ in range(900)
    ]
    return rows + rng.choices(rows, k=100)


def _generate_valid_counter_json(
    rng: random.Random, extra_values: Sequence[str] = ()
) -> str | None:
    def random_value() -> str:
        number = rng.choice([rng.randrange(-5, 40), rng.randrange(2**40)])
        return rng.choice(
            [str(number), f'"{number}"', "null", '"007"', "-0", *extra_values]
        )

    entries = ",\n ".join(
        f'"{key}": {random_value()}'
        for key in rng.choices(_COUNTER_KEYS, k=rng.randrange(6))
    )
    return None if rng.random() < 0.1 else f" {{{entries}}}\n"


def _generate_edge_case_snapshots(rng: random.Random) -> list[tuple]:
    boundary_times = [
        "2023-12-31 23:59:59.999999",
        "2024-02-01",
        "2024-02-15 12:00:00.000001",
        "2024-03-04",
    ]
    recent_times = [
        "2024-03-09",
        "2024-03-09 23:59:59.5",
        "2024-03-10",
        "2024-03-10 09:00",
    ]
    random_times = [
        at("2024-01-12") + timedelta(hours=rng.randrange(1360)) for _ in range(24)
    ]
    timestamps = {
        *map(at, [*boundary_times, *recent_times, "2024-03-11"]),
        *random_times,
    }
    timestamps |= {timestamp + timedelta(minutes=5) for timestamp in random_times[:12]}
    rows, state_by_id = [], {}
    for timestamp in sorted(timestamps):
        must_be_valid = at("2024-03-09") <= timestamp < at("2024-03-11")
        for meta_id in rng.sample(range(-2, 12), rng.choice([5, 12, 14])):
            if meta_id not in state_by_id or rng.random() < 0.4:
                bad_values_json = _generate_valid_counter_json(
                    rng, rng.choices(MALFORMED_COUNTER_VALUES, k=4)
                )
                valid_json = _generate_valid_counter_json(rng)
                payloads = [
                    valid_json,
                    valid_json,
                    bad_values_json,
                    rng.choice(MALFORMED_JSON_TEXTS),
                ]
                state_by_id[meta_id] = (
                    rng.choice(_NAMES),
                    rng.choice(payloads),
                    valid_json,
                )
            name, payload, valid_payload = state_by_id[meta_id]
            rows.append(
                (meta_id, name, valid_payload if must_be_valid else payload, timestamp)
            )
    rows += rng.choices(rows, k=40) + [rng.choice(rows)] * 200
    rng.shuffle(rows)
    return rows
