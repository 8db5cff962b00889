"""Builders for small test datasets. All rows, including the malformed lines, are synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordercast.config import BACKTEST_CUTOFFS, PREDICTION_CUTOFF, REVIEW_CALENDAR
from ordercast.schemas import TABLES

ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}
NAN = float("nan")

# Include IDs that lose precision as floats, plus zero and negative IDs.
USER_IDS = [2**53 + 1, 2**53 + 2, 999_999_999_999_999_999, -5, 0, *range(1, 36)]
PRODUCT_IDS = [2**53 + 1, -7, 0, *range(8, 35)]
CRAWLER_USER_ID = 77

AGES = [
    "15岁以下",
    "16-25岁",
    "26-35岁",
    "56岁以上",
    "-1",
    "",
    " 26-35岁",
    "３６－４５岁",
    None,
]
BAD_NUMBERS = [
    "",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "x",
    "１",
    "1" * 19,
    "-",
    "1\n",
    "NaN",
]
EDGE_CASE_NUMBERS = ["7.96", "-0.5", "007", "3.000000000000000000001", "1234567890"]
BAD_DATES = [
    "2016-02-30",
    "2015-02-29",
    "2016-2-3",
    "0000-01-01",
    "2016/02/03",
    "",
    "20160-01-01",
]
BAD_TIMES = ["24:00:00", "23:59:60", "1:02:03", "10:00", "10:00:00.5", "10:00:00Z"]


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from Python rows and a Spark DDL schema."""
    fields = [
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    ]
    records = [dict(zip(dict(fields), row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def write_tables(data_dir: Path, **tables) -> str:
    """Write all tables to a data directory as Parquet; omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_action_file(data_dir: Path, name: str, actions: list[tuple]) -> None:
    """Add or overwrite one Parquet file in the ``user_actions`` table."""
    path = data_dir / "user_actions.parquet" / f"{name}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES["user_actions"], actions), path)


def make_action(
    user_id, sku_id, timestamp, action_type, cate=8, brand=100, model=None
) -> tuple:
    """Build one ``user_actions`` row."""
    return (
        user_id,
        sku_id,
        datetime.fromisoformat(timestamp),
        model,
        action_type,
        cate,
        brand,
    )


def make_line_rows(lines, file_name="delivery.csv", first=1) -> list[tuple]:
    """Convert raw lines to (line number, file name, line) rows."""
    return [
        (line_number, file_name, line) for line_number, line in enumerate(lines, first)
    ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate all tables with ties, boundary times, duplicates, unknown codes and malformed lines."""
    rng = random.Random(seed)
    return {
        "user_actions": _make_actions(rng, 900) + _make_crawler_actions(rng),
        "user_profiles": [
            _make_profile(rng, user_id) for user_id in USER_IDS[::2] + USER_IDS[1::6]
        ],
        "products": [_make_product(rng, sku_id) for sku_id in PRODUCT_IDS[:20] + [500]],
        "comment_snapshots": _make_snapshots(rng),
        "pair_scores": _scores(rng),
        **_make_raw_feeds(rng),
    }


def _random_timestamp(rng: random.Random) -> datetime:
    day = datetime(2016, 1, 29) + timedelta(rng.randrange(82))
    if rng.random() < 0.05:
        return datetime(2016, 3, 13, 1, 45) + timedelta(minutes=rng.randrange(90))
    return day + timedelta(
        seconds=rng.choice([0, -1, -1800, 14_399, rng.randrange(86_400)])
    )


def _make_actions(rng: random.Random, num_visits: int) -> list[tuple]:
    rows = []
    for _ in range(num_visits):
        user_id = rng.choice(USER_IDS + USER_IDS[:1] * 20)
        timestamp = _random_timestamp(rng)
        preferred_skus = PRODUCT_IDS[USER_IDS.index(user_id) % 27 :][:4]
        for _ in range(rng.randint(1, 6)):
            sku_id = rng.choice(preferred_skus if rng.random() < 0.85 else PRODUCT_IDS)
            action_type = rng.choice(
                [1, 1, 1, 1, 1, 1, 2, 2, 4, 6, 6, rng.choice([0, 3, 3, 5, 7])]
            )
            cate = 8 if (sku_id % 5 != 3) == (rng.random() < 0.97) else 4
            brand = 100 + sku_id % 3 + (rng.random() < 0.03)
            model = rng.choice([None, 7]) if action_type == 6 else None
            rows += [
                (user_id, sku_id, timestamp, model, action_type, cate, brand)
            ] * rng.choice([1, 1, 1, 2])
            timestamp += timedelta(
                seconds=rng.choice([0, 0.5, 1, 60, 900, 1800, 1800.5, 1801])
            )
    rng.shuffle(rows)
    return rows


def _make_crawler_actions(rng: random.Random) -> list[tuple]:
    return [
        (
            CRAWLER_USER_ID,
            rng.randrange(30, 60),
            _random_timestamp(rng),
            None,
            1,
            8,
            100,
        )
        for _ in range(100)
    ]


def _make_profile(rng: random.Random, user_id: int) -> tuple:
    registration_date = rng.choice(
        [date(2014, 5, 1), date(2016, 3, 13), date(2016, 3, 13), None]
    )
    sex = rng.choice([0, 1, 2, 2, 9, None])
    level = rng.choice([1, 3, 5, 5, None])
    return user_id, rng.choice(AGES), sex, level, registration_date


def _make_product(rng: random.Random, sku_id: int) -> tuple:
    attributes = [rng.choice([-1, 1, 2]) for _ in range(3)]
    cate = rng.choice([8] * 9 + [4])
    return sku_id, *attributes, cate, 100 + sku_id % 3 + (rng.random() < 0.2)


def _make_review(rng: random.Random, day: date, sku_id: int) -> tuple:
    return (
        day,
        sku_id,
        rng.randrange(5),
        rng.randrange(2),
        rng.choice([0.0, 0.25, 1.0, NAN]),
    )


def _make_snapshots(rng: random.Random) -> list[tuple]:
    off_calendar = [
        date(2016, 1, 30),
        date(2016, 3, 23),
        date(2016, 3, 26),
        date(2016, 4, 16),
    ]
    days = [*REVIEW_CALENDAR, *off_calendar]
    return [
        _make_review(rng, day, sku_id)
        for day in days
        for sku_id in PRODUCT_IDS[1:]
        if rng.random() < 0.7
    ]


def _scores(rng: random.Random) -> list[tuple]:
    cutoffs = [*BACKTEST_CUTOFFS[:2], PREDICTION_CUTOFF, date(2016, 1, 1)]
    scores = [
        None,
        NAN,
        0.0,
        0.01,
        0.039,
        0.04,
        0.04,
        0.07,
        0.28,
        0.29,
        0.5,
        1.0,
        -0.2,
        1.5,
    ]
    rows = []
    for user_id in rng.choices(USER_IDS, k=320):
        sku_id = rng.choice(PRODUCT_IDS[USER_IDS.index(user_id) % 27 :][:4])
        rows += [
            (rng.choice(cutoffs), user_id, sku_id, rng.choice(scores))
        ] * rng.choice([1, 2])
    return rows


def _make_csv_line(rng: random.Random, row: tuple) -> str | None:
    """Serialize a row as a CSV line, corrupting it with probability 1/3."""
    fields = ["" if value is None else str(value) for value in row]
    index = rng.randrange(len(row))
    if rng.random() < 2 / 3:
        fields[index] += ".0" if isinstance(row[index], int) else ""
    elif rng.random() < 0.3:
        malformed_lines = [
            ";".join(fields),
            ",".join(fields[1:]),
            ",".join([*fields, ""]),
        ]
        return rng.choice([None, "", *malformed_lines])
    elif isinstance(row[index], datetime):
        bad_date = rng.choice(BAD_DATES)
        bad_time = rng.choice(BAD_TIMES)
        fields[index] = rng.choice([f"{bad_date} 10:00:00", f"2016-03-01 {bad_time}"])
    elif isinstance(row[index], date):
        fields[index] = rng.choice(BAD_DATES)
    else:
        fields[index] = rng.choice(BAD_NUMBERS + EDGE_CASE_NUMBERS)
    return ",".join(fields)


def _make_raw_feeds(rng: random.Random) -> dict[str, list[tuple]]:
    actions = ["user_id,sku_id,time,model_id,type,cate,brand"]
    actions += [_make_csv_line(rng, row) for row in _make_actions(rng, 150)]
    users = [
        _make_csv_line(rng, _make_profile(rng, user_id))
        for user_id in rng.choices(USER_IDS, k=120)
    ]
    encoded_users = [line and line.encode("gbk") for line in users]
    encoded_users += [
        b"3,\xff26,0,1,",
        b"3,\x81,0,1,",
        b"3,\xaa\xa1,0,1,",
        "3,36-45岁,0,1,".encode(),
    ]
    days = [date(2016, 3, 21), date(2016, 4, 15), date(2016, 4, 18)]
    reviewed_skus = rng.choices(PRODUCT_IDS, k=150)
    reviews = [
        _make_csv_line(rng, _make_review(rng, rng.choice(days), sku_id))
        for sku_id in reviewed_skus
    ]
    products = [
        _make_csv_line(rng, _make_product(rng, sku_id))
        for sku_id in rng.choices(PRODUCT_IDS, k=50)
    ]
    redelivered_rows = make_line_rows(actions[:40], file_name="", first=5000)
    return {
        "action_lines": make_line_rows(actions, "actions_201603_1.csv")
        + redelivered_rows,
        "user_lines": make_line_rows(encoded_users),
        "product_lines": make_line_rows(products),
        "comment_lines": make_line_rows(reviews),
    }
