"""Small tables of edge-case values. All names, texts and malformed lines are synthetic test data.

The data is skewed: one user, one product and one group of duplicate reviews each account for about a third of the rows.
"""

import json
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from playtally.schema import FEED_SCHEMA, REVIEW_SCHEMA

STOP_WORDS = ("and", "is", "of", "the")

USERS = [
    "ana",
    "Ana",
    "null",
    "NaN",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f47e",
    "o'neil",
]
USERS += [f"u{i}" for i in range(25)]
PRODUCTS = ["10", "010", *(str(number) for number in range(20, 38))]
SHORT_PLAYTIME_WORDS = [
    "refund",
    "boring",
    "Crash",
    "don't",
    "10/10",
    "na\u00efve",
    "the",
]
LONG_PLAYTIME_WORDS = [
    "addictive",
    "CAF\u00c9",
    "Stra\u00dfe",
    "Game\u2122",
    "don\u2019t",
    "\ufb01ne",
    "x_y",
    "and",
]
TEXTS_WITHOUT_TOKENS = [
    "\u0438\u0433\u0440\u0430",
    "!!!",
    "a",
    "the of",
    "\u200b",
    "\U0001f600",
    'say "\\"\r\n\u2028-',
]
WHITESPACE_CHARS = [" ", "\t", "\n", "\x1f", "\x85", "\xa0", "\u2003", "\u3000"]
DATES = ["2012-05-01", "2014-12-31", "2015", "2016-02-03", "20180101", "0999"]
DATES += ["March 3", "07/11/2016", "+201", "\u0662\u0660\u0661\u0665"]

DUMP_FILES = ["_empty.gz", "a b+c%20=.json.gz", "007", "\u00e9.gz", "Z.json.gz"]
JSON_FILES = [".odd.json", "mixed.json", "a b+c%.json", "z.json.gz"]
MALFORMED_LITERALS = [
    "",
    "   ",
    "{'hours': 7",
    "{'a': 1}{'a': 2}",
    "<html>",
    "[{'hours': 1}]",
]
MALFORMED_LITERALS += ["{'hours': len('a')}", "{'text': name}"]
MALFORMED_JSON = [
    "",
    '{"username": "ana"',
    '{"username": "ana",}',
    "{}{}",
    '{"hours": NaN}',
    "{'username': 'ana'}",
    "<html>",
]
EDGE_CASE_JSON = [
    "null",
    "404",
    '[{"username": "ana"}]',
    "{}",
    ' { "product_id" : 10 , "username" : "x" , "username" : "ana" } ',
    '{"Username": "ana", "hours": "many", "early_access": 1, "page": 41.0, "products": 41.5}',
    '{"text": 1.5, "date": true}',
    '{"hours": 3, "page": 1e2, "products": 1e30, "found_funny": "3", "badges": [1, {"text": "inner"}]}',
]

_LINE_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("file_name", pa.string()), ("line", pa.string())]
)
SCHEMAS = {
    "reviews": to_arrow_schema(REVIEW_SCHEMA).insert(0, pa.field("row_id", pa.int64())),
    "review_feed": to_arrow_schema(FEED_SCHEMA),
    "dump_lines": _LINE_SCHEMA,
    "scoring_lines": _LINE_SCHEMA,
    "stop_words": pa.schema([("word", pa.string())]),
    "saved_users": pa.schema([("user_index", pa.int64()), ("username", pa.string())]),
    "saved_products": pa.schema(
        [("product_index", pa.int64()), ("product_id", pa.string())]
    ),
    "saved_user_factors": pa.schema(
        [("user_index", pa.int64()), ("features", pa.list_(pa.float32()))]
    ),
    "saved_product_factors": pa.schema(
        [("product_index", pa.int64()), ("features", pa.list_(pa.float32()))]
    ),
}


def _add_noise(rng: random.Random, value: str) -> str | None:
    variants = [
        value,
        rng.choice(WHITESPACE_CHARS) + value + rng.choice(WHITESPACE_CHARS),
        rng.choice(["", *WHITESPACE_CHARS]),
        None,
    ]
    return rng.choices(variants, [84, 10, 3, 3])[0]


def _generate_review(rng: random.Random) -> dict:
    hours = round(rng.lognormvariate(2.5, 1.5), 1)
    words = rng.choices(
        LONG_PLAYTIME_WORDS if hours > 12 else SHORT_PLAYTIME_WORDS, k=3
    )
    words += rng.choices(SHORT_PLAYTIME_WORDS + LONG_PLAYTIME_WORDS, k=rng.randrange(4))
    text = (
        rng.choice(TEXTS_WITHOUT_TOKENS)
        if rng.random() < 0.1
        else " ".join([*words, f"rare{rng.randrange(200)}"])
    )
    return {
        "username": _add_noise(rng, rng.choice(USERS)),
        "product_id": _add_noise(rng, rng.choice(PRODUCTS)),
        "hours": (
            rng.choice([None, math.nan, math.inf, -math.inf, -1.0, 0.0, -0.0])
            if rng.random() < 0.15
            else hours
        ),
        "early_access": rng.choices([True, False, None], [20, 77, 3])[0],
        "text": _add_noise(rng, text),
        "date": _add_noise(rng, rng.choices(DATES, [6, 6, 6, 6, 6, 1, 1, 1, 1, 1])[0]),
        "products": rng.choice([None, -3, rng.randrange(1000), 10**12]),
        "page": rng.randrange(1, 4),
        "page_order": rng.randrange(10),
        "found_funny": None,
    }


def _generate_reviews_with_duplicates(rng: random.Random, n_rows: int) -> list[dict]:
    duplicate = dict(
        _generate_review(rng),
        username="ana",
        product_id="10",
        hours=2.5,
        early_access=False,
        text="boring",
    )
    return [
        duplicate if rng.random() < 1 / 3 else _generate_review(rng)
        for _ in range(n_rows)
    ]


def _generate_feed(rng: random.Random) -> list[dict]:
    start = datetime(2019, 1, 1, tzinfo=timezone.utc)
    timestamps = [
        None,
        start - timedelta(microseconds=1),
        *(start + timedelta(hours=12 * i) for i in range(24)),
    ]
    rows = [
        dict(row, delivery_id=3 * i, fetched_at=rng.choice(timestamps))
        for i, row in enumerate(_generate_reviews_with_duplicates(rng, 150))
    ]
    for row in rows[::7]:
        row.update(
            username=f"new{rng.randrange(8)}", product_id=str(rng.randrange(36, 42))
        )
    return rows + rng.choices(rows, k=15) + [rows[1]] * 80


def _generate_raw_lines(
    rng: random.Random, serialize, edge_case_lines: list[str], file_names: list[str]
) -> list[dict]:
    """Generate raw lines. The first file has only edge cases, the second has some, and the last omits ``early_access``."""
    lines = [
        (file_name, line) for file_name in file_names[:2] for line in edge_case_lines
    ]
    for row in _generate_reviews_with_duplicates(rng, 200):
        file_name = rng.choice(file_names[1:])
        record = {
            key: value
            for key, value in row.items()
            if value is not None or rng.random() < 0.5
        }
        if not math.isfinite(record.get("hours") or 0):
            record["hours"] = "many"
        if file_name == file_names[-1]:
            record.pop("early_access", None)
        lines.append(
            (
                file_name,
                serialize(
                    record
                    | rng.choice([{}, {}, {"badges": [1, "x"]}, {"product_id": 20}])
                ),
            )
        )
    rng.shuffle(lines)
    return [
        {"line_id": 5 * i - 100, "file_name": file_name, "line": line}
        for i, (file_name, line) in enumerate(lines)
    ]


def _generate_factor_tables(
    rng: random.Random, entity: str, id_column: str, ids: list[str]
) -> dict[str, list[dict]]:
    """Generate the id mapping and factor tables for users or products.

    The last id has no vector, one vector has no id, several are invalid, one is all zeros and two are identical.
    """
    vectors = [[rng.randrange(-40, 80) / 128 for _ in range(50)] for _ in ids]
    vectors[3][7], vectors[4][0], vectors[5][49] = math.nan, math.inf, None
    vectors[6], vectors[7], vectors[8], vectors[9] = (
        vectors[6][:49],
        [],
        [0.0] * 50,
        vectors[10],
    )
    indexes = [2 * i + 2**33 for i in range(len(ids))]
    return {
        f"saved_{entity}s": [
            {f"{entity}_index": index, id_column: entity_id}
            for index, entity_id in zip(indexes, ids)
        ],
        f"saved_{entity}_factors": [
            {f"{entity}_index": i, "features": v}
            for i, v in zip([*indexes[:-1], 1], vectors)
        ],
    }


def build_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    row_ids = [-(2**63), 2**63 - 1, 2**63 - 2, *rng.sample(range(-50, 5000), 357)]
    tables = {
        "reviews": [
            {"row_id": row_id, **row}
            for row_id, row in zip(
                row_ids, _generate_reviews_with_duplicates(rng, len(row_ids))
            )
        ],
        "review_feed": _generate_feed(rng),
        "dump_lines": _generate_raw_lines(rng, ascii, MALFORMED_LITERALS, DUMP_FILES),
        "scoring_lines": _generate_raw_lines(
            rng, json.dumps, MALFORMED_JSON + EDGE_CASE_JSON, JSON_FILES
        ),
        "stop_words": [{"word": word} for word in STOP_WORDS],
        **_generate_factor_tables(
            rng, "user", "username", ["ana", " ana", "", *USERS[1:20], "idle"]
        ),
        **_generate_factor_tables(
            rng, "product", "product_id", [*PRODUCTS[:18], "99", "98"]
        ),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def write(folder: Path, tables: dict[str, list[dict]]) -> str:
    """Write every table in ``SCHEMAS`` as Parquet. Those missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
