"""A small synthetic set of raw tables, full of hot keys and edge cases.

It has several popular businesses, highly active users, broad categories, a large group with identical categories, a
user who requests every category, a repeatedly updated user-business pair, and writes received out of `seq` order.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

BUSINESSES = [f"b{index:02d}" for index in range(70)] + [
    "B01",
    " b02",
    "é",
    "\U0001f355",
    "\uff21",
]
USERS = [f"{index:03d}" for index in range(90)] + ["1", "\U0001f600", "\uff41"]
BROAD_CATEGORIES = ["Restaurant", "Bar", "Café"]
NARROW_CATEGORIES = [f"niche {index}" for index in range(22)] + [
    "Cafe\u0301",
    "restaurant",
    "Books, maps",
    "x" * 51,
]
NAMES = [
    "Alder",
    "Birch",
    "Birch",
    "",
    None,
    "NA",
    " pad ",
    'say "hi", \\ bye',
    "two\nlines",
    "cr\r\nlf",
    "n" * 256,
]
STARS = [1, 2, 3, 3, 4, 4, 4, 5, 5, 5, 5, 0, -1, 10]

_TEXT, _NAMES = pa.string(), pa.list_(pa.string())
_RATING_FIELDS = {
    "seq": pa.int64(),
    "business_id": _TEXT,
    "user_id": _TEXT,
    "rating": pa.int32(),
    "timestamp_ms": pa.int64(),
}
_FLAT_RECORD_FIELDS = {
    "seq": pa.int64(),
    "gmap_id": _TEXT,
    "name": _TEXT,
    "category": _NAMES,
    "avg_rating": pa.float64(),
    "num_of_reviews": pa.int32(),
    "price": _TEXT,
    "latitude": pa.float64(),
    "longitude": pa.float64(),
    "description": _TEXT,
}
_RECORD_FIELDS = _FLAT_RECORD_FIELDS | {
    "opening_hours": _NAMES,
    "address": pa.struct({"street": _TEXT, "town": _TEXT, "postcode": _TEXT}),
    "misc": pa.struct(
        {
            "amenities": _NAMES,
            "entrance": pa.struct({"step_free": pa.bool_(), "parking": _TEXT}),
        }
    ),
}
_RECEIVED_AT_FIELD = {"received_at": pa.timestamp("us")}
_REQUEST_FIELDS = {
    "request_id": pa.int64(),
    "user_id": _TEXT,
    "category": _TEXT,
    "max_results": pa.int32(),
} | _RECEIVED_AT_FIELD
_LINE_FIELDS = {"seq": pa.int64(), "file_name": _TEXT, "line": _TEXT}

_RATING_FILES = {
    "clean.csv": [
        "business,user,rating,timestamp",
        "b,007,5,1",
        '"b","a, ""b""",4.49,""',
        "",
        ",,,",
        "b, u ,NaN,-3",
    ],
    "reordered.csv": [
        "user,note,timestamp,rating,business",
        "u,x,1,1.5,b",
        "u,x,1,1.5,b",
        f"u,,{2**63 - 1},-1,b",
    ],
    "broken.csv": [
        '"business",user,rating,timestamp',
        "b,u,2.5,1",
        "b,u,five,1",
        "b,u,1e0,1",
        "b,u,+1,1",
        "b,u, 1,1",
        "b,u,1,1.0",
        "b,u,1,9223372036854775808",
        "b,u,1",
        "b,u,1,1,1",
        'b,"u,1,1',
        "business,user,rating,timestamp",
    ],
    "earlier.csv": [
        "business,user,rating,timestamp",
        *(f"b0{n},020,{n}.5,1" for n in range(5)),
        "b00,021,,1",
    ],
    "later.csv": [
        "business,user,rating,timestamp",
        "b04,020,-0.5,",
        "b01,022,2147483647.5,1",
        "gone,001,1,1",
    ],
    "unnamed.csv": ["place,user,rating,timestamp", "b,u,1,1"],
    "bare.csv": ["business,user,rating,timestamp"],
    "blank.csv": ["", "business,user,rating,timestamp"],
}

_VALID_JSON_LINES = [
    ' {"name": "Caf\\u00e9", "gmap_id": "a", "category": ["x", null, ""], "avg_rating": 4, "extra": {"a": [1]}} ',
    '{"gmap_id": "a", "category": [], "num_of_reviews": -2147483648, "latitude": 1e-3, "longitude": -117.52273}',
    '{"gmap_id": "", "name": null, "category": null, "price": "$$"}',
    '{"gmap_id": "c", "category": [null]}',
]
_INVALID_JSON_LINES = [
    "",
    "not json",
    '{"gmap_id": "a"',
    '{"gmap_id": "a"} x',
    '{"gmap_id": "a"}]',
    '{"gmap_id": "a"}, {"gmap_id": "b"}',
    '[{"gmap_id": "a"}]',
    "{'gmap_id': 'a'}",
    '{"gmap_id": 7}',
    '{"gmap_id": null}',
    '{"GMAP_ID": "a"}',
    '{"gmap_id": "a", "name": 7}',
    '{"gmap_id": "a", "category": "x"}',
    '{"gmap_id": "a", "category": ["x", 7]}',
    '{"gmap_id": "a", "avg_rating": "4.5"}',
    '{"gmap_id": "a", "num_of_reviews": 1.5}',
    '{"gmap_id": "a", "num_of_reviews": 2147483648}',
    '{"gmap_id": "a", "latitude": true}',
]


def write_tables(output_dir: Path, seed: int = 7, empty: bool = False) -> None:
    rng = random.Random(seed)
    invalid_files = {
        f"bad{index}.json": [_VALID_JSON_LINES[0], line]
        for index, line in enumerate(_INVALID_JSON_LINES)
    }
    tables = {
        "business_meta": (
            _RECORD_FIELDS,
            _records(rng, BUSINESSES + ["b00"] * 8 + BUSINESSES[40:46] + [None]),
        ),
        "business_updates": (
            _RECORD_FIELDS,
            _records(
                rng, [*rng.choices(BUSINESSES, k=25), "new", "new", "unknown", None]
            ),
        ),
        "business_csv_rows": (
            _FLAT_RECORD_FIELDS | {"category": _TEXT},
            _generate_csv_records(rng),
        ),
        "raw_ratings": (_RATING_FIELDS, _generate_ratings(rng)),
        "rating_writes": (_RATING_FIELDS | _RECEIVED_AT_FIELD, _generate_writes(rng)),
        "rec_requests": (_REQUEST_FIELDS, _generate_requests(rng)),
        "rating_csv_lines": (_LINE_FIELDS, _interleave_lines(_RATING_FILES)),
        "business_json_lines": (
            _LINE_FIELDS,
            _interleave_lines({"good.json": _VALID_JSON_LINES} | invalid_files),
        ),
    }
    for name, (fields, rows) in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist([] if empty else rows, pa.schema(fields)),
            output_dir / f"{name}.parquet",
        )


def _assign_sequence(rng: random.Random, rows: list[dict]) -> list[dict]:
    rng.shuffle(rows)
    return [row | {"seq": 3 * index} for index, row in enumerate(rows)]


def _generate_categories(rng: random.Random) -> list[str | None] | None:
    return rng.choice(
        [
            ["Restaurant"],
            ["Restaurant", "Bar"],
            ["Restaurant", rng.choice(NARROW_CATEGORIES)],
            ["Restaurant", rng.choice(NARROW_CATEGORIES), None, "", "Restaurant"],
            rng.sample(BROAD_CATEGORIES, 2) + rng.sample(NARROW_CATEGORIES, 1),
            rng.sample(BROAD_CATEGORIES, rng.randint(0, 3))
            + rng.sample(NARROW_CATEGORIES, rng.randint(1, 3)),
            rng.choice([None, [], rng.sample(NARROW_CATEGORIES, 1)]),
        ]
    )


def _records(rng: random.Random, gmap_ids: list[str | None]) -> list[dict]:
    def generate_record(gmap_id: str | None) -> dict:
        entrance = rng.choice(
            [
                None,
                {
                    "step_free": rng.choice([True, False, None]),
                    "parking": rng.choice(NAMES),
                },
            ]
        )
        return {
            "gmap_id": gmap_id,
            "name": rng.choice(NAMES),
            "category": _generate_categories(rng),
            "avg_rating": rng.choice([3.5, 4.0, 4.5, 4.5, None, float("nan")]),
            "num_of_reviews": rng.choice([None, 0, 8, 8, 120]),
            "price": rng.choice([None, "", "$$"]),
            "latitude": rng.choice([None, 1e-7, -32.06158]),
            "description": rng.choice(
                [*NAMES, "#hash", "lone\rreturn", "long " * 5000]
            ),
            "opening_hours": rng.choice(
                [None, [], [None, ""], ['it\'s "9" \\ 5', "a\tb\r\nc", "None"]]
            ),
            "address": rng.choice(
                [None, {"street": "1, Main", "town": "null", "postcode": "0123"}]
            ),
            "misc": rng.choice([None, {"amenities": ["Wi-Fi"], "entrance": entrance}]),
        }

    return _assign_sequence(rng, [generate_record(gmap_id) for gmap_id in gmap_ids])


def _generate_csv_records(rng: random.Random) -> list[dict]:
    edge_cases = [
        "",
        "junk",
        "[Bar]",
        "['cut",
        "['a' 'b']",
        r"""['Kids\' "zone"', "a\xa0b",'\U0001f355\\n', 'None']""",
    ]
    records = _records(rng, BUSINESSES[:40] + ["b00", "", None])
    for record in records:
        categories = record["category"]
        serialized = rng.choice(
            [
                repr(categories),
                ascii(categories),
                json.dumps([name for name in categories or [] if name]),
            ]
        )
        record["category"] = (
            edge_cases.pop()
            if edge_cases
            else None if categories is None else serialized
        )
    return records


def _generate_rating(
    rng: random.Random, user_id: str | None, business_id: str | None
) -> dict:
    timestamp_ms = rng.choice(
        [1539819804101, 1539819804999, 1600000000000, None, -1, 2**62, -(2**62)]
    )
    rating = rng.choice([*STARS, *STARS, None])
    return {
        "user_id": user_id,
        "business_id": business_id,
        "rating": rating,
        "timestamp_ms": timestamp_ms,
    }


def _generate_ratings(rng: random.Random) -> list[dict]:
    pairs = [
        (user, business)
        for user in USERS[:3]
        for business in rng.sample(BUSINESSES, 45)
    ]
    for user in USERS[3:-6] + USERS[-3:]:
        popular = [
            business
            for business, probability in zip(BUSINESSES, (0.7, 0.5, 0.4, 0.35))
            if rng.random() < probability
        ]
        pairs += [
            (user, business)
            for business in popular
            + rng.sample(BUSINESSES[4:], rng.choice([0, 1, 2, 4, 7, 11]))
        ]
    pairs += rng.choices(pairs, k=40)
    pairs += [
        (None, "b00"),
        ("005", None),
        (None, None),
        ("005", "unknown"),
        ("lost", "new"),
        ("two\nlines", "b07"),
    ]
    zero_ratings = [
        _generate_rating(rng, "zero", business) | {"rating": 0}
        for business in BUSINESSES[:6]
    ]
    return _assign_sequence(
        rng, [_generate_rating(rng, *pair) for pair in pairs] + zero_ratings
    )


def _make_timestamp(minutes: int) -> datetime:
    return datetime(2024, 6, 1) + timedelta(minutes=minutes)


def _generate_writes(rng: random.Random) -> list[dict]:
    pairs = [
        (rng.choice(USERS), rng.choice(BUSINESSES[: rng.choice([6, 75])]))
        for _ in range(150)
    ]
    pairs += [("000", "b00")] * 40 + [
        (None, "b00"),
        ("fresh", None),
        ("fresh", "new"),
        ("006", "unknown"),
    ]
    zero_ratings = [
        _generate_rating(rng, "010", business) | {"rating": 0}
        for business in BUSINESSES[:4]
    ]
    writes = _assign_sequence(
        rng, [_generate_rating(rng, *pair) for pair in pairs] + zero_ratings
    )
    for index, write in enumerate(writes):
        write["received_at"] = _make_timestamp(index // 2 + rng.choice([0, 0, 0, 30]))
    return writes + rng.sample(writes, 15)


def _generate_requests(rng: random.Random) -> list[dict]:
    requests = [
        (
            rng.choice(USERS),
            rng.choice(
                [
                    *BROAD_CATEGORIES,
                    *BROAD_CATEGORIES,
                    "Restaurant",
                    rng.choice(NARROW_CATEGORIES),
                ]
            ),
        )
        for _ in range(130)
    ]
    requests += [
        (user, category)
        for user in ("000", "020")
        for category in BROAD_CATEGORIES + NARROW_CATEGORIES
    ] + [("030", "Bar")] * 10
    requests += [
        (None, "Bar"),
        (None, "Bar"),
        ("nobody", "Bar"),
        ("zero", "Bar"),
        ("005", ""),
        ("005", "?"),
    ]
    requests = (
        [request for request in requests if request[0] != "002"]
        + [("002", None)] * 3
        + [("001", None)]
    )
    limits = [None, 1, 1, 2, 2, 3, 3, 17, 0, -1]
    return [
        dict(
            zip(
                _REQUEST_FIELDS,
                (
                    request_id,
                    *request,
                    rng.choice(limits),
                    _make_timestamp(rng.randint(-5, 140)),
                ),
            )
        )
        for request_id, request in enumerate(requests)
    ]


def _interleave_lines(files: dict[str, list[str]]) -> list[dict]:
    """Return one row per line, with `seq` values that interleave the files."""
    return [
        {"seq": line_index * 100 + file_index, "file_name": name, "line": line}
        for file_index, (name, lines) in enumerate(files.items())
        for line_index, line in enumerate(lines)
    ]
