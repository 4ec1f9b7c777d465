"""Raw tables for tests. All names, addresses and malformed text are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starloom.sources.feeds import SCHEMAS

_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

PAYLOADS = [
    None,
    "null",
    "17",
    '"ping"',
    " true\n",
    "[]",
    '[1, {"a": [{"b": null}]}]',
    "{}",
    '{"amount": 1.005, "qty": 2.5}',
    '{"amount":1.005,"qty":2.5}',
    '{"amount": -0.005, "qty": -2.5}',
    '{"amount": "7", "qty": null}',
    '{"amount": 1, "amount": 2.5E1, "qty": 1, "qty": "x"}',
    '{"amount": 99999999.994, "qty": 2147483647.4}',
    '{"amount": 99999999.995}',
    '{"qty": 2147483647.5}',
    '{"amount": 1e999, "nested": {"qty": 3}}',
    '{"\\u0061mount": 1e-999, "a.b": "🙂", "": [], "größe": false, "q": "a \\"5\\": \\\\"}',
    "",
    "{'a': 1}",
    '{"a": 1}{"a": 2}',
    '{"amount": 5, "cut',
    "1],[2",
]
RESPONSE_BODIES = [
    None,
    "<html>Busy</html>",
    '{"results": [{"components"',
    '[{"results": []}]',
    '{"results": []}',
    '{"Results": [{"components": {}, "geometry": {}}]}',
    '{"results": "[{\\"components\\": {}, \\"geometry\\": {}}]"}',
    '{"results": [null, {"components": {}, "geometry": {}}]}',
    '{"results": [{"components": "{}", "geometry": {}}]}',
    '{"results": [{"components": {}, "geometry": [1, 2]}]}',
    '{"results": [{"components": {}, "geometry": {}}], "results": 5}',
    '{"results": [{"components": {}, "geometry": {}}]}',
    '{"results": [{"components": {"country_code": 7}, "geometry": {"lat": "1.5", "lng": null}}]}',
    '{"results": [{"components": {"country_code": "xa", "country_code": "x\\"b"}, "geometry": {"lat": 1, "lng": 2}}]}',
    ' {"results": [{"geometry": {"lng": -0.1, "lat": 1.2345678901234567e1}, "components": {"country_code": "1"}}, 4]} ',
]
RESPONSE_BODIES += [
    '{"results": [{"components": {"country_code": {}}, "geometry": {"lat": true, "lng": [1]}}]}'
]
# Repeat the bodies with a duplicate JSON key that does not affect the parsed result.
RESPONSE_BODIES += [
    body.replace("{", '{"x": 1, "x": 2, ', 1) for body in RESPONSE_BODIES if body
]
PLACE_NAMES = [
    "Arvon",
    "arvon",
    "Côte d'Orvu",
    "Belm &amp; Tesk",
    "<b>Dorn</b>ia",
    "&nbsp;Esk ",
    "ヌゾペ",
    "",
    "Fen",
]
POPULATION_VALUES = [
    "1,200",
    "1200",
    "0",
    "007",
    "12,00",
    "1.2 million",
    "n/a",
    "",
    "9" * 18,
    "9" * 19,
    "-5",
    "999,999,999",
]
LENGTHS = [
    None,
    "",
    "0",
    "3",
    "-4",
    "+5",
    " 7\t",
    "007",
    "4.0",
    "1e3",
    "1_0",
    "٣",
    "12 cm",
    str(2**63),
    str(-(2**63)),
]


def add_file(base_dir, table_name: str, rows) -> None:
    """Append ``rows`` to the raw table ``table_name`` as a single Parquet file."""
    schema = pa.schema(
        [
            (column.split()[0], _TYPES[column.split()[1]])
            for column in SCHEMAS[table_name].split(", ")
        ]
    )
    path = Path(base_dir, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )
    pq.write_table(table, path / f"{uuid.uuid4().hex}.parquet")


def write(base_dir, **tables) -> str:
    """Write every raw table as up to three Parquet files. Tables not provided are written empty."""
    for table_name in SCHEMAS:
        rows = list(tables.get(table_name, ()))
        for part in range(3 if len(rows) > 30 else 1):
            add_file(base_dir, table_name, rows[part::3] if len(rows) > 30 else rows)
    return str(base_dir)


def list_parquet_files(base_dir, table_name: str) -> list[str]:
    path = Path(base_dir, f"{table_name}.parquet")
    return (
        [str(file) for file in path.glob("*.parquet")] if path.is_dir() else [str(path)]
    )


def read(base_dir, table_name: str) -> list[dict]:
    return pq.read_table(f"{base_dir}/{table_name}.parquet").to_pylist()


def awkward(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate small edge-case tables with nulls, duplicates, ties, skewed keys and boundary timestamps."""
    rng = random.Random(seed)
    # Cover both incremental load cutoffs and the hours around two daylight saving time transitions.
    anchors = [
        datetime(2024, 11, 3, 1, 30),
        datetime(2025, 1, 1),
        datetime(2025, 3, 1),
        datetime(2025, 3, 9, 1, 59),
    ]
    offsets = [
        timedelta(0),
        timedelta(minutes=1),
        timedelta(minutes=30),
        timedelta(hours=1),
        timedelta(1),
        timedelta(7),
    ]

    def maybe_null(value, null_rate=0.1):
        return None if rng.random() < null_rate else value

    def random_timestamp():
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return rng.choice(anchors) + rng.choice(offsets) * rng.randint(-2, 2) + jitter

    def random_user_id():
        return maybe_null(2 if rng.random() < 1 / 3 else rng.randint(-2, 45))

    def make_clicks(count):
        ads = ["A", "A", "a", " A", "", "B", "C", "é", "🙂", "￿"]
        devices = ["Desktop", "Android", "IOS", " iOS ", "TV"]
        rows = [
            (
                random_user_id(),
                maybe_null(rng.choice(ads)),
                maybe_null(rng.choice(devices)),
                maybe_null(rng.choice(["", "0000", f"d{rng.randint(0, 80)}"])),
                maybe_null(random_timestamp()),
                random_timestamp(),
            )
            for _ in range(count)
        ]
        return rows + rows[:8] + [(*row[:-1], random_timestamp()) for row in rows[8:16]]

    users = [
        (
            user_id,
            (
                maybe_null(7 if rng.random() < 0.25 else rng.randint(0, 45))
                if user_id != 5
                else 2
            ),
            maybe_null(rng.choice(["Ana", " Bo", ""])),
            maybe_null("O'Lee"),
            maybe_null(
                rng.choice(
                    [
                        "a@x.test",
                        " A@X.test ",
                        "É@x.test",
                        "é@x.test",
                        "none",
                        f"u{user_id}@x.test",
                    ]
                )
            ),
            maybe_null(rng.choice(["F", "M", ""])),
            maybe_null(
                rng.choice(
                    [
                        date(1900, 1, 1),
                        date(2000, 2, 29),
                        date(1990, 3, 1),
                        date(2030, 1, 1),
                    ]
                )
            ),
            maybe_null(random_timestamp().date(), 0.4),
        )
        for user_id in range(-1, 40)
        if user_id % 9
    ]
    event_types = [
        "login",
        "login",
        "conversion",
        "conversion",
        "page_view",
        "NULL",
        "Login",
        "conversion ",
        "",
    ]
    events = [
        (
            random_user_id(),
            maybe_null(rng.choice(event_types)),
            maybe_null(random_timestamp()),
            rng.choice(PAYLOADS),
            random_timestamp(),
        )
        for _ in range(400)
    ]
    events = [row for row in events if row[0] is None or row[0] % 7 != 3]
    urls = [f"https://site.test/{number}" for number in (0, 0, 0, 1, 2, 3, 4, 5)]
    queries = [
        "Arvon",
        "Arvon ",
        "Côte d'Orvu",
        "Belm & Tesk",
        "Dornia",
        "Esk",
        "ヌゾペ",
        "",
    ]
    shapes = ["square", "rectangle", "triangle", "circle", "trapezoid", "Circle", ""]
    return {
        "users": users,
        "user_events": events
        + events[:20]
        + [(*row[:-1], random_timestamp()) for row in events[20:40]],
        "user_transactions": [
            (random_user_id(), maybe_null(random_timestamp().date(), 0.2))
            for _ in range(60)
        ],
        "facebook_ads": make_clicks(110),
        "instagram_ads": make_clicks(70),
        "page_urls": [
            (url,) for url in [*urls, None, "", " ", "https://site.test/gone"]
        ],
        "html_pages": [
            (
                n,
                rng.choice(urls),
                maybe_null(_random_page(rng), 0.2),
                rng.choice(anchors),
            )
            for n in range(60)
        ],
        "geocode_responses": [
            (n, rng.choice(queries), body)
            for n, body in enumerate(rng.sample(RESPONSE_BODIES, len(RESPONSE_BODIES)))
        ],
        "shapes": [
            (n, maybe_null(rng.choice(shapes)), *rng.choices(LENGTHS, k=3))
            for n in range(300)
        ],
    }


def _random_page(rng: random.Random) -> str:
    def make_row() -> str:
        cells = [
            rng.choice(PLACE_NAMES),
            rng.choice(POPULATION_VALUES),
            "note",
            "extra",
        ][: rng.choice([0, 1, 2, 2, 2, 2, 3, 4])]
        cell_end = rng.choice(
            ["</td>"] * 8
            + ["", "</span></TD>", "<table><tr><td>inner</td></tr></table></td>"]
        )
        return "<tr>" + "".join(f"<td>{cell}{cell_end}" for cell in cells) + "</tr>"

    table_tag = rng.choice(
        ['<table class="cats">', "<TABLE id=t CLASS='wide\tcats'>"] * 3
        + ['<table class="bobcats">']
    )
    headers = "".join(
        f"<th>{text}</th>"
        for text in [" Place ", "Cats", ""][: rng.choice([0, 1, 2, 2, 3, 3, 3])]
    )
    fake_tables = '<!-- <table class="cats"> --><script>"<table class=cats>"</script>'
    suffix = rng.choice(
        [
            "</table><td>after</td></div>",
            "</div><td>after",
            "<tr><td>Cut<!-- <td>off",
            "",
        ]
    )
    return f"{fake_tables}<div>{table_tag}<tr>{headers}</tr>{''.join(make_row() for _ in range(rng.randint(0, 8)))}{suffix}"
