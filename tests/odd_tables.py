"""Generators for a small dataset with many edge cases. All values, including the malformed ones, are synthetic.

The data is skewed: one visitor accounts for a third of the hits. Timestamps, keywords and amounts have low
cardinality, so ties are common.
"""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from clickledger.schema import REQUIRED_COLUMNS
from tests.support import EPOCH, hit, make_hit_table

_START_TIME = 1740000000
_SECONDS_PER_DAY = 86400

_HOSTS = [
    "www.a.test",
    "a.test",
    "B.test:80",
    "u@www.c.test",
    "[::1]",
    "[bad",
    "www.",
    "",
    "www.shop.example",
]
_KEYWORDS = [
    *[
        "red+lamp",
        "Red%20Lamp+",
        "red+lamps",
        "red+lump",
        "rad+lump",
        "lamp+lamp+lamp",
        "lamp",
        "lump",
        "x",
    ],
    *[
        "caf%C3%A9+noir",
        "caf%E9+noir",
        "50%+off",
        "a%09b%0Ac",
        "%22tent%22",
        "%F0%9F%8E%81%E3%80%80gift",
        "+",
        "",
    ],
]
_PAGES = [
    f"https://www.shop.example/{page}"
    for page in ("", "p/1", "p/2", "p/2?a=1&clid=7#top", "cart", "s?q=Lamp")
]
_TAGGED_PAGES = [
    "/ok?order=A1",
    "/ok?order=&%6Frder=+A1",
    "/ok?order=a1&order=A1&clid=+&clid=1",
    "/?order=+&clid=%20",
]
_TAGGED_PAGES += ["//[bad/?order=A1&clid=1", "/ok?Order=A1#?clid=1"]
_EVENTS = [
    "1",
    "1",
    "2, 1 ",
    "1,1,12",
    "2",
    "2",
    "12",
    "11",
    "2,12,11",
    "01",
    "1.0",
    " ",
    "",
    None,
]
_AMOUNTS = [
    "10",
    "10",
    "10",
    "2.50",
    "0.005",
    "1e2",
    "-10",
    "0",
    " 7 ",
    "0.0000005",
    "$5",
    "NaN",
    "",
]
_EDGE_CASE_TIMES = [
    None,
    "",
    "soon",
    "1.5",
    "0",
    "-7",
    f"+{_START_TIME}",
    str(2**63 - 1),
    str(-(2**63)),
    str(2**63),
]


def generate_edge_case_hits(count: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    hits = []
    for _ in range(count):
        day = rng.choice([0, 0, 0, 1, 2, 7, 15, 16, 30, 30, 31, 38])
        event_time = (
            _START_TIME
            + day * _SECONDS_PER_DAY
            + rng.choice([0, 0, 1, 59, 60, 1800, 1801, 3600, 3601, 5401])
        )
        delay = rng.choice(
            [
                0,
                0,
                0,
                5,
                -3600,
                -3601,
                _SECONDS_PER_DAY,
                _SECONDS_PER_DAY + 1,
                3 * _SECONDS_PER_DAY,
                20 * _SECONDS_PER_DAY,
            ]
        )
        hits.append(
            {
                **_generate_edge_case_fields(rng, event_time),
                "received_at": EPOCH + timedelta(seconds=event_time + delay + 0.5),
            }
        )
    hits += [
        {**row, "received_at": row["received_at"] + timedelta(rng.choice([0, 25]))}
        for row in hits[::15]
    ]
    hits.sort(key=lambda row: row["received_at"] + timedelta(hours=rng.random()))
    numbered_hits = [{**row, "hit_seq": 3 * i - 50} for i, row in enumerate(hits)]
    return rng.sample(numbered_hits, len(numbered_hits))


def _generate_edge_case_fields(rng: random.Random, event_time: int) -> dict:
    def sample_value(default, *edge_cases):
        return default if rng.random() < 0.9 else rng.choice(edge_cases)

    visitor_id = rng.choice([0, rng.randrange(25), rng.randrange(25)])
    query = "&".join(
        f"{rng.choice(['q', 'q', 'p', '%71', 'Q', 'k', ''])}={rng.choice(_KEYWORDS)}"
        for _ in range(2)
    )
    search_url = f"http://{rng.choice(_HOSTS)}/s?{query}"
    items = (
        sample_value(
            f"{rng.choice('AB')};{rng.choice('pqrs')};2;{rng.choice(_AMOUNTS)};",
            " ",
            "A;p",
            ";;x;3",
        )
        for _ in range(rng.randrange(4))
    )
    logins = (
        [
            f"m{visitor_id // 2}",
            f" m{(visitor_id + 1) // 2}" if visitor_id % 8 != 7 else " ",
            None,
        ]
        if visitor_id
        else ["m1", *"abcdefghijk"]
    )
    return {
        "hit_time_gmt": sample_value(
            str(event_time), f" {event_time}\t", *_EDGE_CASE_TIMES
        ),
        "date_time": sample_value(
            str(EPOCH + timedelta(seconds=event_time)),
            None,
            "",
            "2025-2-30 1:2:3",
            " 2025-3-9 1:2:3",
        ),
        "user_agent": sample_value("agent", "Agent", "\u00a0agent", " ", None),
        "ip": sample_value(f"v{visitor_id}", f"v{visitor_id}\t", "", None),
        "event_list": rng.choice(_EVENTS),
        "product_list": sample_value(",".join(items), None),
        "referrer": sample_value(
            rng.choice([search_url, rng.choice(_PAGES)]),
            f" {search_url}#x?q=y",
            "a.test/?q=z",
            " ",
            None,
        ),
        "page_url": sample_value(
            rng.choice([*_PAGES, rng.choice(_TAGGED_PAGES)]),
            f" {_PAGES[1]}",
            "?x",
            "",
            None,
        ),
        "geo_region": rng.choice(["North", " North", "south", " ", None]),
        "login_id": rng.choice(logins),
    }


def _generate_feed(seed: int) -> tuple[list[dict], list[dict]]:
    rng = random.Random(seed)

    def format_field(value: str | None) -> str:
        needs_quotes = value and (
            value.startswith('"') or "\t" in value or rng.random() < 0.1
        )
        return '"' + value.replace('"', '""') + '"' if needs_quotes else value or ""

    headers = {
        "b/plain.tsv": [*REQUIRED_COLUMNS, "note"],
        "a/reordered[1].sql": ["note", *reversed(REQUIRED_COLUMNS)],
        "c/repeated name.tsv": ["ip", *REQUIRED_COLUMNS],
        "d/wrong-case.tsv": [name.upper() for name in REQUIRED_COLUMNS],
        "e/header-only.tsv": list(REQUIRED_COLUMNS),
        "f/zero-bytes.tsv": [],
        "g/sent-again.tsv": [*REQUIRED_COLUMNS, "note"],
    }
    files, records = [], [(99, "record of an unlisted file")]
    for file_id, (key, columns) in enumerate(headers.items()):
        delivery = {
            "multiline": True,
            "delivered_at": datetime(2025, 4, 9 - file_id // 2),
        }
        header = "\t".join(map(format_field, columns)) or None
        files.append(
            {"file_id": file_id, "object_key": key, "header_line": header, **delivery}
        )
        for row in generate_edge_case_hits(60 * (4 - file_id), seed + file_id):
            row["note"] = rng.choice(['12" wide\\', '"two\nlines"'])
            fields = [
                format_field("other" if name in columns[i + 1 :] else row.get(name))
                for i, name in enumerate(columns)
            ]
            malformed_records = [
                "\t".join(fields[:5]),
                "\t".join([*fields, ""]),
                "",
                None,
                "\t",
            ]
            records.append(
                (
                    file_id,
                    (
                        "\t".join(fields)
                        if rng.random() < 0.9
                        else rng.choice(malformed_records)
                    ),
                )
            )
    files[-1]["header_line"] = files[0]["header_line"]
    records += [
        (files[-1]["file_id"], text) for file_id, text in records if file_id == 0
    ]
    rng.shuffle(records)
    return files, [
        {"record_seq": seq, "file_id": key, "record_text": text}
        for seq, (key, text) in enumerate(records)
    ]


def generate_edge_case_tables(seed: int = 0) -> dict[str, pa.Table]:
    rng = random.Random(seed)
    files, records = _generate_feed(seed)
    keys = [
        *(row["object_key"] for row in files),
        None,
        "",
        " ",
        "*/*.tsv",
        "B/PLAIN.TSV",
    ]
    requests = [
        {
            "request_id": request_id,
            "requested_at": datetime(2025, 5, 1, 23),
            "input_key": key,
            "default_key": rng.choice([None, "", keys[0]]),
            "output_prefix": rng.choice(["out", "out/", "../up"]),
        }
        for request_id, key in enumerate(keys * 2)
    ]
    profiles = [
        (1, "shop.example", None, None, None),
        (2, "a.test", ["k", None, "Q", ""], "12", "event_time"),
        (3, "B.test", ["p"], " 1", "Event_Time"),
        (4, "it's ${x}\\", ["p", "q"], "01", "arrival"),
        (5, "shop.example", [], "1", "arrival"),
    ]
    spend = [
        {
            "ad_id": rng.randrange(8),
            "spend_date": date(2025, 3, rng.choice([1, 2])),
            "engine": rng.choice(["a.test", " A.test", "z.test", "", None]),
            "keyword": rng.choice(["lamp", "Red Lamp ", "red lamp", None]),
            "ad_clicks": rng.choice([0, 3, None]),
            "cost_cents": rng.choice([0, 150, 150, -20, None]),
            "reported_at": datetime(2025, 3, rng.choice([3, 4])),
        }
        for _ in range(80)
    ]
    reviews = [
        {
            "review_id": review_id,
            "ip": rng.choice(
                [f"v{review_id % 12}", f" v{review_id % 12}", f"v{review_id}", None]
            ),
            "user_agent": "agent",
            "is_bot": rng.choice([True, True, False, None]),
            "reviewed_at": EPOCH + timedelta(days=rng.randrange(3), microseconds=1),
        }
        for review_id in range(90)
    ]
    profile_columns = [
        "profile_id",
        "owned_domain",
        "search_params",
        "purchase_event",
        "credit_mode",
    ]
    return {
        "hits": make_hit_table(generate_edge_case_hits(900, seed)),
        "feed_files": pa.Table.from_pylist(files),
        "feed_records": pa.Table.from_pylist(records),
        "run_requests": pa.Table.from_pylist(requests + requests[:3]),
        "report_profiles": pa.Table.from_pylist(
            [dict(zip(profile_columns, row)) for row in profiles]
        ),
        "event_codes": pa.table(
            {"event_code": ["1", "2", "77"], "event_name": ["purchase", None, "unused"]}
        ),
        "keyword_spend": pa.Table.from_pylist(spend),
        "visitor_labels": pa.Table.from_pylist(reviews),
    }


def generate_chained_hits() -> pa.Table:
    """Generate a hit log whose graphs have long paths, a cycle with a low exit probability, and long node names."""
    padding = "é" * 300
    hits = [
        hit(n, who="crawler", page_url=f"/{padding}/{n}", buy=1 if n == 99 else None)
        for n in range(100)
    ]
    hits += [
        hit(n, who="looper", page_url=f"/{n % 2}", engine=f"{n % 2}.test", search="x")
        for n in range(300)
    ]
    hits += [
        hit(300, who="looper", page_url=f"/{padding}/7", buy=2),
        hit(page_url="/0", engine="0.test", search="x"),
    ]
    for step in range(60):
        keyword = "a" * step + "b" * (60 - step)
        hits.append(
            hit(
                step,
                who="hopper",
                engine=f"{padding}{step}.test",
                search=keyword,
                buy=step // 59 or None,
            )
        )
        for login in (step, step + 1):
            search_keyword = "linked" if step == 0 else None
            amount = step % 7 or None
            hits.append(
                hit(
                    step,
                    user_agent=f"{padding}{step}",
                    login_id=f"m{login}",
                    search=search_keyword,
                    buy=amount,
                )
            )
    return make_hit_table(hits)


def write_tables(tables: dict[str, pa.Table], data_dir: Path) -> Path:
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return data_dir
