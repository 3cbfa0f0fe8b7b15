"""Field parser tests: example-based cases, then property-based comparisons with Python's standard library.

All URLs and malformed values are synthetic.
"""

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from urllib.parse import parse_qsl

import pyarrow as pa
import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from clickledger.functions import events, products, text, times, tsv, urls
from clickledger.functions.sql import literal
from clickledger.operators.hits import with_touch
from clickledger.queries.shop import SHOP_SETTINGS
from tests.support import configured

TOUCH_CASES = {
    "http://www.google.com/search?q=ipod": ("google.com", "ipod"),
    "http://www.bing.com/search?q=zune": ("bing.com", "zune"),
    "http://www.google.com/search?q=Ipod": ("google.com", "ipod"),
    "http://search.e.test/search?p=cd+player": ("search.e.test", "cd player"),
    " HTTP://WWW.E.TEST/s?q=%20Caf%C3%A9+\u00a0": ("e.test", "café"),
    "http://e.test/?p=two&q=one": ("e.test", "one"),
    "http://e.test/?search=two&query=one": ("e.test", "one"),
    "http://e.test/?q=a&q=b": ("e.test", "a"),
    "http://e.test/?q=&q=b": ("e.test", "b"),
    "http://e.test/?q=+%e3%80%80&q=b&p=c": ("e.test", "c"),
    "http://e.test/?%71=a": ("e.test", "a"),
    "http://e.test?q=a b|c": ("e.test", "a b|c"),
    "http://e.test/?q=100%": ("e.test", "100%"),
    "http://e.test/?q=a%2520b": ("e.test", "a%20b"),
    "http://e.test/?q=a=b;p=c": ("e.test", "a=b;p=c"),
    "http://e.test/?q=a++b#frag": ("e.test", "a  b"),
    "http://e.test/?q=%09a%09b%C2%A0": ("e.test", "a\tb"),
    "ht\ttp://e.\ntest/?q=a\rb": ("e.test", "ab"),
    "http://e.test/?q=İ+ΟΔΟΣ": ("e.test", "i\u0307 οδος"),
    "http://u@www.e.test:8080/?text=a": ("u@e.test:8080", "a"),
    "http://awww.www.e.test/?keyword=a": ("awww.e.test", "a"),
    "http://[::1]/?q=a": ("[::1]", "a"),
    "http://e.test/?q=shop.example": ("e.test", "shop.example"),
    "//e.test/?qs=a": ("e.test", "a"),
    "http://e.test/?" + "x=1&" * 50_000 + "q=" + "+" * 50_000 + "a": ("e.test", "a"),
}
NON_SEARCH_REFERRERS = [
    *[
        "http://e.test/?Q=a",
        "http://e.test/?aq=a",
        "http://e.test/#x?q=a",
        "http://www./?q=a",
        "www.e.test/?q=a",
    ],
    *[
        "http://www.shop.example/s?q=a",
        "http://myshop.example.org/?q=a",
        "http://[bad/?q=a",
        "http://bad]/?q=a",
    ],
    *["", None],
]
REVENUE_CASES = {
    "Electronics;Player - 8GB;1;190;": "190",
    "A;x;3;10;": "10",
    "A;x;1;10,B;y;1;2.50": "12.5",
    "A;x;1; 7 ;201|202": "7",
    "A;x;1;$5,B;y;1;4": "4",
    "A;x;1;10,B;y;1;-4": "6",
    "A;x;1;1,299.00": "1",
    "A;x, large;1;10": "0",
    "A;x;1;;": "0",
    "A;x;1": "0",
    ",".join(["A;x;1;0.1"] * 1000): "100",
    "": "0",
    None: "0",
}
AMOUNT_CASES = {
    **{
        "1e2": "100",
        ".75": "0.75",
        "+5.": "5",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
        "4e-7": "0",
    },
    **{
        "0e99999999999": "0",
        "1e-99999999": "0",
        "999999999999999999.5": "999999999999999999.5",
    },
    **dict.fromkeys(
        [
            "1e18",
            "-1e18",
            "1e99999999",
            "12d",
            "NaN",
            "inf",
            "1_000",
            "١٢",
            "0x10",
            ".",
            "1e",
            "",
        ]
    ),
}

# Disable shrinking: each example is a whole table, so shrinking one would take thousands of Spark jobs.
batched_hypothesis_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=HealthCheck,
)


def text_batch_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=12).map("".join),
        min_size=150,
        unique=True,
    )


def evaluate(spark, expression: str, values) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(list(values), pa.string())}))
    return [row[0] for row in df.selectExpr(expression).collect()]


@pytest.mark.parametrize("ansi", [True, False])
def test_with_touch_extracts_search_domain_and_keyword(spark, ansi):
    referrers = spark.createDataFrame(
        pa.table({"referrer": [*TOUCH_CASES, *NON_SEARCH_REFERRERS]})
    ).repartition(2)
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        actual = {
            referrer: tuple(touch)
            for referrer, *touch in with_touch(referrers, SHOP_SETTINGS).collect()
        }
    assert actual == {
        **TOUCH_CASES,
        **dict.fromkeys(NON_SEARCH_REFERRERS, (None, None)),
    }


def test_revenue_sums_parseable_amounts(spark):
    assert evaluate(spark, products.revenue("value"), REVENUE_CASES) == [
        Decimal(total) for total in REVENUE_CASES.values()
    ]


def test_parses_amounts(spark):
    actual = evaluate(spark, products.amount("';;;' || value"), AMOUNT_CASES)
    assert actual == [value and Decimal(value) for value in AMOUNT_CASES.values()]


def test_purchase_code_requires_exact_token_match(spark):
    purchases = ["1", "1,12", "2, 1 ", "1,1", "2,\u00a01"]
    non_purchases = ["2,12", "10,11,201", "01", "1.0", "1 1", "", None]
    assert (
        evaluate(spark, events.has_event_code("value", "1"), purchases + non_purchases)
        == [True] * 5 + [False] * 7
    )


def test_parses_dates(spark):
    valid = ["2025-03-09 08:04:01", " 2025-3-9 8:4:1\t"]
    invalid = [
        "2025-02-30 00:00:00",
        "0000-01-01 00:00:00",
        "2025-03-09",
        "2025-03-09T08:04:01",
        "2025-03-09 24:00:00",
    ]
    assert (
        evaluate(spark, times.day("value"), [*valid, *invalid, None])
        == [date(2025, 3, 9)] * 2 + [None] * 6
    )


def test_parses_hit_times(spark):
    cases = {
        " 12\n": 12,
        "+7": 7,
        "-0": 0,
        "007": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "1.0": None,
        "１": None,
    }
    assert evaluate(spark, times.hit_time("value"), cases) == list(cases.values())


def test_sql_literal_round_trips_special_characters(spark):
    value = "it's \\n ${spark.master} \"\t\0 é 🎁 -- /* %_"
    assert evaluate(spark, literal(value), [""]) == [value]


@batched_hypothesis_settings
@given(
    text_batch_strategy(
        *text.WHITESPACE, "a", "~", "é", "🎁", "\0", "\u200b", "\ufeff", "\u180e"
    )
)
def test_strip_matches_python(spark, values):
    assert evaluate(spark, text.strip_column("value"), values) == [
        value.strip() for value in values
    ]


@batched_hypothesis_settings
@given(
    text_batch_strategy(
        *"&&&==+ %qpAé?",
        "q=",
        "&p=",
        "%71",
        "%20",
        "%26",
        "%E2",
        "%80",
        "%ED",
        "%a0",
        "%F0",
        "%c2",
        "%+1",
    )
)
def test_query_parameters_and_keywords_match_python(spark, queries):
    param_names = ["q", "p", "", " ", "%", "&"]
    expression = f"struct({urls.parameters('value')}, {urls.keyword(urls.encoded_keyword('value', param_names))})"
    for query, (parameters, keyword) in zip(
        queries, evaluate(spark, expression, (f"/?{query}" for query in queries))
    ):
        assert [tuple(pair) for pair in parameters] == parse_qsl(query)
        first_values = dict(reversed(parse_qsl(query)))
        assert keyword == next(
            filter(
                None,
                (first_values.get(name, "").strip().lower() for name in param_names),
            ),
            None,
        )


@batched_hypothesis_settings
@given(text_batch_strategy(*"00159..-+", "e-", "e1", "0000"))
def test_amounts_match_python(spark, values):
    def parse_amount(value: str) -> Decimal | None:
        if (
            re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)(e-?\d+)?", value)
            and abs(float(value)) < 1e18
        ):
            return Decimal(value if float(value) else 0).quantize(
                Decimal("1e-6"), ROUND_HALF_UP
            )
        return None

    assert evaluate(spark, products.amount("';;;' || value"), values) == [
        parse_amount(value) for value in values
    ]


@batched_hypothesis_settings
@given(
    st.lists(
        st.lists(st.text('a"\t\n\\ 🎁', max_size=4), min_size=1, max_size=4),
        min_size=100,
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    def serialize_record(record: list[str]) -> str:
        csv.writer(buffer := io.StringIO(), delimiter="\t").writerow(record)
        return buffer.getvalue().removesuffix("\r\n")

    assert (
        evaluate(spark, tsv.split_fields("value"), map(serialize_record, records))
        == records
    )


def test_split_fields_handles_embedded_quotes_and_long_quoted_fields(spark):
    records = ['12" wide\ta"b"', '"' + 'x""' * 50_000 + '"']
    assert evaluate(spark, tsv.split_fields("value"), records) == [
        ['12" wide', 'a"b"'],
        ['x"' * 50_000],
    ]
