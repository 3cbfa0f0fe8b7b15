"""Test the attribution rules on handwritten hit logs and check the report's physical plan."""

import re
from dataclasses import replace
from decimal import Decimal

import pytest

from clickledger import ARRIVAL, EVENT_TIME, MissingColumnsError, Settings
from clickledger.operators import attribution, report
from clickledger.operators.baskets import products_bought_together
from clickledger.operators.click_chains import click_chain_credit
from clickledger.operators.hits import (
    identified_hits,
    searches_and_sales,
    with_activity,
)
from clickledger.operators.people import stitch_visitors
from clickledger.operators.profiling import field_profile
from clickledger.operators.trends import engine_revenue_alerts
from clickledger.queries.expected import load_expected_sql
from clickledger.queries.shop import SHOP_SETTINGS, read_hits
from clickledger.sources.feed import feed_hits, read_archived_feed
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    configured,
    get_data_dir,
    connect_duckdb,
    query_duckdb,
    hit,
    make_hits_df,
    get_physical_plan,
)

# Each scenario holds the hits in arrival order, then the expected revenue per keyword in arrival and event-time modes.
SCENARIOS = {
    "last search wins": (
        [hit(1, search="a"), hit(2, search="b"), hit(3, buy=10)],
        {"b": 10},
        {"b": 10},
    ),
    "never used up or expired": (
        [hit(1, search="a"), hit(2, buy=10), hit(99999999, buy=5)],
        {"a": 15},
        {"a": 15},
    ),
    "sale before any search": ([hit(1, buy=10), hit(2, search="a")], {}, {}),
    "same address, other agent": (
        [hit(1, search="a"), hit(2, buy=10, user_agent="other")],
        {},
        {},
    ),
    "amount without the code": (
        [hit(1, search="a"), hit(2, buy=10, event_list="2,12")],
        {},
        {},
    ),
    "refund and zero": (
        [hit(1, search="a"), hit(2, buy=10), hit(3, buy=-4), hit(4, buy=0)],
        {"a": 10},
        {"a": 10},
    ),
    "no address": ([hit(1, who="", search="a"), hit(2, who="", buy=10)], {}, {}),
    "search arrives late": ([hit(5, buy=10), hit(1, search="a")], {}, {"a": 10}),
    "search on the sale's hit": (
        [hit(1, search="a"), hit(2, search="b", buy=10)],
        {"b": 10},
        {"a": 10},
    ),
    "search in the same second": ([hit(1, search="a"), hit(1, buy=10)], {"a": 10}, {}),
    "two sales in one second": (
        [hit(1, search="a"), hit(2, buy=10), hit(2, buy=5)],
        {"a": 15},
        {"a": 15},
    ),
    "two searches in one second": (
        [hit(1, search="b"), hit(1, search="a"), hit(2, buy=10)],
        {"a": 10},
        {"a": 10},
    ),
    "padded visitor": (
        [hit(1, who=" v\t", search="a"), hit(2, buy=10)],
        {"a": 10},
        {"a": 10},
    ),
    "untimed search": ([hit("x", search="a"), hit(2, buy=10)], {"a": 10}, {}),
    "untimed sale": ([hit(1, search="a"), hit(None, buy=10)], {"a": 10}, {}),
}


@pytest.fixture(scope="module")
def odd_folder(tmp_path_factory):
    return write_tables(
        generate_edge_case_tables(seed=1), tmp_path_factory.mktemp("odd")
    )


@pytest.mark.parametrize(("mode", "column"), [(ARRIVAL, 1), (EVENT_TIME, 2)])
def test_attribution_scenarios(spark, mode, column):
    hits_df = make_hits_df(
        spark,
        (
            {**row, "page_url": name}
            for name, case in SCENARIOS.items()
            for row in case[0]
        ),
    )
    events_df = searches_and_sales(
        hits_df, SHOP_SETTINGS, "hit_time", "page_url AS scenario"
    )
    sales_df = attribution.attribute(
        events_df,
        replace(SHOP_SETTINGS, mode=mode),
        keys=["scenario", "ip", "user_agent"],
    )
    actual = {name: {} for name in SCENARIOS}
    for row in report.keyword_revenue(sales_df, by=["scenario"]).collect():
        actual[row.scenario][row.search_keyword] = row.revenue
    assert actual == {name: case[column] for name, case in SCENARIOS.items()}


def test_report_ranks_by_unrounded_revenue_and_rounds_half_up(spark):
    sales = [
        ("b", "0.125"),
        ("a", "0.125"),
        ("c", "0.1251"),
        ("d", "0.004"),
        ("d", "0.001"),
        ("e", "12345678.9"),
    ]
    hits_df = make_hits_df(
        spark, (hit(search=keyword, buy=amount) for keyword, amount in sales)
    )
    ranked = [
        (rank, keyword, str(revenue))
        for rank, _, keyword, revenue in report.ranked_report(
            hits_df, SHOP_SETTINGS
        ).collect()
    ]
    assert ranked == [
        (1, "e", "12345678.90"),
        (2, "c", "0.13"),
        (3, "a", "0.13"),
        (4, "b", "0.13"),
        (5, "d", "0.01"),
    ]


def test_error_lists_missing_and_case_mismatched_columns(spark):
    hits_df = make_hits_df(spark, []).drop("date_time").withColumnRenamed("ip", "IP")
    with pytest.raises(MissingColumnsError, match="date_time, ip"):
        report.ranked_report(hits_df, SHOP_SETTINGS)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="mode"):
        Settings("shop.example", mode="latest")
    with pytest.raises(TypeError):
        Settings("shop.example", search_params="query")


def test_hit_cleaning_is_idempotent(spark, odd_folder):
    cleaned_df = identified_hits(read_hits(spark, odd_folder))
    assert_same_rows(identified_hits(cleaned_df).collect(), cleaned_df.collect())


def test_plan_has_single_pruned_scan_and_no_python_udf_or_shuffle(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 10_000}):
        plan = get_physical_plan(
            searches_and_sales(read_hits(spark, get_data_dir("sf0.001")), SHOP_SETTINGS)
        )
    [read_schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    expected_columns = {
        "hit_seq",
        "ip",
        "user_agent",
        "event_list",
        "product_list",
        "referrer",
    }
    assert set(re.findall(r"(\w+):", read_schema)) == expected_columns
    assert (
        "PushedFilters: [Or(StringContains(referrer,?),StringContains(event_list,1))]"
        in plan
    )
    assert plan.count("UrlCodec.decode") == 1
    assert not re.search("Python|Exchange", plan)


def test_codegen_for_widest_scans_stays_below_jit_method_size_limit(spark, capsys):
    data_dir = get_data_dir("sf0.001")
    codegen_conf = {
        "spark.sql.adaptive.enabled": False,
        "spark.sql.codegen.hugeMethodLimit": 65535,
    }
    with configured(spark, codegen_conf):
        with_activity(
            feed_hits(read_archived_feed(spark, data_dir)), SHOP_SETTINGS
        ).explain("codegen")
        field_profile(read_hits(spark, data_dir)).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )


def test_prior_search_pairs_across_tiles(slicing_spark, odd_folder):
    pairs_df = attribution.prior_search_pairs(
        read_hits(slicing_spark, odd_folder), SHOP_SETTINGS, tile=7
    )
    expected = query_duckdb(
        odd_folder, "SELECT hit_seq, search_seq, search_keyword FROM priors"
    )
    assert_same_rows(
        pairs_df.select("hit_seq", "search_seq", "search_keyword").collect(), expected
    )


def test_product_pairs_across_tiles(spark, odd_folder):
    with connect_duckdb(odd_folder) as connection:
        expected = connection.sql(
            load_expected_sql("products_bought_together")
        ).fetchall()
    assert expected
    assert_same_rows(
        products_bought_together(
            read_hits(spark, odd_folder), SHOP_SETTINGS, tile=2
        ).collect(),
        expected,
    )


def test_profile_reports_across_multiple_scans(spark):
    columns = [
        "profile_id",
        "owned_domain",
        "search_params",
        "purchase_event",
        "credit_mode",
    ]
    profiles_df = spark.createDataFrame(
        [(n, "shop", ["q"], str(n % 2), "arrival") for n in range(-2, 18)], columns
    )
    actual_df = report.profile_reports(
        make_hits_df(spark, [hit(search="a", buy=3)]), profiles_df
    )
    assert_same_rows(
        actual_df.collect(),
        [(profile_id, "e.test", "a", 1, Decimal(3)) for profile_id in range(-1, 18, 2)],
    )


def test_long_click_chain_is_attributed_to_root_search(spark):
    def make_url(step: int) -> str:
        return f"https://shop.example/{step}"

    clicks = [
        hit(
            n,
            referrer=make_url(n - 1),
            page_url=make_url(n),
            buy=None if n % 150 else 5,
        )
        for n in range(1, 301)
    ]
    hits = [
        hit(0, search="a", page_url=make_url(0)),
        hit(100, search="someone else", page_url="/other"),
        *clicks,
    ]
    actual_df = click_chain_credit(make_hits_df(spark, hits), SHOP_SETTINGS).select(
        "root_seq", "depth", "search_keyword"
    )
    assert_same_rows(actual_df.collect(), [(1, 150, "a"), (1, 300, "a")])


def test_stitching_links_only_visitors_with_at_most_ten_logins(spark):
    hits = [
        hit(who=ip, login_id=f"m{n}")
        for ip, count in [("a", 1), ("b", 10), ("c", 11)]
        for n in range(count)
    ]
    actual_df = stitch_visitors(make_hits_df(spark, hits)).select(
        "ip", "person_id", "person_visitors", "logins"
    )
    assert_same_rows(
        actual_df.collect(), [("a", 1, 2, 1), ("b", 1, 2, 10), ("c", 12, 1, 11)]
    )


def test_revenue_alerts_with_zero_variance_baseline(spark):
    last_day_revenue = {
        "same.test": "0.40",
        "up.test": "0.41",
        "quarter.test": "0.10",
        "down.test": "0.09",
    }
    hits = [
        hit(day * 86400, search="a", engine=engine, buy="0.40" if day < 14 else amount)
        for engine, amount in last_day_revenue.items()
        for day in range(15)
    ]
    actual_df = engine_revenue_alerts(make_hits_df(spark, hits), SHOP_SETTINGS).select(
        "search_domain", "baseline_sd", "alert"
    )
    assert_same_rows(
        actual_df.collect(),
        zip(last_day_revenue, [0.0] * 4, [None, "high", None, "low"]),
    )
