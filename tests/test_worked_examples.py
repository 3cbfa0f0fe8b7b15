"""Test operators on small synthetic hit logs with hand-calculated expected results."""

from datetime import timedelta

import pytest

from clickledger.functions.times import DAY, HOUR
from clickledger.operators import (
    credit_gaps,
    credit_rules,
    keywords,
    orders,
    profiling,
    resends,
    suspects,
    visits,
)
from clickledger.queries.shop import SHOP_SETTINGS
from clickledger.sources.files import read_feed
from tests.support import EPOCH, hit, make_hits_df, write_hit_file

SPEND_SCHEMA = "ad_id INT, spend_date INT, engine STRING, keyword STRING, ad_clicks INT, cost_cents INT, reported_at INT"

PAYMENT_REFERRAL_HITS = [
    hit(search="lamp"),
    hit(engine="pay.test", search="ok", buy=10),
    hit(engine="pay.test", search="ok", buy=20),
    hit(buy=5),
]


def test_payment_referrer_displaces_attribution_for_all_subsequent_sales(spark):
    hits = [
        *PAYMENT_REFERRAL_HITS,
        hit(who="direct", engine="pay.test", search="ok", buy=100),
    ]
    stats_by_domain = {
        row.search_domain: row[1:]
        for row in suspects.suspect_engines(
            make_hits_df(spark, hits), SHOP_SETTINGS
        ).collect()
    }
    assert stats_by_domain == {
        "e.test": (1, 0, 0, 0, False),
        "pay.test": (3, 3, 130, 35, True),
    }
    assert suspects.report_without_suspects(
        make_hits_df(spark, hits), SHOP_SETTINGS
    ).collect() == [(1, "e.test", "lamp", 3, 35, 35)]


def test_purchases_from_single_visitor_do_not_exclude_engine(spark):
    report_df = suspects.report_without_suspects(
        make_hits_df(spark, PAYMENT_REFERRAL_HITS), SHOP_SETTINGS
    )
    assert report_df.collect() == [(1, "pay.test", "ok", 3, 35, 0)]


def test_confirmation_page_reload_does_not_inflate_keyword_revenue(spark):
    confirmation_hit = hit(buy=10, page_url="/ok?order=A1")
    hits = [
        hit(search="a"),
        confirmation_hit,
        confirmation_hit,
        hit(search="later"),
        confirmation_hit,
    ]
    hits += [hit(who="w", search="b", buy=15), hit(who="direct", buy=99)]
    report_df = orders.order_revenue_report(
        orders.order_ledger(make_hits_df(spark, hits), SHOP_SETTINGS, "order")
    )
    assert sorted(report_df.collect()) == [
        (1, "e.test", "b", 1, 15, 0, 0),
        (2, "e.test", "a", 1, 10, 2, 20),
    ]


def test_later_organic_search_overrides_paid_attribution(spark):
    hits = [
        hit(search="a", page_url="/?clid=+&clid=7"),
        hit(buy=30),
        hit(search="a", page_url="/?clid=+"),
        hit(buy=8),
    ]
    hits_df = make_hits_df(spark, hits)
    spend_df = spark.createDataFrame(
        [(1, 1, "E.test ", "A", 9, 9000, 1), (1, 1, "e.test", "a", 4, 1200, 2)],
        SPEND_SCHEMA,
    )
    assert keywords.paid_search_revenue(hits_df, SHOP_SETTINGS, ["clid"]).collect() == [
        ("e.test", "a", 1, 30, 1, 8)
    ]
    assert keywords.paid_return_on_spend(
        hits_df, spend_df, SHOP_SETTINGS, ["clid"]
    ).first() == ("e.test", "a", 4, 12, 1, 1, 30, 2.5)


def test_linear_and_position_based_attribution(spark):
    hits = [
        *(hit(time, search=keyword) for time, keyword in enumerate("abcd")),
        hit(3, buy=30),
        hit(4, buy=100),
    ]
    rows_by_keyword = {
        row.search_keyword: row
        for row in credit_rules.multi_touch_revenue(
            make_hits_df(spark, hits), SHOP_SETTINGS
        ).collect()
    }
    assert [
        rows_by_keyword[keyword].linear_revenue for keyword in "abcd"
    ] == pytest.approx([10 + 25, 10 + 25, 10 + 25, 25])
    assert [
        rows_by_keyword[keyword].position_revenue for keyword in "abcd"
    ] == pytest.approx([12 + 40, 6 + 10, 12 + 10, 40])


def test_time_decay_uses_seven_day_half_life_and_thirty_day_lookback(spark):
    hits = [
        hit(9 * DAY, search="expired"),
        hit(32 * DAY, search="old"),
        hit(39 * DAY, search="new"),
    ]
    hits.append(hit(40 * DAY, buy=90))
    result_df = credit_rules.time_decay_revenue(
        make_hits_df(spark, hits), SHOP_SETTINGS
    ).select("search_keyword", "revenue")
    assert dict(result_df.collect()) == pytest.approx({"old": 30, "new": 60})


def test_funnel_steps_count_only_in_order_and_within_one_session(spark):
    def make_session_hits(ip: str, *steps: tuple[int, str]) -> list[dict]:
        return [
            hit(0, who=ip, search="a"),
            *(hit(time, who=ip, event_list=event_code) for time, event_code in steps),
        ]

    hits = [
        *make_session_hits("whole", (1, "2"), (2, "12"), (3, "11"), (4, "1")),
        *make_session_hits("cart first", (1, "12"), (2, "2"), (3, "11"), (4, "1")),
        *make_session_hits("paused", (1, "2"), (2, "12"), (1803, "11"), (1804, "1")),
        *make_session_hits("bounced"),
    ]
    assert visits.engine_funnel(make_hits_df(spark, hits), SHOP_SETTINGS).collect() == [
        ("e.test", 4, 3, 2, 1, 1)
    ]


def test_late_arriving_search_restates_only_reattributed_sales(spark):
    late_hit = hit(20, search="late", received_at=EPOCH + timedelta(days=2))
    hits = [
        hit(10, search="first"),
        hit(15, buy=1),
        hit(30, buy=2),
        hit(40, search="last"),
        hit(50, buy=4),
        late_hit,
    ]
    assert credit_gaps.late_hit_restatements(
        make_hits_df(spark, hits), SHOP_SETTINGS
    ).collect() == [
        (
            3,
            EPOCH.date(),
            2,
            "e.test",
            "first",
            "e.test",
            "late",
            late_hit["received_at"].date(),
        )
    ]


def test_delay_bucket_boundaries(spark):
    delays = [-1, 0, 60, 61, HOUR, HOUR + 1, DAY, DAY + 1]
    hits = [hit(5 * DAY - delay, buy=7) for delay in delays] + [
        hit(None),
        hit(0, who="", buy=100),
    ]
    hits_df = make_hits_df(
        spark, [{**row, "received_at": EPOCH + timedelta(days=5)} for row in hits]
    )
    assert [
        row[1:] for row in profiling.hit_delay_profile(hits_df, SHOP_SETTINGS).collect()
    ] == [(1, 1, 2, 2, 2, 2, 7)]


def test_duplicate_files_require_same_multiset_of_records(spark, tmp_path):
    for name, times in {
        "a": [1, 1, 2],
        "b": [2, 1, 1],
        "c": [1, 2, 2],
        "d": [],
        "e": [],
    }.items():
        write_hit_file(tmp_path / name, map(hit, times))
    assert resends.duplicate_feed_files(read_feed(spark, str(tmp_path))).collect() == [
        (2, "b", 1, 3)
    ]
