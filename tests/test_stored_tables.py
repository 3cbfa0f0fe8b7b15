"""Test incrementally updated tables: idempotency, failure recovery and partial rebuilds."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from clickledger.jobs.ledgers import KeywordTotalsStore
from clickledger.jobs.quarantine import RobotQuarantine
from clickledger.jobs.tables import (
    publish_daily_revenue,
    publish_orders,
    read_daily_revenue,
    rebuild_day,
)
from clickledger.queries.shop import SHOP_SETTINGS
from clickledger.sinks.tables import AppendTable, UpsertTable
from tests.support import (
    VERDICT_SCHEMA,
    assert_same_rows,
    configured,
    hit,
    make_hits_df,
    get_physical_plan,
)


def test_batch_writes_are_idempotent_and_atomic(spark, tmp_path):
    table_dir = tmp_path / "odd [name]"
    table = AppendTable(spark, str(table_dir), "id BIGINT")
    table.write(spark.range(2), 0)
    table.write(spark.range(50), 0)
    (table_dir / "batch=1").mkdir()
    (table_dir / "batch=1" / "part-0.parquet").write_text(
        "made up: the remains of a write that broke off"
    )
    assert_same_rows(table.read().collect(), [(0,), (1,)])

    table.write(spark.range(7, 8), 1)
    assert_same_rows(table.read().collect(), [(0,), (1,), (7,)])
    assert_same_rows(table.read_last().collect(), [(7,)])
    assert table.read(before=0).isEmpty()


def test_upserts_are_preserved_across_snapshots_and_retries(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), "id BIGINT, version INT", ["id"], changes_per_snapshot=2
    )
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(
            spark.range(batch_id, batch_id + 2).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
    assert dict(table.read().collect()) == {0: 0, 1: 1, 2: 2, 3: 3, 4: 3}
    assert dict(table.lookup(spark.range(2, 9), before=2).collect()) == {2: 1}
    assert {file.split("/")[-2] for file in table.read().inputFiles()} == {
        "batch=2",
        "batch=3",
    }


def test_lookup_after_many_batches_prunes_buckets_without_shuffling_state(
    spark, tmp_path
):
    table = UpsertTable(
        spark, str(tmp_path), "id BIGINT, version INT", ["id"], changes_per_snapshot=8
    )
    for batch_id in range(20):
        table.upsert(
            spark.range(100 * batch_id, 100 * batch_id + 150).selectExpr(
                "id", f"{batch_id} AS version"
            ),
            batch_id,
        )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        result_df = table.lookup(
            spark.sql("SELECT explode(array(7, 120, 2049, 9999)) AS id")
        )
        plan = get_physical_plan(result_df)
        assert dict(result_df.collect()) == {7: 0, 120: 1, 2049: 19}
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|BroadcastHashJoin|FileScan", plan
    )
    assert {
        plan_nodes[i - 1] for i, node in enumerate(plan_nodes) if node == "FileScan"
    } == {"BroadcastHashJoin"}
    assert plan.count("In(bucket") == plan_nodes.count("FileScan") == 2


def test_bots_are_excluded_from_totals_and_restored_when_cleared(spark, tmp_path):
    hits_df = make_hits_df(
        spark,
        [
            hit(search="a", buy=1),
            hit(who=" r", search="a"),
            hit(who="r", buy=10),
            hit(who=None),
        ],
    )
    RobotQuarantine(spark, str(tmp_path), SHOP_SETTINGS).store(hits_df)

    def apply_verdicts(*verdicts: tuple) -> tuple:
        quarantine = RobotQuarantine(spark, str(tmp_path), SHOP_SETTINGS)
        rows = [
            (review_id, ip, "agent", is_bot, datetime(2025, 4, day))
            for review_id, ip, is_bot, day in verdicts
        ]
        quarantine.add_reviews(spark.createDataFrame(rows, VERDICT_SCHEMA))
        quarantined = quarantine.quarantined_hits().collect()
        assert_same_rows(
            quarantine.kept_hits().collect() + quarantined, hits_df.collect()
        )
        return (
            sorted(row.hit_seq for row in quarantined),
            quarantine.totals.read().first()[2:],
            quarantine.totals.next_batch(),
        )

    initial_verdicts = [
        (1, "r ", True, 1),
        (2, "r", None, 2),
        (3, "unknown", True, 1),
        (4, None, True, 1),
    ]
    assert (
        apply_verdicts(*initial_verdicts)
        == apply_verdicts(*initial_verdicts)
        == ([2, 3], (1, 1, 1, 1, 1, 10), 2)
    )
    assert (
        apply_verdicts((5, "r", True, 3), (6, "r", False, 3))
        == apply_verdicts(*initial_verdicts)
        == ([], (2, 2, 11, 0, 0, 0), 3)
    )


def test_publish_orders_deduplicates_and_is_idempotent(spark, tmp_path):
    hits = [
        hit(search="a"),
        hit(buy=10, page_url="?order=A1"),
        hit(who="w", search="b", buy=11, page_url="?order=+A1"),
    ]
    hits += [
        hit(buy=5, page_url="/ok?order=a1"),
        hit(who="x", buy=7),
        hit(who="x", buy=7, page_url="/ok?order=+"),
    ]
    for _ in range(2):
        orders_df = publish_orders(
            make_hits_df(spark, hits), SHOP_SETTINGS, "order", str(tmp_path)
        )
    assert sorted(
        orders_df.drop("day", "ip", "user_agent", "search_domain").collect()
    ) == [
        *(
            (2, "A1", 10, "a", 1, 11),
            (4, "a1", 5, "a", 0, 0),
            (5, None, 7, None, 0, 0),
            (6, None, 7, None, 0, 0),
        )
    ]


def test_loads_tolerate_retries_failures_and_changed_batch_boundaries(
    spark, tmp_path, monkeypatch
):
    hits_df = make_hits_df(
        spark, [hit(search="a"), hit(buy=1), hit(buy=2), hit(search="b"), hit(buy=4)]
    )

    def load_range(first_seq: int, last_seq: int) -> KeywordTotalsStore:
        store = KeywordTotalsStore(spark, str(tmp_path), SHOP_SETTINGS)
        store.add_load(hits_df.filter(f"hit_seq BETWEEN {first_seq} AND {last_seq}"))
        return store

    original_upsert = UpsertTable.upsert

    def fail_on_totals_upsert(table, *args, **kwargs):
        if "search_keyword" in table.keys:
            raise InterruptedError
        original_upsert(table, *args, **kwargs)

    load_range(1, 2)
    load_range(1, 2)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(UpsertTable, "upsert", fail_on_totals_upsert)
        load_range(3, 5)
    store = load_range(2, 3)
    assert_same_rows(
        store.totals.read().collect(), [("e.test", "a", 1, 2, Decimal(3), 3)]
    )
    store = load_range(4, 5)
    assert dict(store.totals.read().select("search_keyword", "revenue").collect()) == {
        "a": 3,
        "b": 4,
    }


def test_rebuild_day_leaves_other_partitions_unchanged(spark, tmp_path):
    def make_hits_with_search(*sales: dict):
        return make_hits_df(spark, [hit(0, search="a"), *sales])

    path = str(tmp_path)
    publish_daily_revenue(
        make_hits_with_search(
            hit(0, buy=1), hit(86400, buy=2), hit(buy=3, date_time="")
        ),
        SHOP_SETTINGS,
        path,
    )
    first_day_files = set((tmp_path / "day=1970-01-01").iterdir())
    corrected_df = make_hits_with_search(hit(0, buy=10), hit(86400, buy=20))
    rebuild_day(corrected_df, SHOP_SETTINGS, path, date(1970, 1, 2))
    rebuild_day(corrected_df, SHOP_SETTINGS, path, None)
    stored_df = read_daily_revenue(spark, path).select("day", "revenue")
    assert dict(stored_df.collect()) == {date(1970, 1, 1): 1, date(1970, 1, 2): 20}
    assert set((tmp_path / "day=1970-01-01").iterdir()) == first_day_files
