"""Test shared query plans against reference implementations, with low thresholds to exercise every code path."""

import random
import re
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pytest

from clickledger.operators.visits import engine_funnel
from clickledger.plans import sequences
from clickledger.plans.checkpoints import (
    get_checkpoint_dir,
    release_checkpoints,
    new_scratch_path,
    settle_sized,
    temporary_tables,
)
from clickledger.plans.components import connected_components
from clickledger.plans.numbering import with_row_number
from clickledger.plans.sequences import Sequences
from clickledger.plans.walks import goal_chance, goal_chance_and_revisits
from clickledger.queries.shop import SHOP_SETTINGS
from clickledger.storage import publish_table
from tests.chains import count_transitions, solve_dense
from tests.odd_tables import generate_edge_case_tables
from tests.support import assert_same_rows, configured, get_physical_plan

TRANSITION_SCHEMA = "source STRING, target STRING, to_goal BOOLEAN, moves BIGINT"


@pytest.fixture
def skewed(slicing_spark):
    """Return a skewed DataFrame where half the rows share one key and a third share one time value."""
    return slicing_spark.range(0, 24_000, numPartitions=5).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 4 = 1 THEN 'it''s \"warm\"' ELSE string(id % 101) END AS key",
        "CASE WHEN id % 3 = 0 THEN '0' WHEN id % 5 > 0 THEN concat('\\\\$é', hash(id) % 50) END AS time",
        "IF(id % 4000 < 7, hash(id), NULL) AS value",
    )


def test_sliced_scans_match_native_window_functions(skewed):
    def window_expr(aggregate: str, frame_start: str, frame_end: str) -> str:
        return f"{aggregate} OVER (PARTITION BY key ORDER BY time, id ROWS BETWEEN {frame_start} AND {frame_end})"

    unbounded = "UNBOUNDED PRECEDING"
    current_row = "CURRENT ROW"
    reverse_window = "OVER (PARTITION BY key ORDER BY time DESC, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    native_exprs = {
        "earliest": window_expr("first(value, true)", unbounded, current_row),
        "latest": window_expr("last(value, true)", unbounded, current_row),
        "previous": window_expr("last(value, true)", unbounded, "1 PRECEDING"),
        "highest": window_expr("max(value)", unbounded, current_row),
        "highest_before": window_expr("max(value)", unbounded, "1 PRECEDING"),
        "total": window_expr("sum(value)", unbounded, current_row),
        "following": f"last(value, true) {reverse_window}",
        "total_after": f"sum(value) {reverse_window}",
    }
    seqs = Sequences.of(skewed, ["key"], ["time", "id"])
    assert seqs.sliced is not None
    scanned_df = seqs.scan(
        **{name: getattr(sequences, name)("value") for name in native_exprs}
    ).rows
    assert_same_rows(
        scanned_df.select("id", *native_exprs).collect(),
        skewed.selectExpr("id", *native_exprs.values()).collect(),
    )


def test_slicing_bounds_window_partition_size(skewed):
    seqs = Sequences.of(skewed, ["key"], ["time", "id"])
    window_sizes_df = (
        seqs.whole.unionByName(seqs.sliced, allowMissingColumns=True)
        .groupBy("key", "_slice")
        .count()
    )
    assert max(row["count"] for row in window_sizes_df.collect()) < 24_000 / 8 * 1.6


def test_chained_hot_key_scans_do_not_duplicate_subplans(slicing_spark):
    funnel_df = engine_funnel(
        slicing_spark.createDataFrame(generate_edge_case_tables()["hits"]),
        SHOP_SETTINGS,
    )
    plan = get_physical_plan(funnel_df)
    scan_nodes = re.findall(r"Scan ExistingRDD\[.*", plan)
    assert sorted("_slice" in node for node in scan_nodes) == [False, True, True]
    assert plan.count("BroadcastExchange") == 1


def test_chained_scans_without_skew_share_one_shuffle(spark):
    df = spark.range(20_000).selectExpr("id", "id % 500 AS key")
    first_scan = Sequences.of(df, ["key"], ["id"]).scan(a=sequences.total("id"))
    plan = get_physical_plan(first_scan.scan(b=sequences.total_after("a")).rows)
    assert re.findall(r"\w*Exchange|Join", plan) == ["Exchange"]


def test_global_row_number_avoids_single_partition(skewed):
    numbered_df = with_row_number(skewed, "place", ["-id"])
    assert [(row.place, row.id) for row in numbered_df.collect()] == list(
        enumerate(reversed(range(24_000)), 1)
    )
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_grouped_row_number_matches_native_window_function(skewed):
    expected_df = skewed.selectExpr(
        "id", "row_number() OVER (PARTITION BY key ORDER BY time, id)"
    )
    assert dict(
        with_row_number(skewed, "n", ["time", "id"], ["key"])
        .select("id", "n")
        .collect()
    ) == dict(expected_df.collect())


def test_join_with_materialized_aggregate_uses_aqe_skew_join(spark):
    skew_join_config = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    }
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS id", "IF(id % 4 = 0, id, 1) AS key"
    )
    with configured(spark, skew_join_config):
        joined_df = df.join(settle_sized(df.groupBy("key").count()), "key")
        assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name", [int, lambda node: f"{'é' * 3000}{node}"], ids=["numbers", "long strings"]
)
def test_connected_components_of_long_chain_star_and_pairs(spark, name):
    chain = random.Random(0).sample(range(200), 200)
    components = [
        chain,
        list(range(200, 300)),
        *([node, node + 1] for node in range(300, 320, 2)),
        [400],
    ]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, 250) for leaf in components[1]),
        *map(tuple, components[2:-1] * 2),
        (400, 400),
    ]
    result = connected_components(
        spark.createDataFrame([(name(a), name(b)) for a, b in edges], ["a", "b"])
    ).toPandas()
    assert sorted(result.groupby("component").node.apply(sorted)) == sorted(
        sorted(map(name, nodes)) for nodes in components
    )


def assert_solves(solver, spark, paths) -> pd.DataFrame:
    transitions = count_transitions(paths)
    result = (
        solver(spark.createDataFrame(transitions, TRANSITION_SCHEMA))
        .toPandas()
        .set_index("state")
        .sort_index()
    )
    np.testing.assert_allclose(
        result, solve_dense(transitions)[result.columns], rtol=1e-9, atol=1e-11
    )
    return result


def test_goal_chance_is_zero_when_goal_is_unreachable(spark):
    paths = [
        (list("abcab"), True),
        (list("dde"), False),
        *(([state], state == "b") for state in "abc" * 30_000),
    ]
    result = assert_solves(goal_chance, spark, paths)
    assert result.goal_chance["d"] == 0


def test_goal_chance_with_many_states_and_near_absorbing_cycle(spark):
    rng = random.Random(0)
    paths = [
        ([str(rng.randrange(1500)) for _ in range(6)], rng.random() < 0.3)
        for _ in range(1500)
    ]
    paths += [
        (["ping", "pong"] * 100_000 + ["7"], True),
        ([f"deep{step}" for step in range(300)], True),
    ]
    assert_solves(goal_chance, spark, paths)


def test_goal_chance_on_long_path_with_reverse_transitions(spark):
    crawler_path = [f"{'deep/' * 200}{step}" for step in range(3000)]
    assert_solves(
        goal_chance,
        spark,
        [
            (crawler_path, True),
            (crawler_path[5:9], False),
            (crawler_path[2000:1000:-1], False),
        ],
    )


def test_goal_chance_with_branching_near_absorbing_cycle(spark):
    rng = random.Random(0)
    assert_solves(
        goal_chance,
        spark,
        [
            (rng.choices("abcde", k=10_000), converted)
            for converted in (True, False, False)
        ],
    )


def test_goal_chance_does_not_broadcast(spark, monkeypatch):
    plans = []

    def capture_plan_and_materialize(df):
        plans.append(get_physical_plan(df))
        return settle_sized(df)

    monkeypatch.setattr(
        "clickledger.plans.walks.settle_sized", capture_plan_and_materialize
    )
    result_df = goal_chance(
        spark.createDataFrame(
            count_transitions([(list("ab"), True), (list("b"), False)]),
            TRANSITION_SCHEMA,
        )
    )
    assert {row.state: row.goal_chance for row in result_df.collect()} == pytest.approx(
        {"a": 0.5, "b": 0.5}
    )
    assert any("Join" in plan for plan in plans)
    assert not any(
        "Broadcast" in plan for plan in [*plans, get_physical_plan(result_df)]
    )


def test_revisits_across_tiers_with_long_chain_and_near_absorbing_cycle(spark):
    rng = random.Random(0)
    paths = [
        (rng.choices("aaaabbbcdefg", k=rng.randint(1, 6)), rng.random() < 0.4)
        for _ in range(90)
    ]
    paths += [
        (["ping", "pong"] * 10_000 + ["c"], True),
        (["a", *(f"{'é' * 500}{n}" for n in range(200)), "b"], True),
    ]
    result = assert_solves(
        goal_chance_and_revisits, spark, [*paths, (list("axyxy"), False)]
    )
    assert result.goal_chance["x"] == 0


def test_cleanup_removes_only_checkpoints_created_in_scope(spark, tmp_path):
    def exists(df) -> bool:
        return Path(urlparse(df.inputFiles()[0]).path).exists()

    published_df = publish_table(spark.range(3), str(tmp_path / "table"))
    outer_df = settle_sized(spark.range(3))
    with temporary_tables():
        temporary_df = settle_sized(published_df)
        release_checkpoints(published_df, None)
    assert [exists(df) for df in (published_df, outer_df, temporary_df)] == [
        True,
        True,
        False,
    ]


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
