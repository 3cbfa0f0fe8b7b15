from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from clickledger.llm.batches import map_groups, map_slices
from tests.support import configured

SMALL_BATCH_CONFIG = {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}


def test_map_slices_deduplicates_within_each_task(spark):
    df = spark.range(0, 100, 1, 2).selectExpr(
        "id", "id DIV 40 AS key", "bigint(id >= 21) AS part"
    )
    with configured(spark, SMALL_BATCH_CONFIG):
        deduplicated = map_slices(
            df, lambda batch: {}, "id BIGINT", skip_repeats=["key", "part"]
        ).collect()
    assert [row.id for row in deduplicated] == [0, 21, 40, 50, 80]


def test_groups_are_not_split_at_batch_boundaries(spark):
    def compute_group_sizes(batch, bounds):
        return {"size": np.diff(bounds).repeat(np.diff(bounds))}

    df = spark.range(0, 45, 1, 1).selectExpr("id DIV 20 AS key")
    with configured(spark, SMALL_BATCH_CONFIG):
        actual = map_groups(
            df, ["key"], compute_group_sizes, "key BIGINT, size BIGINT"
        ).collect()
    assert actual == [(0, 20)] * 20 + [(1, 20)] * 20 + [(2, 5)] * 5


@pytest.mark.parametrize("length", [10, 6 << 20], ids=["in memory", "in a file"])
@pytest.mark.parametrize(
    "mapped",
    [
        lambda df, schema: map_slices(df, lambda batch: {}, schema),
        lambda df, schema: map_groups(df, ["id"], lambda batch, bounds: {}, schema),
    ],
    ids=["slices", "groups"],
)
def test_task_consumes_all_input_before_yielding_output(spark, mapped, length):
    rows = [{"id": i, "text": str(i) * length} for i in range(4)]
    batches = (pa.RecordBatch.from_pylist([row]) for row in rows)
    stub_df = SimpleNamespace(mapInArrow=lambda function, schema: function(batches))
    results = mapped(stub_df, "id BIGINT, text STRING")
    first_batch = next(results)
    assert next(batches, None) is None
    assert pa.Table.from_batches([first_batch, *results]).to_pylist() == rows
