import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from clickledger.llm import queries
from clickledger.llm.exact_dedup import (
    Directory,
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicates_in_index,
    read_index,
    write_index,
)
from tests.llm.corpora import corpus, generate_text
from tests.support import configured, get_data_dir, connect_duckdb, get_physical_plan


def find_duplicates_by_brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return sorted(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_directory_doubles_only_on_bucket_overflow():
    directory = Directory.grown(np.array([1, 1, 1, 1, 4, 4, 35, 2]), page_bytes=10)
    assert directory.depth == 3 and directory.pages == 7
    assert directory.first_pages.tolist() == [0, 0, 0, 0, 1, 1, 2, 6]
    assert directory.page_counts.tolist() == [1, 1, 1, 1, 1, 1, 4, 1]
    assert Directory.grown(np.ones(8, int), page_bytes=4).depth == 1
    assert Directory.grown(np.zeros(8, int), page_bytes=4).pages == 1


@pytest.mark.parametrize("key_bits", [63, 3])
def test_groups_are_exact_with_hash_collisions_and_skew(spark, tmp_path, key_bits):
    rng = random.Random(2)
    pool = [
        *(generate_text(n, 8) for n in range(300)),
        "Éa",
        "éa",
        "ÉA",
        "a ",
        "a",
        "",
        None,
    ]
    texts = [
        rng.choice(["Hot text", "HOT TEXT"] if n % 3 == 0 else pool)
        for n in range(1500)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 40}):
        write_index(
            corpus(spark, enumerate(texts)),
            f"{tmp_path}/index",
            page_bytes=4000,
            key_bits=key_bits,
        )
    index = read_index(spark, f"{tmp_path}/index")
    assert sorted(
        find_duplicates_in_index(index).drop("text_hash").collect()
    ) == find_duplicates_by_brute_force(enumerate(texts))

    entries = index.collect()
    hot_entry_sizes = [
        len(entry.members) for entry in entries if entry.text == "hot text"
    ]
    assert len(hot_entry_sizes) > 4 and max(hot_entry_sizes) < 200
    assert (max(entry.link for entry in entries) > 0) == (key_bits == 3)


def test_duplicates_with_null_ids_are_spread_across_pages(spark, tmp_path):
    docs = spark.range(0, 1600, 1, 16).selectExpr(
        "bigint(NULL) AS doc_id", "'hot' AS text"
    )
    index = write_index(docs, f"{tmp_path}/index", page_bytes=4000)
    assert max(len(entry.members) for entry in index.collect()) <= 400
    assert Counter(row[2:4] for row in find_duplicates_in_index(index).collect()) == {
        (1600, True): 1,
        (1600, False): 1599,
    }


def test_page_assignment_is_independent_of_row_order_within_partition(spark, tmp_path):
    docs = spark.range(0, 600, 1, 2).selectExpr(
        "id AS doc_id", "IF(id % 2 = 0, 'hot', string(id)) AS text"
    )

    def get_page_assignments(ascending):
        sorted_docs = docs.sortWithinPartitions("doc_id", ascending=ascending)
        index = write_index(sorted_docs, f"{tmp_path}/{ascending}", page_bytes=2000)
        return {
            member.doc_id: entry.page
            for entry in index.collect()
            for member in entry.members
        }

    assert get_page_assignments(ascending=True) == get_page_assignments(ascending=False)


def test_extended_index_splits_buckets_and_contains_all_documents(spark, tmp_path):
    rows = [
        (n, generate_text(n % 150, 20).title() if n % 2 else generate_text(n % 70, 20))
        for n in range(400)
    ]
    base_index = write_index(
        corpus(spark, rows[:100]), f"{tmp_path}/small", page_bytes=8000
    )
    extended_index = write_index(
        corpus(spark, rows[100:]), f"{tmp_path}/large", base=base_index, page_bytes=8000
    )
    assert (
        extended_index.select("page").distinct().count()
        > base_index.select("page").distinct().count()
    )
    assert sorted(
        find_duplicates_in_index(extended_index).drop("text_hash").collect()
    ) == find_duplicates_by_brute_force(rows)


def test_stores_only_duplicated_texts_by_default(spark):
    rows = [
        *((n, generate_text(n, 30)) for n in range(200)),
        (200, "Twice"),
        (201, "twice"),
    ]
    groups = exact_duplicates(corpus(spark, rows))
    assert sorted(groups.drop("text_hash").collect()) == find_duplicates_by_brute_force(
        rows
    )
    assert spark.read.parquet(*groups.inputFiles()).select(
        "text"
    ).dropna().collect() == [("twice",)]


@pytest.mark.parametrize("key_bits", [63, 8])
def test_index_without_all_texts_is_exact_but_cannot_be_extended(
    spark, tmp_path, key_bits
):
    rows = list(
        enumerate(
            [
                *(generate_text(n, 8) for n in range(300)),
                *["Hot", "HOT"] * 200,
                "Éa",
                "éa",
                "ÉA",
                "",
                None,
            ]
        )
    )
    docs = corpus(spark, rows)
    index = write_index(
        docs, f"{tmp_path}/index", page_bytes=4000, key_bits=key_bits, all_texts=False
    )
    assert sorted(
        find_duplicates_in_index(index).drop("text_hash").collect()
    ) == find_duplicates_by_brute_force(rows)
    assert index.filter("link > 0").isEmpty() == (key_bits == 63)
    with pytest.raises(Exception, match="can be extended"):
        write_index(docs, f"{tmp_path}/extended", base=index)


def test_large_group_is_not_rescanned_per_member(spark, tmp_path):
    docs = spark.range(100_000).selectExpr("id AS doc_id", "'' AS text")
    groups = find_duplicates_in_index(
        write_index(docs, f"{tmp_path}/index", page_bytes=8 << 20)
    )
    assert "array_max" not in get_physical_plan(groups)
    assert groups.groupBy("keep_id", "group_size").count().collect() == [
        (99_999, 100_000, 100_000)
    ]


def test_null_ids_rank_last_and_identical_rows_are_deduplicated(spark):
    docs = corpus(
        spark,
        [(None, "a"), (1, "A"), (1, "A"), (1, "b"), (None, "c"), (2, None), (3, "")],
    )
    assert Counter(row[:4] for row in exact_duplicates(docs).collect()) == Counter(
        [
            *((None, 1, 3, False), (1, 1, 3, True), (1, 1, 3, False)),
            *(
                (1, 1, 1, True),
                (None, None, 1, True),
                (2, 3, 2, False),
                (3, 3, 2, True),
            ),
        ]
    )
    assert Counter(drop_exact_duplicates(docs).collect()) == Counter(
        [(1, "A"), (1, "b"), (None, "c"), (3, "")]
    )


def test_drop_exact_duplicates_shuffles_each_join_side_once(spark):
    docs = spark.range(50).selectExpr("id AS doc_id", "string(id % 7) AS text")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert get_physical_plan(drop_exact_duplicates(docs)).count("Exchange") == 2


def test_query_matches_reference_sql(spark):
    with connect_duckdb(get_data_dir("sf0.01")) as connection:
        expected = connection.sql(queries.EXACT_DUPLICATES_SQL)
        actual = queries.exact_duplicates(spark, get_data_dir("sf0.01"))
        assert actual.columns == expected.columns and sorted(
            actual.collect()
        ) == sorted(expected.fetchall())
