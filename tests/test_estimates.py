"""Compare sketches, sampling, nearest-keyword matching and both Markov queries with exact or brute-force results."""

import math
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import pytest

from clickledger.operators import sketches
from clickledger.operators.spelling import nearest_by_trigrams
from clickledger.operators.visitors import sample_visitors
from clickledger.queries import credit, estimates, keywords, visitors
from clickledger.queries.shop import SHOP_SETTINGS, read_hits
from tests.chains import count_transitions, solve_dense
from tests.odd_tables import (
    generate_chained_hits,
    generate_edge_case_tables,
    write_tables,
)
from tests.support import assert_same_rows, get_data_dir, query_duckdb

LOGS = ["shared", "odd", "empty"]


@pytest.fixture(scope="module", params=LOGS)
def tables(request, tmp_path_factory):
    if request.param == "shared":
        return get_data_dir("sf0.01")
    hits = (
        generate_chained_hits()
        if request.param == "chained"
        else generate_edge_case_tables()["hits"]
    )
    return str(
        write_tables(
            {"hits": hits[:0] if request.param == "empty" else hits},
            tmp_path_factory.mktemp("hits"),
        )
    )


@pytest.fixture(scope="module")
def crowd(spark):
    """Return hits whose visitor and keyword cardinalities are too high for any sketch to count exactly.

    There are two engines with 100,000 visitors each and a 50% overlap.
    """
    return spark.range(200_000).selectExpr(
        "id AS hit_seq",
        "'' AS hit_time_gmt",
        "concat('2025-03-0', 3 + id % 2, ' 00:00:00') AS date_time",
        "'agent' AS user_agent",
        "string(IF(id < 100000, id, id - 50000)) AS ip",
        "'' AS event_list",
        "'' AS product_list",
        """concat('//', IF(id < 100000, 'a', 'b'), '/?q=',
            CASE WHEN id % 4 = 0 THEN 'top' WHEN id % 500 = 1 THEN 'frequent' WHEN id % 1004 = 2 THEN 'rare'
            ELSE string(id) END) AS referrer""",
    )


def test_keyword_reach_is_exact_for_small_counts(spark, tables):
    exact_sql = "SELECT search_keyword, count(*), count(DISTINCT visitor) FROM searches GROUP BY ALL"
    assert_same_rows(
        estimates.approx_keyword_reach(spark, tables).collect(),
        query_duckdb(tables, exact_sql),
    )


def test_rolling_reach_is_exact_for_small_counts(spark, tables):
    exact_sql = """
        SELECT search_domain, d.day, count(*) FILTER (s.day = d.day),
            count(DISTINCT visitor) FILTER (s.day > d.day - 7), count(DISTINCT visitor)
        FROM (SELECT DISTINCT search_domain, day FROM searches) d JOIN searches s USING (search_domain)
        WHERE s.day BETWEEN d.day - 27 AND d.day
        GROUP BY ALL"""
    assert_same_rows(
        estimates.approx_rolling_reach(spark, tables).collect(),
        query_duckdb(tables, exact_sql),
    )


def test_engine_overlap_is_exact_for_small_counts(spark, tables):
    exact_sql = """
        WITH majors AS (
            SELECT search_domain AS name, list(DISTINCT visitor) AS seen FROM searches
            GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM searches)
        )
        SELECT a.name, b.name, list_unique(a.seen || b.seen), len(list_intersect(a.seen, b.seen))
        FROM majors a JOIN majors b ON a.name < b.name"""
    assert_same_rows(
        estimates.approx_engine_overlap(spark, tables).collect(),
        query_duckdb(tables, exact_sql),
    )


def test_sale_quantiles_are_within_rank_error(spark, tables):
    exact_sql = "SELECT search_domain, list_sort(list(revenue::DOUBLE)) FROM by_arrival GROUP BY ALL"
    sales_by_engine = dict(query_duckdb(tables, exact_sql))
    actual = estimates.approx_sale_quantiles(spark, tables).collect()
    assert {row.search_domain: row.sale_count for row in actual} == {
        name: len(sales) for name, sales in sales_by_engine.items()
    }
    for engine, n, *quantiles in actual:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            candidates = [
                sale
                for rank, sale in enumerate(sales_by_engine[engine], 1)
                if abs(rank - probability * n) <= 0.005 * n + 1
            ]
            assert pytest.approx(value) in candidates


def test_frequent_keywords_are_found_and_rare_ones_are_not(spark, tables):
    exact_sql = """
        SELECT date_trunc('week', day)::DATE AS week, search_keyword, sum(count(*)) OVER (PARTITION BY week), count(*)
        FROM searches WHERE day IS NOT NULL GROUP BY week, search_keyword"""
    counts = query_duckdb(tables, exact_sql)
    actual = set(
        map(tuple, estimates.approx_frequent_keywords(spark, tables).collect())
    )
    assert actual >= {row for row in counts if row[3] >= 0.002 * row[2]}
    assert actual <= {row for row in counts if row[3] >= 0.001 * row[2]}


def test_sketches_stay_within_error_bounds_at_high_cardinality(crowd):
    [top] = (
        sketches.approx_keyword_reach(crowd, SHOP_SETTINGS)
        .filter("search_keyword = 'top'")
        .collect()
    )
    [top_with_duplicates] = (
        sketches.approx_keyword_reach(crowd.union(crowd), SHOP_SETTINGS)
        .filter("search_keyword = 'top'")
        .collect()
    )
    assert (
        top_with_duplicates.visitors == top.visitors == pytest.approx(37_500, rel=0.05)
    )

    [overlap] = sketches.approx_engine_overlap(crowd, SHOP_SETTINGS).collect()
    assert overlap.either_visitors == pytest.approx(150_000, rel=0.05)
    assert overlap.shared_visitors == pytest.approx(50_000, abs=0.015 * 150_000)

    reach = sketches.reach_between(
        sketches.daily_reach_summaries(crowd, SHOP_SETTINGS),
        date(2025, 3, 1),
        date(2025, 3, 4),
    )
    assert [row.visitors for row in reach.collect()] == pytest.approx(
        [100_000] * 2, rel=0.05
    )

    keyword_counts = dict(
        sketches.approx_frequent_keywords(crowd, SHOP_SETTINGS)
        .select("search_keyword", "searches")
        .collect()
    )
    assert keyword_counts == pytest.approx({"top": 50_000, "frequent": 400}, abs=200)


def test_sample_includes_all_hits_of_sampled_visitors(spark, tables):
    exact_sql = """
        SELECT p.ip, p.user_agent, count(*), count(*) FILTER (p.is_sale), round(coalesce(sum(c.revenue), 0)::DOUBLE, 6)
        FROM parsed p LEFT JOIN by_arrival c USING (hit_seq) WHERE p.identified GROUP BY ALL"""
    population = set(query_duckdb(tables, exact_sql))
    sample = set(map(tuple, visitors.visitor_sample(spark, tables).collect()))
    assert sample <= population
    assert (
        abs(len(sample) - len(population) / 10) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_samples_are_nested_by_rate_and_vary_by_seed(spark):
    hits = read_hits(spark, get_data_dir("sf0.001"))

    def sample_hit_seqs(rate: float, seed: int = 0) -> set[int]:
        return {row.hit_seq for row in sample_visitors(hits, rate, seed).collect()}

    assert (
        set()
        == sample_hit_seqs(0)
        < sample_hit_seqs(0.1)
        < sample_hit_seqs(0.5)
        < sample_hit_seqs(1)
    )
    assert sample_hit_seqs(0.1, seed=1) != sample_hit_seqs(0.1)


def assert_nearest(actual, texts: list[tuple[str, bool]], threshold: Fraction) -> None:
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text, _ in texts
    }
    targets = {text for text, is_target in texts if is_target and trigrams[text]}

    def jaccard_similarity(a: str, b: str) -> Fraction:
        return Fraction(len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b]))

    query_texts = [text for text, is_target in texts if not is_target]
    best_scores = {
        text: max((jaccard_similarity(text, target) for target in targets), default=0)
        for text in query_texts
    }
    expected = {
        text: float(score) for text, score in best_scores.items() if score >= threshold
    }
    assert len({text for text, _, _ in actual}) == len(actual) and all(
        score >= float(threshold) for *_, score in actual
    )
    assert sum(
        score >= expected[text] - 0.05 for text, _, score in actual
    ) >= 0.98 * len(expected)
    assert all(
        match in targets and float(jaccard_similarity(text, match)) == score
        for text, match, score in actual
    )


def test_nearest_earning_keyword_approximates_brute_force(spark, tables):
    keywords_sql = "SELECT DISTINCT search_keyword, search_keyword IN (SELECT search_keyword FROM by_arrival) FROM searches"
    assert_nearest(
        keywords.nearest_earning_keyword(spark, tables).collect(),
        query_duckdb(tables, keywords_sql),
        Fraction(3, 5),
    )


def test_nearest_by_trigrams_handles_many_near_duplicates_and_long_texts(spark):
    long_text = "".join(f"{number:x}🎁" for number in range(300))
    texts = [
        (f"garden hose reel near {number * 7919 % 10**6}", number % 3 == 0)
        for number in range(400)
    ]
    texts += [
        (long_text, True),
        (long_text[:700] + " x", False),
        (long_text[:300], False),
    ]
    texts += [("aaaa", True), ("aaa", False)]
    actual = nearest_by_trigrams(
        spark.createDataFrame(texts, "text STRING, is_target BOOLEAN"), Fraction(3, 5)
    )
    assert_nearest(actual.collect(), texts, Fraction(3, 5))


@pytest.mark.parametrize("tables", [*LOGS, "chained"], indirect=True)
def test_removal_effects_match_dense_solution_without_each_engine(spark, tables):
    paths_sql = """
        SELECT list(s.search_domain ORDER BY s.hit_time, s.hit_seq), j.hit_seq IS NOT NULL,
            coalesce(max(j.revenue), 0)::DOUBLE
        FROM searches s LEFT JOIN journeys j ON j.search_seq = s.hit_seq
        WHERE s.hit_time IS NOT NULL GROUP BY s.visitor, j.hit_seq"""
    rows = query_duckdb(tables, paths_sql)
    transitions = count_transitions([row[:2] for row in rows])
    start_counts = Counter(row[0][0] for row in rows)

    def compute_sales_without(engine: str | None) -> float:
        solution = solve_dense(
            [
                (src, None, False, n) if src == engine else (src, dst, goal, n)
                for src, dst, goal, n in transitions
            ]
        )
        return sum(
            count * solution.goal_chance[state] for state, count in start_counts.items()
        )

    effects = {
        engine: 1 - compute_sales_without(engine) / compute_sales_without(None)
        for engine in {transition[0] for transition in transitions}
    }
    revenue = sum(row[2] for row in rows)
    expected = [
        (engine, effect, revenue * effect / sum(effects.values()))
        for engine, effect in effects.items()
    ]
    assert_same_rows(credit.markov_engine_credit(spark, tables).collect(), expected)


@pytest.mark.parametrize("tables", [*LOGS, "chained"], indirect=True)
def test_page_sale_chance_matches_dense_solution(spark, tables):
    page_views_sql = """
        SELECT visitor, visit_no, regexp_extract(trim(page_url, $SPACE), '^[^?#]*') AS page, is_sale
        FROM visit_hits WHERE page <> '' ORDER BY step"""
    open_paths = defaultdict(list)
    converted_paths = []
    for *visit_key, page, is_sale in query_duckdb(tables, page_views_sql):
        open_paths[tuple(visit_key)].append(page)
        if is_sale:
            converted_paths.append((open_paths.pop(tuple(visit_key)), True))
    solution = solve_dense(
        count_transitions(
            [*converted_paths, *((pages, False) for pages in open_paths.values())]
        )
    )
    expected = zip(solution.index, map(int, solution.moves), solution.goal_chance)
    assert_same_rows(visitors.page_sale_chance(spark, tables).collect(), expected)
