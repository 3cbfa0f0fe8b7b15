"""Test model accuracy on held-out data from the shared tables, and model behaviour on small synthetic logs."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from clickledger.functions.times import DAY
from clickledger.models import forecast, searches, themes, uplift, visitors
from clickledger.queries import predictions
from clickledger.queries.predictions import CUTOFF_DAY, CUTOFF_TIME
from clickledger.queries.shop import SHOP_SETTINGS
from tests.support import (
    VERDICT_SCHEMA,
    assert_same_rows,
    get_data_dir,
    query_duckdb,
    hit,
    make_hits_df,
)


@pytest.fixture(scope="module")
def tables():
    return get_data_dir("sf0.1")


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_conversion_scores_meet_auc_and_calibration_thresholds(spark, tables):
    scored = predictions.search_conversion_model(spark, tables).toPandas()
    labels_sql = f"""
        SELECT hit_seq, hit_seq IN (SELECT search_seq FROM by_time WHERE hit_time - search_time <= {DAY})
        FROM searches WHERE hit_time >= {CUTOFF_TIME}"""
    assert_same_rows(
        zip(scored.hit_seq.tolist(), scored.converted.tolist()),
        query_duckdb(tables, labels_sql),
    )
    assert area_under_roc(scored.converted, scored.score) >= 0.62
    assert abs(scored.score.mean() - scored.converted.mean()) <= 0.05


def test_sale_value_model_outperforms_median_baseline(spark, tables):
    sales = predictions.sale_value_model(spark, tables).toPandas()
    summary_sql = f"""
        SELECT median(revenue::DOUBLE) FILTER (hit_time < {CUTOFF_TIME}), count(*) FILTER (hit_time >= {CUTOFF_TIME})
        FROM by_time"""
    [(median, held_out_count)] = query_duckdb(tables, summary_sql)
    assert len(sales) == held_out_count
    assert (
        sales.groupby(["search_domain", "search_keyword"]).predicted_revenue.nunique()
        == 1
    ).all()
    error = np.log(sales.predicted_revenue / sales.revenue).abs().mean()
    assert error <= 0.85 * np.log(median / sales.revenue).abs().mean()


def test_suggestions_outperform_best_seller_baseline(spark, tables):
    suggestions = defaultdict(dict)
    for keyword, rank, product in predictions.keyword_product_suggestions(
        spark, tables
    ).collect():
        suggestions[keyword][product] = rank
    baskets_sql = f"""
        SELECT hit_time < {CUTOFF_TIME}, search_keyword, list_distinct(list(CASE WHEN amount > 0 THEN product END))
        FROM by_time JOIN items USING (hit_seq) GROUP BY hit_seq, hit_time, search_keyword"""
    sales = query_duckdb(tables, baskets_sql)
    assert suggestions.keys() == {
        keyword for is_training, keyword, _ in sales if is_training
    }
    assert all(
        sorted(ranks.values()) == [1, 2, 3, 4, 5] for ranks in suggestions.values()
    )

    sale_counts = Counter(
        product for is_training, _, basket in sales if is_training for product in basket
    )
    best_sellers = set(
        sorted(sale_counts, key=lambda product: (-sale_counts[product], product))[:5]
    )
    held_out = [
        (keyword, set(basket))
        for is_training, keyword, basket in sales
        if not is_training and keyword in suggestions
    ]
    match_count = sum(
        not basket.isdisjoint(suggestions[keyword]) for keyword, basket in held_out
    )
    assert match_count >= 1.25 * sum(
        not basket.isdisjoint(best_sellers) for _, basket in held_out
    )


def test_detects_bots_among_held_out_visitors(spark, tables):
    scored = predictions.bot_visitor_model(spark, tables)
    labels_sql = """
        SELECT v.ip, v.user_agent, last(is_bot ORDER BY reviewed_at, review_id),
            coalesce(max(reviewed_at) >= '2025-04-08', false)
        FROM (SELECT DISTINCT ip, user_agent FROM parsed WHERE identified) v
        LEFT JOIN (FROM visitor_labels WHERE is_bot IS NOT NULL) l
            ON trim(l.ip, $SPACE) = v.ip AND trim(l.user_agent, $SPACE) = v.user_agent
        GROUP BY ALL"""
    assert_same_rows(scored.drop("score").collect(), query_duckdb(tables, labels_sql))
    held_out = scored.where("held_out").toPandas()
    assert area_under_roc(held_out.label, held_out.score) >= 0.85


def test_segments_are_compact(spark, tables):
    buyers = predictions.buyer_segments(spark, tables).toPandas()
    totals_sql = """
        SELECT ip, user_agent, count(*), count(*) FILTER (is_search), count(*) FILTER (is_sale), sum(sale_revenue)
        FROM parsed GROUP BY ALL HAVING bool_or(is_sale)"""
    assert_same_rows(
        buyers.drop(columns="segment").itertuples(index=False),
        query_duckdb(tables, totals_sql),
    )
    log_features = np.log1p(buyers[["hit_count", "searches", "sale_count", "revenue"]])
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(buyers.segment).mean()
    distances = ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.argmin(axis=1) == buyers.segment).mean() >= 0.95
    assert (
        distances[buyers.index, buyers.segment].sum()
        <= 0.42 * (scaled_features**2).sum().sum()
    )


def test_forecast_outperforms_four_week_mean_baseline(spark, tables):
    forecasts = predictions.engine_revenue_forecast(spark, tables).toPandas()
    baseline_sql = f"""
        SELECT search_domain, coalesce(sum(revenue) FILTER (day >= DATE '{CUTOFF_DAY}' - 28), 0) / 28
        FROM by_arrival WHERE day < DATE '{CUTOFF_DAY}' GROUP BY ALL"""
    baseline = dict(query_duckdb(tables, baseline_sql))
    assert Counter(forecasts.search_domain) == dict.fromkeys(baseline, 14)
    actuals_sql = f"""
        SELECT search_domain, day, sum(revenue) FROM by_arrival
        WHERE day - DATE '{CUTOFF_DAY}' BETWEEN 0 AND 13 GROUP BY ALL"""
    rows_with_revenue = (
        forecasts[forecasts.revenue > 0]
        .drop(columns="forecast")
        .itertuples(index=False)
    )
    assert_same_rows(
        rows_with_revenue,
        (row for row in query_duckdb(tables, actuals_sql) if row[0] in baseline),
    )
    error = (forecasts.forecast - forecasts.revenue).abs().sum()
    assert (
        error
        <= 0.9 * (forecasts.search_domain.map(baseline) - forecasts.revenue).abs().sum()
    )


def test_keywords_containing_a_product_type_share_its_theme(spark, tables):
    keywords = predictions.keyword_themes(spark, tables).toPandas()
    [(total_revenue,)] = query_duckdb(
        tables, "SELECT sum(revenue)::DOUBLE FROM by_arrival"
    )
    assert keywords.drop_duplicates("theme").theme_revenue.sum() == pytest.approx(
        total_revenue
    )
    for product_type in (
        "microphone",
        "toaster",
        "hose",
        "lamp",
        "hammock",
        "laptop",
        "chisel",
    ):
        matches = keywords[keywords.search_keyword.str.contains(rf"\b{product_type}\b")]
        assert (matches.theme == product_type).mean() >= 0.95
    assert keywords[keywords.search_keyword == "ok"].theme.tolist() == [None]


def generate_shopping_hits(days: int, seed: int) -> list[dict]:
    """Generate daily hits where purchase-intent searches usually convert and support searches rarely do."""
    rng = random.Random(seed)
    rows = []
    for i in range(20 * days):
        hit_time = i * DAY // 20
        keyword = rng.choice(["buy lamp", "buy sofa", "lamp manual"])
        rows.append(hit(hit_time, who=f"v{i}", search=keyword))
        if rng.random() < (0.8 if "buy" in keyword else 0.1):
            product, price = ("Sofa", 900) if "sofa" in keyword else ("Lamp", 20)
            rows.append(
                hit(
                    hit_time + 60,
                    who=f"v{i}",
                    buy=1,
                    product_list=f"Home;{product};1;{price + i % 7}",
                )
            )
    return rows


def test_hits_at_or_after_cutoff_do_not_leak_into_training(spark):
    cutoff = 6 * DAY
    rows = generate_shopping_hits(8, seed=1)
    buyer_ips = [row["ip"] for row in rows if row["referrer"]]
    cutoff_sales = [
        hit(cutoff, who=ip, buy=1, product_list="Home;Vase;1;99999") for ip in buyer_ips
    ]
    before_df = make_hits_df(spark, rows)
    after_df = make_hits_df(spark, rows + cutoff_sales)

    def run_models(hits):
        scores = searches.search_conversion_model(hits, SHOP_SETTINGS, cutoff).select(
            "hit_seq", "score"
        )
        sale_values = searches.sale_value_model(hits, SHOP_SETTINGS, cutoff).select(
            "hit_seq", "predicted_revenue"
        )
        predicted = dict(
            scores.union(sale_values).where(f"hit_seq <= {len(rows)}").collect()
        )
        return predicted, sorted(
            searches.keyword_product_suggestions(hits, SHOP_SETTINGS, cutoff).collect()
        )

    (predicted, suggestions), (predicted_after, suggestions_after) = run_models(
        before_df
    ), run_models(after_df)
    assert predicted_after == pytest.approx(predicted)
    assert suggestions_after == suggestions
    assert [row[1:] for row in suggestions if row.search_keyword == "buy sofa"] == [
        (1, "Sofa"),
        (2, "Lamp"),
    ]


def test_held_out_visitor_labels_do_not_leak_into_training(spark):
    rows = [
        hit(step * (2 if visitor_id % 2 else 9 * step), who=f"v{visitor_id}")
        for visitor_id in range(8)
        for step in range(5 + visitor_id)
    ]
    before_cutoff = datetime(2025, 4, 1)
    cutoff = datetime(2025, 4, 8)
    training_labels = [
        (visitor_id, f" v{visitor_id}", "agent", visitor_id % 2 == 1, before_cutoff)
        for visitor_id in range(6)
    ]

    def score_visitors(*extra_labels):
        labels = spark.createDataFrame(
            [*training_labels, (20, "v0", "agent", None, cutoff), *extra_labels],
            VERDICT_SCHEMA,
        )
        return (
            visitors.bot_visitor_model(
                make_hits_df(spark, rows), labels, SHOP_SETTINGS, cutoff
            )
            .orderBy("ip")
            .toPandas()
        )

    baseline = score_visitors()
    with_held_out = score_visitors(
        (21, "v7", "agent", False, before_cutoff), (22, "v7", "agent", True, cutoff)
    )
    assert with_held_out.score.tolist() == pytest.approx(baseline.score.tolist())
    assert with_held_out.held_out.tolist() == [False] * 7 + [True]
    assert with_held_out.label.tolist() == [False, True] * 3 + [None, True]
    assert with_held_out.score[7] > with_held_out.score[6]


def test_models_handle_empty_training_data(spark):
    hits = make_hits_df(
        spark, [hit(10, search="a"), hit(20, buy=5), hit(None, who=None)]
    )
    [search] = searches.search_conversion_model(hits, SHOP_SETTINGS, cutoff=0).collect()
    [sale] = searches.sale_value_model(hits, SHOP_SETTINGS, cutoff=0).collect()
    [visitor] = visitors.bot_visitor_model(
        hits, spark.createDataFrame([], VERDICT_SCHEMA), SHOP_SETTINGS, datetime.min
    ).collect()
    assert search.converted and 0 < search.score < 1 and 0 < visitor.score < 1
    assert 0 < sale.predicted_revenue < math.inf
    assert [
        row.segment for row in visitors.buyer_segments(hits, SHOP_SETTINGS).collect()
    ] == [0]
    assert searches.keyword_product_suggestions(hits, SHOP_SETTINGS, cutoff=0).isEmpty()
    assert forecast.engine_revenue_forecast(
        hits, SHOP_SETTINGS, date(1970, 1, 1)
    ).isEmpty()


def test_forecast_captures_weekly_seasonality_and_ignores_promotion_spike(spark):
    sales_by_day = {
        day: 400 if day == 17 else 80 if day % 7 == 2 else 40 for day in range(28)
    }
    rows = [
        hit(0, search="a"),
        *(
            hit(day * DAY, buy=10)
            for day, sales in sales_by_day.items()
            for _ in range(sales)
        ),
    ]
    forecasts = forecast.engine_revenue_forecast(
        make_hits_df(spark, rows), SHOP_SETTINGS, date(1970, 1, 29), days=7
    ).orderBy("day")
    assert [row.forecast for row in forecasts.collect()] == pytest.approx(
        [400, 400, 800, 400, 400, 400, 400], rel=0.05
    )


def forecast_week(spark, sales_by_day: dict[int, int], first_day: int) -> list[float]:
    rows = [
        hit(0, search="a"),
        *(
            hit(day * DAY, buy=10)
            for day, sales in sales_by_day.items()
            for _ in range(sales)
        ),
    ]
    forecasts = forecast.engine_revenue_forecast(
        make_hits_df(spark, rows),
        SHOP_SETTINGS,
        date(1970, 1, 1) + timedelta(first_day),
        7,
    )
    return [row.forecast for row in forecasts.orderBy("day").collect()]


def test_history_older_than_eight_weeks_affects_weekly_seasonality(spark):
    recent_history = {day: 60 if day % 14 == 2 else 20 for day in range(140, 196)}
    seasonal_history, flat_history = (
        {day: peak if day % 7 == 2 else 20 for day in range(140)} for peak in (60, 20)
    )
    assert forecast_week(spark, seasonal_history | recent_history, 196)[
        2
    ] == pytest.approx(600, rel=0.1)
    assert forecast_week(spark, flat_history | recent_history, 196)[2] == pytest.approx(
        200, rel=0.1
    )


def test_forecast_ignores_future_data_and_is_robust_to_outlier_date(spark):
    history = {day: 30 + day % 7 for day in range(100, 110)}
    baseline = forecast_week(spark, history, 110)
    assert forecast_week(spark, history | {110: 500, 113: 1}, 110) == baseline
    assert forecast_week(spark, history | {3: 1}, 110) == pytest.approx(
        baseline, rel=0.02
    )
    assert baseline == pytest.approx(
        [10 * (30 + day % 7) for day in range(110, 117)], rel=0.05
    )


def test_themes_group_translations_and_typos(spark):
    landing_products = {
        "kettle": "K 1",
        "buy kettle": "K 2",
        "чайник": "K 1",
        "tent": "T 1",
        "buy tent": "T 2",
        "zelt": "T 2",
    }
    rows = [
        hit(search=keyword, product_list=f"Home;{product};;")
        for keyword, product in landing_products.items()
        for _ in range(3 if keyword in ("чайник", "zelt") else 10)
    ]
    rows += [
        hit(search="???"),
        hit(search="buy kettel"),
        hit(buy=30, product_list=";;1;30"),
    ]
    actual = {
        row.search_keyword: row
        for row in themes.keyword_themes(
            make_hits_df(spark, rows), SHOP_SETTINGS
        ).collect()
    }
    assert {
        actual[keyword].theme
        for keyword in ("kettle", "buy kettle", "чайник", "buy kettel")
    } == {"kettle"}
    assert {actual[keyword].theme for keyword in ("tent", "buy tent", "zelt")} == {
        "tent"
    }
    assert (actual["чайник"].theme_revenue, actual["???"].theme) == (30, None)


def test_keyword_of_repeat_buyers_gets_little_incremental_credit(spark):
    rows = []
    for i in range(300):
        repeat_buyer, new_buyer = f"regular{i}", f"browser{i}"
        rows += [hit(day * DAY, who=repeat_buyer, buy=100) for day in (1, 2)]
        rows += [hit(day * DAY, who=new_buyer) for day in (1, 2)]
        rows += [
            hit(3 * DAY, who=repeat_buyer, search="shop", buy=100),
            hit(3 * DAY, who=new_buyer, search="deal", buy=50),
        ]
    actual = {
        row.search_keyword: row
        for row in uplift.incremental_search_credit(
            make_hits_df(spark, rows), SHOP_SETTINGS
        ).collect()
    }
    assert actual["shop"].revenue > actual["deal"].revenue
    assert actual["deal"].incremental_revenue / 300 == pytest.approx(50, abs=10)
    assert actual["shop"].incremental_revenue / 300 == pytest.approx(0, abs=10)
    assert sum(row.credited_revenue for row in actual.values()) == pytest.approx(
        300 * 150
    )


def test_keywords_without_any_effect_get_no_incremental_credit(spark):
    rng = random.Random(0)
    keywords = [None] * 400 + [f"word{n % 40} term{n // 10}" for n in range(400)]
    amounts = rng.choices([50, None], [0.05, 0.95], k=40_000)
    rows = [
        hit(who=f"v{n}", search=rng.choice(keywords), buy=amount)
        for n, amount in enumerate(amounts)
    ]
    actual = uplift.incremental_search_credit(
        make_hits_df(spark, rows), SHOP_SETTINGS
    ).toPandas()
    assert (
        abs(actual.incremental_revenue.sum())
        <= 2 * actual.total_error[0]
        <= 0.1 * float(actual.revenue.sum())
    )
    assert (actual.credited_revenue > 0).mean() <= 0.01
