"""Order deduplication: count each order once, even if its confirmation page was reloaded."""

from pyspark.sql import DataFrame

from clickledger.functions import urls
from clickledger.functions.sql import exprs
from clickledger.operators.attribution import IS_CREDITED, attribute_arrival
from clickledger.operators.hits import searches_and_sales
from clickledger.operators.report import rank_keywords
from clickledger.schema import IS_SALE, TOUCH_KEYS, VISITOR_KEYS, require_columns
from clickledger.settings import Settings


def order_ledger(hits: DataFrame, settings: Settings, order_id_param: str) -> DataFrame:
    """Return the first sale of each order, attributed in arrival order, with the count and revenue of its duplicates.

    Sales with the same ``order_id_param`` value in their page URL form one order, regardless of visitor. A sale with
    no order ID is a separate order. Partial aggregation before the shuffle avoids skew from shared placeholder IDs.
    """
    require_columns(hits.columns, "hit_seq", "page_url")
    order_id_expr = f"IF({IS_SALE}, nullif(get({urls.query_param_values('page_url', [order_id_param])}, 0), ''), NULL) AS order_id"
    sale_columns = ["day", *VISITOR_KEYS, "revenue", *TOUCH_KEYS]
    first_sale_expr = f"min(struct(hit_seq, {', '.join(sale_columns)})) AS first"
    return (
        attribute_arrival(searches_and_sales(hits, settings, "day", order_id_expr))
        .groupBy("order_id", *exprs("IF(order_id IS NULL, hit_seq, NULL) AS own_group"))
        .agg(
            *exprs(
                first_sale_expr,
                "count(*) - 1 AS repeat_count",
                "sum(revenue) AS all_revenue",
            )
        )
        .selectExpr(
            "first.hit_seq",
            "order_id",
            *(f"first.{name}" for name in sale_columns),
            "repeat_count",
            "all_revenue - first.revenue AS repeat_revenue",
        )
    )


def order_revenue_report(orders: DataFrame) -> DataFrame:
    """Build the ranked keyword report from the deduplicated orders returned by ``order_ledger``.

    ``repeat_count`` and ``repeat_revenue`` report the duplicates excluded for each keyword. Unattributed orders
    are dropped.
    """
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("revenue", "repeat_count", "repeat_revenue")
    )
    totals = (
        orders.filter(IS_CREDITED)
        .groupBy(*TOUCH_KEYS)
        .agg(*exprs("count(*) AS order_count", *sum_exprs))
    )
    return rank_keywords(totals).selectExpr(
        "report_rank",
        *TOUCH_KEYS,
        "order_count",
        "revenue",
        "repeat_count",
        "round(repeat_revenue, 2) AS repeat_revenue",
    )
