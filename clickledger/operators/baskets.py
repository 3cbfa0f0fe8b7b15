"""Market basket analysis: products bought together in the same sale."""

from pyspark.sql import DataFrame

from clickledger.functions import products
from clickledger.functions.sql import exprs
from clickledger.operators.hits import purchase_hits
from clickledger.plans.checkpoints import materialize_with_metrics, settle_sized
from clickledger.session import get_shuffle_partitions
from clickledger.settings import Settings

_TILE_SIZE = 64


def products_bought_together(
    hits: DataFrame,
    settings: Settings,
    min_support_count: int = 2,
    tile: int = _TILE_SIZE,
) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_support_count`` baskets, with their lift.

    Identical baskets are deduplicated and weighted by their count, and products below the minimum support are
    pruned. Each basket is then split into tiles of ``tile`` by ``tile`` products and repartitioned across tasks.
    Pairs are partially aggregated before the shuffle, so a large basket's pairs are never all in memory at once.
    """
    baskets, metrics = materialize_with_metrics(
        purchase_hits(hits, settings, f"{products.basket('product_list')} AS basket")
        .groupBy("basket")
        .agg(*exprs("min(hit_seq) AS basket_id", "count(*) AS sales")),
        filled="coalesce(sum(IF(size(basket) > 0, sales, 0)), 0)",
    )
    items = baskets.selectExpr(
        "basket_id",
        "sales",
        "size(basket) AS basket_size",
        "explode(basket) AS product",
    )
    frequent_products = settle_sized(
        items.groupBy("product")
        .agg(*exprs("sum(sales) AS baskets"))
        .filter(f"baskets >= {min_support_count}")
    )
    pruned_baskets = (
        items.filter("basket_size > 1")
        .join(frequent_products, "product", "left_semi")
        .groupBy("basket_id", "sales")
        .agg(*exprs("sort_array(collect_list(product)) AS basket"))
    )
    tiles = (
        pruned_baskets.selectExpr(
            "*", f"explode(sequence(1, size(basket), {tile})) AS from_a"
        )
        .selectExpr("*", f"explode(sequence(from_a, size(basket), {tile})) AS from_b")
        .selectExpr(
            "sales",
            f"slice(basket, from_a, {tile}) AS side_a",
            f"slice(basket, from_b, {tile}) AS side_b",
        )
        .repartition(get_shuffle_partitions(hits))
    )
    pairs = (
        tiles.selectExpr("sales", "side_b", "explode(side_a) AS product_a")
        .selectExpr("sales", "product_a", "explode(side_b) AS product_b")
        .filter("product_a < product_b")
        .groupBy("product_a", "product_b")
        .agg(*exprs("sum(sales) AS together"))
        .filter(f"together >= {min_support_count}")
    )
    return (
        pairs.join(
            frequent_products.selectExpr("product AS product_a", "baskets AS count_a"),
            "product_a",
        )
        .join(
            frequent_products.selectExpr("product AS product_b", "baskets AS count_b"),
            "product_b",
        )
        .selectExpr(
            "product_a",
            "product_b",
            "together",
            "count_a",
            "count_b",
            f"double(together) * {metrics['filled']} / (double(count_a) * count_b) AS lift",
        )
    )
