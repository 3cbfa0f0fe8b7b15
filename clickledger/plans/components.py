"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.plans.checkpoints import release_checkpoints, settle_sized


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with a representative node of its ``component``.

    Each iteration labels every node with the lowest-hashing node within two hops, then rewrites the edges to use those
    labels. This shrinks the graph by a constant factor regardless of its diameter, and collapses a star in one
    iteration. It uses only aggregations with map-side combine and joins that adaptive query execution can split, so
    high-degree nodes are not a bottleneck. Non-BIGINT nodes are first mapped to numeric IDs.
    """
    edges = settle_sized(edges.select("a", "b"))
    if edges.schema["a"].dataType.simpleString() == "bigint":
        return _contract_graph(edges)
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    # Materialize the generated IDs so they stay stable if an executor is lost.
    node_ids = settle_sized(
        nodes.selectExpr("node", "monotonically_increasing_id() AS number")
    )
    indexed_edges = edges.join(node_ids.toDF("a", "from"), "a").join(
        node_ids.toDF("b", "to"), "b"
    )
    components = _contract_graph(
        settle_sized(indexed_edges.select("from", "to").toDF("a", "b"))
    ).toDF("number", "label")
    labelled_nodes = components.join(node_ids, "number").join(
        node_ids.toDF("component", "label"), "label"
    )
    return settle_sized(labelled_nodes.select("node", "component"))


def _contract_graph(edges: DataFrame) -> DataFrame:
    label_maps = []
    while not label_maps or not edges.isEmpty():
        min_label = exprs(
            f"min_by(component, xxhash64(component, {len(label_maps)})) AS component"
        )
        endpoints = edges.selectExpr(
            "explode(array(a, b)) AS node", "array(a, b) AS ends"
        )
        neighbours = endpoints.selectExpr("node", "explode(ends) AS component")
        parents = settle_sized(neighbours.groupBy("node").agg(*min_label))
        label_maps.append(
            settle_sized(
                _relabel_nodes(neighbours, "component", parents)
                .groupBy("node")
                .agg(*min_label)
            )
        )
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "a", label_maps[-1]), "b", label_maps[-1]
        ).filter("a != b")
        edges, stale = (
            settle_sized(
                relabelled.selectExpr(
                    "least(a, b) AS a", "greatest(a, b) AS b"
                ).distinct()
            ),
            edges,
        )
        release_checkpoints(stale, parents)

    components = label_maps.pop()
    for labels in reversed(label_maps):
        components, stale = (
            settle_sized(_relabel_nodes(labels, "component", components)),
            components,
        )
        release_checkpoints(stale, labels)
    return components


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    labelled = df.join(
        labels.selectExpr(f"node AS {column}", "component AS _label"), column, "left"
    )
    return labelled.selectExpr(
        f"* EXCEPT ({column}, _label)", f"coalesce(_label, {column}) AS {column}"
    )
