"""Fuzzy matching of keywords by edit distance and trigram similarity."""

from fractions import Fraction

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.operators.keywords import keyword_totals
from clickledger.plans.checkpoints import materialize, settle_sized
from clickledger.plans.components import connected_components
from clickledger.plans.sequences import (
    RunningAggregate,
    Sequences,
    following,
    highest,
    previous,
)
from clickledger.session import get_shuffle_partitions
from clickledger.settings import Settings

# Texts with a Jaccard similarity of 0.6 share a band in at least one tree, with a miss rate of about one in a million.
_NUM_TREES = 32
_ROWS_PER_BAND = 2
_TREE_DEPTH = 8


def keyword_spelling_groups(
    hits: DataFrame, settings: Settings, min_length: int = 6
) -> DataFrame:
    """Cluster keywords connected by single-character edits, labelling each cluster with its most searched spelling."""
    totals = materialize(keyword_totals(hits, settings))
    components = connected_components(
        find_one_edit_edges(totals.selectExpr("search_keyword AS text"), min_length)
    )
    labelled = totals.join(
        components.withColumnRenamed("node", "search_keyword"), "search_keyword", "left"
    )
    members = materialize(
        derive(labelled, component="coalesce(component, search_keyword)")
    )
    group_stats = members.groupBy("component").agg(
        *exprs(
            "min_by(search_keyword, struct(-searches, search_keyword)) AS group_keyword",
            "count(*) AS group_size",
            "sum(revenue) AS group_revenue",
        )
    )
    return members.join(settle_sized(group_stats), "component").select(
        "search_keyword", "searches", "group_keyword", "group_size", "group_revenue"
    )


def find_one_edit_edges(texts: DataFrame, min_length: int) -> DataFrame:
    """Return edges ``(a, b)`` connecting distinct ``text`` values at an edit distance of 1.

    Each text is indexed by itself and by its single-character deletion variants. Texts with the same variant at the
    same position differ by a substitution, and a text that equals another's variant differs from it by a deletion.
    Each text is linked to one member of its group rather than to all of them. Group size is bounded by the alphabet.
    """
    variant_expr = "IF(gap = 0, text, overlay(text, '', gap, 1))"
    deletion_index = (
        texts.filter(f"length(text) >= {min_length}")
        .repartition(get_shuffle_partitions(texts))
        .selectExpr("text", f"{_compact_key('text')} AS id")
        .selectExpr("*", "explode(sequence(0, length(text))) AS gap")
        .selectExpr("id", "gap", f"{variant_expr} AS remainder")
        .selectExpr("id", "gap", f"{_compact_key('remainder')} AS remainder")
    )
    neighbour_expr = """coalesce(
        max(IF(gap = 0, id, NULL)) OVER (PARTITION BY remainder),
        min(id) OVER (PARTITION BY remainder, gap)
    )"""
    edges = deletion_index.selectExpr("id", f"{neighbour_expr} AS partner").filter(
        "id != partner"
    )
    ids = texts.selectExpr(f"{_compact_key('text')} AS id", "text")
    return (
        edges.join(ids.toDF("id", "a"), "id")
        .join(ids.toDF("partner", "b"), "partner")
        .select("a", "b")
    )


def nearest_earning_keyword(
    hits: DataFrame, settings: Settings, threshold: Fraction = Fraction(3, 5)
) -> DataFrame:
    """Match each keyword without sales to a keyword with sales, if their trigram similarity meets ``threshold``."""
    keywords = keyword_totals(hits, settings).selectExpr(
        "search_keyword AS text", "sale_count > 0 AS is_target"
    )
    return nearest_by_trigrams(keywords, threshold).toDF(
        "search_keyword", "earning_keyword", "similarity"
    )


def nearest_by_trigrams(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Match each distinct non-target ``text`` to its approximate nearest target, with their exact Jaccard similarity.

    Targets are flagged by ``is_target``. Candidates come from an LSH forest (Bawa, Condie and Ganesan, 2005): texts
    that share a MinHash band are sorted by further hashes, so more similar texts are more likely to be adjacent. Since
    rare trigrams distinguish near-duplicates, texts are also bucketed by trigram and sorted by what follows it. Within
    a bucket, a text is compared only with the nearest target on either side and with the shortest target. This keeps
    the cost linear, but occasionally returns a slightly less similar target.
    """
    trigram_expr = (
        "shiftleft(points[place], 42) + shiftleft(points[place + 1], 21) + point"
    )
    minhash_expr = "array_min(transform(grams, gram -> hash(gram, seed)))"
    features = derive(
        texts.filter("length(text) >= 3").repartition(get_shuffle_partitions(texts)),
        points="transform(regexp_extract_all(text, '(?s).', 0), letter -> bigint(ascii(letter)))",
        grams=f"array_distinct(transform(slice(points, 3, size(points) - 2), (point, place) -> {trigram_expr}))",
        minima=f"transform(sequence(1, {_NUM_TREES * _ROWS_PER_BAND + _TREE_DEPTH}), seed -> {minhash_expr})",
    )
    features = settle_sized(
        features.selectExpr("* EXCEPT (points)", "monotonically_increasing_id() AS id")
    )
    lsh_index = features.selectExpr(
        "*",
        f"explode(sequence(1, {_NUM_TREES * _ROWS_PER_BAND}, {_ROWS_PER_BAND})) AS at",
    )
    lsh_index = derive(
        lsh_index,
        band=f"xxhash64(at, slice(minima, at, {_ROWS_PER_BAND}))",
        path=f"aggregate(slice(minima, at + {_ROWS_PER_BAND}, {_TREE_DEPTH}), 0L, (p, h) -> shiftleft(p, 8) | h & 255)",
    )
    trigram_index = derive(
        features.selectExpr("*", "posexplode(grams) AS (at, band)"),
        path="get(grams, at + 2)",
    )
    index_entries = lsh_index.unionByName(trigram_index).selectExpr(
        "id",
        "is_target",
        "size(grams) AS size",
        "band",
        "path",
        "xxhash64(text, band) AS tie",
    )
    target = "IF(is_target, struct(-size, tie, id), NULL)"
    lookups = {"before": previous(target), "after": following(target)}
    lookups |= {
        "shortest_before": highest(target),
        "shortest_after": RunningAggregate("max", target, backward=True),
    }
    candidates = (
        Sequences.of(index_entries, ["band"], ["path", "tie"])
        .scan(**lookups)
        .rows.filter("NOT is_target")
        .selectExpr(
            "id",
            "explode(array(before.id, after.id, greatest(shortest_before, shortest_after).id)) AS other",
        )
        .dropna()
        .distinct()
        .join(
            features.selectExpr("id AS other", "text AS match", "grams AS other_grams"),
            "other",
        )
        .join(features.select("id", "text", "grams"), "id")
    )
    jaccard_expr = "shared / (size(grams) + size(other_grams) - shared)"
    return (
        derive(
            candidates,
            shared="size(array_intersect(grams, other_grams))",
            similarity=jaccard_expr,
        )
        .groupBy("id", "text")
        .agg(*exprs("max(struct(similarity, match)) AS best"))
        .filter(f"best.similarity >= {threshold.numerator} / {threshold.denominator}")
        .select("text", "best.match", "best.similarity")
    )


def _compact_key(text: str) -> str:
    """Build a key expression: raw bytes for short text and SHA-256 for long text, so long keywords use linear space."""
    return f"IF(octet_length({text}) < 32, CAST({text} AS BINARY), unhex(sha2({text}, 256)))"
