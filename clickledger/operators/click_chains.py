"""Click-chain attribution, which distinguishes users who share an IP address."""

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive
from clickledger.functions.text import fingerprint, strip_column
from clickledger.operators.visits import get_timestamped_hits
from clickledger.plans.checkpoints import settle_sized
from clickledger.plans.sequences import Sequences, latest
from clickledger.schema import IS_SALE, IS_SEARCH, VISITOR_KEYS
from clickledger.settings import Settings


def click_chain_credit(hits: DataFrame, settings: Settings) -> DataFrame:
    """Attribute each timestamped sale to the root hit of its referrer chain.

    Uses pointer jumping: each iteration doubles the distance to a hit's ``ancestor``, so a chain of n clicks takes
    about log2(n) iterations. Non-sale hits are pruned once no unresolved hit points to them.
    """
    chains = settle_sized(_with_parents(hits, settings))
    while chains.filter(f"{IS_SALE} AND NOT at_root").count():
        chains = settle_sized(_jump_pointers(chains))
    return chains.filter(IS_SALE).selectExpr(
        "hit_seq", "revenue", "ancestor AS root_seq", "depth", "touch.*"
    )


def _with_parents(hits: DataFrame, settings: Settings) -> DataFrame:
    """Link each hit to the visitor's most recent earlier hit on the referring page, or to itself if there is none."""
    clicks = derive(
        get_timestamped_hits(hits, settings),
        came_from=f"IF({IS_SEARCH}, '', {strip_column('referrer')})",
        shown=strip_column("page_url"),
    )
    urls = clicks.selectExpr(
        "*", "posexplode(array(came_from, shown)) AS (is_shown, url)"
    )
    url_events = urls.filter("is_shown = 0 OR url != ''").selectExpr(
        f"{fingerprint([*VISITOR_KEYS, 'url'])} AS visitor_url",
        "hit_time",
        "hit_seq",
        "is_shown",
        "revenue",
        f"IF(is_shown = 0 AND {IS_SEARCH}, struct(search_domain, search_keyword), NULL) AS touch",
    )
    return (
        Sequences.of(url_events, ["visitor_url"], ["hit_time", "hit_seq", "is_shown"])
        .scan(parent=latest("IF(is_shown = 1, hit_seq, NULL)"))
        .rows.filter("is_shown = 0")
        .selectExpr(
            "hit_seq",
            "revenue",
            "coalesce(parent, hit_seq) AS ancestor",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS at_root",
            "touch",
        )
    )


def _jump_pointers(chains: DataFrame) -> DataFrame:
    """Prune hits that are no longer needed and point the rest at their ancestor's ancestor."""
    ancestor_ids = (
        chains.filter("NOT at_root").selectExpr("ancestor AS hit_seq").distinct()
    )
    active = (
        chains.filter(f"NOT {IS_SALE}")
        .join(ancestor_ids, "hit_seq", "left_semi")
        .unionByName(chains.filter(IS_SALE))
    )
    ancestor_lookup = chains.selectExpr(
        "hit_seq AS ancestor", "struct(ancestor, depth, at_root, touch) AS onward"
    )
    return active.join(ancestor_lookup, "ancestor", "left").selectExpr(
        "hit_seq",
        "revenue",
        "IF(at_root, ancestor, onward.ancestor) AS ancestor",
        "IF(at_root, depth, depth + onward.depth) AS depth",
        "at_root OR onward.at_root AS at_root",
        "IF(at_root, touch, onward.touch) AS touch",
    )
