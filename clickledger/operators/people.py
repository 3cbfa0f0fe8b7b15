"""Identity resolution: link visitors transitively through shared logins."""

from pyspark.sql import DataFrame

from clickledger.functions.sql import derive, exprs
from clickledger.functions.text import strip_column
from clickledger.operators.attribution import IS_CREDITED, attribute_arrival
from clickledger.operators.hits import searches_and_sales, with_visitor
from clickledger.plans.checkpoints import materialize, settle_sized
from clickledger.plans.components import connected_components
from clickledger.schema import IS_IDENTIFIED, TOUCH_KEYS, VISITOR_KEYS
from clickledger.settings import Settings

# A visitor with more distinct logins than this is treated as a shared device and excluded from stitching.
MAX_LOGINS = 10

# Node IDs for the visitor-login graph. The length prefix keeps the concatenated IP and user agent unambiguous.
_VISITOR_NODE = "concat(length(ip), ':', ip, user_agent)"
_LOGIN_NODE = "concat('login:', login)"


def stitch_visitors(hits: DataFrame, max_logins: int = MAX_LOGINS) -> DataFrame:
    """Map each visitor to a ``person_id``, the minimum ``hit_seq`` across all of that person's hits."""
    logins = _visitor_logins(hits)
    visitors = logins.groupBy(*VISITOR_KEYS).agg(
        *exprs("min(first_seq) AS first_seq", "count(login) AS logins")
    )
    labelled_visitors = materialize(_with_person_label(visitors, logins, max_logins))
    people = labelled_visitors.groupBy("person").agg(
        *exprs("min(first_seq) AS person_id", "count(*) AS person_visitors")
    )
    return labelled_visitors.join(settle_sized(people), "person").select(
        *VISITOR_KEYS, "person_id", "person_visitors", "logins"
    )


def cross_device_revenue(
    hits: DataFrame, settings: Settings, max_logins: int = MAX_LOGINS
) -> DataFrame:
    """Compute total and cross-device keyword revenue, attributing in arrival order per person instead of per visitor."""
    logins = _visitor_logins(hits.filter("login_id != ''"))
    events = _with_person_label(searches_and_sales(hits, settings), logins, max_logins)
    person_events = events.selectExpr(
        "person", "nullif(node, person) AS device", "hit_seq", *TOUCH_KEYS, "revenue"
    )
    return (
        attribute_arrival(person_events, ["person"], search_device="device")
        .filter(IS_CREDITED)
        .groupBy(*TOUCH_KEYS)
        .agg(
            *exprs(
                "count(*) AS sale_count",
                "sum(revenue) AS revenue",
                "sum(IF(device <=> search_device, 0, revenue)) AS cross_device_revenue",
            )
        )
    )


def _visitor_logins(hits: DataFrame) -> DataFrame:
    """Return the first ``hit_seq`` per visitor and login. Hits without a login are grouped under null."""
    identified_hits = derive(
        with_visitor(hits).filter(IS_IDENTIFIED),
        login=f"nullif({strip_column('login_id')}, '')",
    )
    return materialize(
        identified_hits.groupBy(*VISITOR_KEYS, "login").agg(
            *exprs("min(hit_seq) AS first_seq")
        )
    )


def _with_person_label(df: DataFrame, logins: DataFrame, max_logins: int) -> DataFrame:
    """Add the visitor's ``node`` ID and a ``person`` label shared by all visitors in its connected component.

    Detecting a shared device takes only ``max_logins + 1`` logins, so Spark can drop the rest before the shuffle.
    """
    edges = logins.filter("login IS NOT NULL").selectExpr(
        f"{_VISITOR_NODE} AS a", f"{_LOGIN_NODE} AS b"
    )
    ranked_edges = derive(
        edges, place="row_number() OVER (PARTITION BY a ORDER BY b)"
    ).filter(f"place <= {max_logins + 1}")
    valid_edges = derive(ranked_edges, seen="count(*) OVER (PARTITION BY a)").filter(
        f"seen <= {max_logins}"
    )
    labelled = derive(df, node=_VISITOR_NODE).join(
        connected_components(valid_edges), "node", "left"
    )
    return derive(labelled, person="coalesce(component, node)").drop("component")
