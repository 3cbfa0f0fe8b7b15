"""Column names and row predicates shared across the library."""

from collections.abc import Iterable

# The columns that every hit log must have.
REQUIRED_COLUMNS = (
    "hit_time_gmt",
    "date_time",
    "user_agent",
    "ip",
    "event_list",
    "product_list",
    "referrer",
)
OPTIONAL_COLUMNS = ("page_url", "geo_region", "login_id")

VISITOR_KEYS = ("ip", "user_agent")
TOUCH_KEYS = ("search_domain", "search_keyword")
VISITOR_KEYS_DDL = "ip STRING, user_agent STRING"
TOUCH_KEYS_DDL = "search_domain STRING, search_keyword STRING"

# SQL predicates on the output of ``operators.hits.with_activity``.
IS_IDENTIFIED = "(ip != '' AND user_agent != '')"
IS_SEARCH = "(search_keyword IS NOT NULL)"
IS_SALE = "(revenue IS NOT NULL)"

MONEY_TYPE = "DECIMAL(38, 6)"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""

    def __init__(self, source: str, missing: Iterable[str]) -> None:
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks required columns: {', '.join(self.missing)}")


def require_columns(
    columns: Iterable[str], *extra_columns: str, source: str = "the hit table"
) -> None:
    """Raise ``MissingColumnsError`` if a required or extra column is missing. Names are case-sensitive."""
    missing = {*REQUIRED_COLUMNS, *extra_columns}.difference(columns)
    if missing:
        raise MissingColumnsError(source, missing)
