"""Settings for search detection, purchase detection and attribution order."""

from dataclasses import dataclass

# Query parameters that carry a search engine's keyword, in priority order, and the event code of a purchase.
SEARCH_PARAMS = ("q", "p", "query", "search", "qs", "text", "keyword")
PURCHASE_EVENT = "1"

ARRIVAL = "arrival"
EVENT_TIME = "event_time"


@dataclass(frozen=True)
class Settings:
    """Attribution settings for one site. Values are used as given, without trimming or lowercasing.

    Attributes:
        owned_domain: A referrer is internal if its lowercased URL authority contains this string.
        search_params: Query parameters to check for a keyword, in priority order.
        purchase_event: The event code that marks a hit as a purchase.
        mode: ``ARRIVAL`` attributes a sale to the last search in log order, ``EVENT_TIME`` to the last by hit time.
    """

    owned_domain: str
    search_params: tuple[str, ...] = SEARCH_PARAMS
    purchase_event: str = PURCHASE_EVENT
    mode: str = ARRIVAL

    def __post_init__(self) -> None:
        if self.mode not in (ARRIVAL, EVENT_TIME):
            raise ValueError(
                f"mode must be {ARRIVAL!r} or {EVENT_TIME!r}, not {self.mode!r}"
            )
        if isinstance(self.search_params, str):
            raise TypeError("search_params must be a sequence of names, not one string")
