"""Expressions for comma-separated event codes. Codes are compared as strings: ``1``, ``01`` and ``1.0`` all differ."""

from clickledger.functions.sql import literal
from clickledger.functions.text import SPACE_PATTERN, escape_regex, matches, strip

# Event codes for the funnel steps before a purchase.
PRODUCT_VIEW_EVENT = "2"
CHECKOUT_EVENT = "11"
CART_EVENT = "12"


def parse_event_codes(event_list: str) -> str:
    """Parse an event list into an array of distinct, trimmed, non-empty codes."""
    return f"array_except(transform(split({event_list}, ','), code -> {strip('code')}), array(''))"


def has_event_code(event_list: str, code: str) -> str:
    """Check whether the event list contains ``code``; false for null input."""
    if not code or code != code.strip() or "," in code:
        return "false"
    has_exact_match = matches(
        event_list,
        rf"(?<![^,]){SPACE_PATTERN}*+{escape_regex(code)}{SPACE_PATTERN}*+(?![^,])",
    )
    return f"(contains({event_list}, {literal(code)}) AND {has_exact_match})"
