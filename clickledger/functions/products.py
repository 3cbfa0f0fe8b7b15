"""Product list parsing. Items are comma-separated ``category;product;quantity;amount;...``, with no escaping."""

from clickledger.functions.sql import literal
from clickledger.functions.text import SPACE_PATTERN, strip, parse_bigint
from clickledger.schema import MONEY_TYPE

CATEGORY, PRODUCT, QUANTITY = 1, 2, 3

_DECIMAL_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_AMOUNT_FIELD = rf"(?<![^,])(?:[^,;]*+;){{3}}{SPACE_PATTERN}*+({_DECIMAL_NUMBER}){SPACE_PATTERN}*+(?![^,;])"


def pieces(product_list: str) -> str:
    """Split a product list on commas, keeping blank items."""
    return f"split(coalesce({product_list}, ''), ',')"


def field(item: str, position: int) -> str:
    """Extract the trimmed field at a 1-based position, or an empty string if the item has too few fields."""
    return strip(f"split_part({item}, ';', {position})")


def parse_quantity(item: str) -> str:
    """Parse the item's quantity as an integer; null if invalid."""
    return parse_bigint(f"split_part({item}, ';', {QUANTITY})")


def amounts(product_list: str) -> str:
    """Extract an array of item amounts: fourth fields that are ASCII decimal numbers with magnitude below 1e18.

    Amounts are rounded half-up to six decimal places. Long numbers and those in scientific notation are range-checked
    as doubles first, to avoid expanding huge exponents. If the magnitude is exactly 1e18 as a double, the number is
    in range only if its first significant digit is 9.
    """
    magnitude = "abs(double(number))"
    as_decimal = f"try_cast(number AS {MONEY_TYPE})"
    amount_expr = f"""CASE
        WHEN length(number) <= 18 AND NOT (contains(number, 'e') OR contains(number, 'E')) THEN {as_decimal}
        WHEN {magnitude} < 1e-7 THEN CAST(0 AS {MONEY_TYPE})
        WHEN {magnitude} < 1e18 OR ({magnitude} = 1e18 AND number RLIKE '^[^1-9]*9') THEN {as_decimal}
    END"""
    raw_amounts = (
        f"regexp_extract_all(coalesce({product_list}, ''), {literal(_AMOUNT_FIELD)})"
    )
    return f"array_compact(transform({raw_amounts}, number -> {amount_expr}))"


def amount(item: str) -> str:
    """Extract the amount of a single item; null if missing or invalid."""
    return f"get({amounts(item)}, 0)"


def total(item_amounts: str) -> str:
    """Return the exact sum of an array of amounts, or 0 for an empty array."""
    return f"aggregate({item_amounts}, CAST(0 AS {MONEY_TYPE}), (so_far, part) -> so_far + part)"


def revenue(product_list: str) -> str:
    """Sum the amounts in a product list. Each amount is already a line total, so quantity is ignored."""
    return total(amounts(product_list))


def item_count(product_list: str) -> str:
    """Count the non-blank items in a product list."""
    return f"size(filter({pieces(product_list)}, item -> {strip('item')} != ''))"


def names(product_list: str) -> str:
    """Return an array of distinct, non-empty product names."""
    return f"array_except(transform({pieces(product_list)}, item -> {field('item', PRODUCT)}), array(''))"


def basket(product_list: str) -> str:
    """Return a sorted array of distinct, non-empty product names for items with a positive amount."""
    name_if_paid = f"IF({amount('item')} > 0, {field('item', PRODUCT)}, '')"
    return f"sort_array(array_except(transform({pieces(product_list)}, item -> {name_if_paid}), array('')))"
