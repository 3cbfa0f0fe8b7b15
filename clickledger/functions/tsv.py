"""Expressions for parsing and quoting tab-separated records.

A field that starts with ``"`` is quoted: it may contain tabs and line breaks, and ``""`` is an escaped quote.
Quotes elsewhere and backslashes are treated as literal characters.
"""

from clickledger.functions.sql import literal
from clickledger.functions.text import matches

_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_FIELD = rf'"{_QUOTED_TEXT}"|[^\t]*+'

# Matches a record that ends inside a quoted field. Compatible with both Python and Java regex engines.
UNCLOSED_QUOTE_PATTERN = (
    rf'^(?:(?:"{_QUOTED_TEXT}"|(?!"))[^\t]*+\t)*+"{_QUOTED_TEXT}(?!")'
)


def split_fields(record: str) -> str:
    """Split a record into an array of unquoted fields, keeping empty ones."""
    raw_fields = f"regexp_extract_all(concat({record}, '\\t'), {literal(f'({_FIELD})' + chr(9))})"
    is_quoted = matches("field", rf'^"{_QUOTED_TEXT}"\z')
    unquoted = f"""IF({is_quoted}, replace(substring(field, 2, length(field) - 2), '""', '"'), field)"""
    return f"""IF(contains({record}, '"'), transform({raw_fields}, field -> {unquoted}), split({record}, '\\t'))"""


def ends_in_quotes(line: str, *, starts_in_quotes: bool) -> str:
    """Check whether the line ends inside an unclosed quoted field."""
    return matches(
        f"""concat('"', {line})""" if starts_in_quotes else line, UNCLOSED_QUOTE_PATTERN
    )


def quote_if_needed(value: str) -> str:
    """Format a value as a TSV field, quoting it only if it contains a tab or line break."""
    needs_quoting = matches(value, r"[\t\r\n]")
    return f"""IF({needs_quoting}, concat('"', replace({value}, '"', '""'), '"'), {value})"""
