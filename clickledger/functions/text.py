"""String expressions for trimming, tokenization, integer parsing and hashing."""

from collections.abc import Iterable

from clickledger.functions.sql import literal

# Unicode whitespace plus the separators U+001C to U+001F. Spark's built-in ``trim`` only removes ASCII spaces.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_PATTERN = r"[\p{IsWhite_Space}\x1C-\x1F]"

_STRIP_PATTERN = rf"(?s)^{SPACE_PATTERN}*+(.+)(?<!{SPACE_PATTERN})"


def escape_regex(text: str) -> str:
    """Escape text so that it matches literally in a regular expression."""
    return "".join(
        c if c.isascii() and c.isalnum() else f"\\x{{{ord(c):X}}}" for c in text
    )


def matches(value: str, pattern: str) -> str:
    """Check whether the pattern matches anywhere in the value; false for null input."""
    return f"coalesce({value} RLIKE {literal(pattern)}, false)"


def strip(value: str) -> str:
    """Trim leading and trailing whitespace, preserving nulls."""
    return f"regexp_extract({value}, {literal(_STRIP_PATTERN)})"


def has_visible_ascii_ends(name: str) -> str:
    """Check whether a column value starts and ends with visible ASCII. This is much cheaper than trimming it."""
    return f"({name} BETWEEN '!' AND '~' AND substring(CAST({name} AS BINARY), -1) BETWEEN X'21' AND X'7E')"


def strip_column(name: str) -> str:
    """Trim leading and trailing whitespace from a source column, converting null to an empty string."""
    return f"CASE WHEN {has_visible_ascii_ends(name)} THEN {name} WHEN {name} != '' THEN {strip(name)} ELSE '' END"


def words(trimmed_text: str) -> str:
    """Split an already trimmed string on runs of whitespace."""
    return f"split({trimmed_text}, {literal(SPACE_PATTERN + '+')})"


def extract_and_cast(value: str, pattern: str, sql_type: str) -> str:
    """Match the entire trimmed value and cast capture group 1 to ``sql_type``; null if the match or cast fails."""
    anchored_pattern = rf"^{SPACE_PATTERN}*+{pattern}{SPACE_PATTERN}*+\z"
    return f"try_cast(nullif(regexp_extract({value}, {literal(anchored_pattern)}), '') AS {sql_type})"


def parse_bigint(value: str) -> str:
    """Parse the trimmed value (an optional sign and ASCII digits) as a BIGINT; null if invalid or out of range."""
    return extract_and_cast(value, "([+-]?[0-9]++)", "BIGINT")


def fingerprint(columns: Iterable[str]) -> str:
    """Hash string columns with SHA-256, using length prefixes to keep field boundaries and nulls unambiguous."""
    fields = ", ".join(
        f"coalesce(concat(octet_length({name}), ':', {name}), '-')" for name in columns
    )
    return f"unhex(sha2(concat({fields}), 256))"
