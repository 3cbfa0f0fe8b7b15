"""Lenient URL parsing.

Referrers can contain unencoded spaces, unescaped percent signs and duplicate parameter names. ``parse_url``,
``url_decode`` and ``str_to_map`` raise or return null on these, so components are extracted with regexes instead.
"""

from collections.abc import Sequence

from clickledger.functions.sql import literal
from clickledger.functions.text import (
    WHITESPACE,
    escape_regex,
    has_visible_ascii_ends,
    matches,
    strip,
    strip_column,
)

_BEFORE_AUTHORITY = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//"
_WITHOUT_BRACKETS = r"[^/?#\[\]]*+"
_WITH_BOTH_BRACKETS = r"(?=[^/?#]*\[)(?=[^/?#]*\])[^/?#]*+"
_AUTHORITY = (
    rf"{_BEFORE_AUTHORITY}({_WITHOUT_BRACKETS}|{_WITH_BOTH_BRACKETS})(?![^/?#])"
)
_QUERY = r"^[^?#]*+\?([^#]*)"
_PARAMETER = r"(?<![^&])([^&=]*+=[^&]+)"
_UNESCAPED_PERCENT = r"%(?![0-9A-Fa-f]{2})"
_ENCODED_SURROGATE = r"(?i)%ED(?=%[AB][0-9A-F])"


def clean_url(column: str) -> str:
    """Trim a URL column and remove tabs and line breaks, as the other functions in this module expect."""
    return rf"replace(replace(replace({strip_column(column)}, '\t'), '\r'), '\n')"


def authority(url: str) -> str:
    """Extract the lowercased authority (user info, host and port); null if absent or the URL is malformed."""
    return f"nullif(lower(regexp_extract({url}, {literal(_AUTHORITY)})), '')"


def is_malformed(url: str) -> str:
    """Check whether the authority contains ``[`` or ``]`` but not both."""
    return f"({matches(url, _BEFORE_AUTHORITY)} AND NOT {matches(url, _AUTHORITY)})"


def is_internal(url_authority: str, owned_domain: str) -> str:
    """Check whether the authority contains the owned domain as a substring; null if the authority is null."""
    return f"contains({url_authority}, {literal(owned_domain)})"


def engine(url_authority: str) -> str:
    """Derive the search engine domain by removing the first ``www.`` found anywhere in the authority."""
    position = f"instr({url_authority}, 'www.')"
    return f"IF({position} > 0, overlay({url_authority}, '', {position}, 4), {url_authority})"


def page(column: str) -> str:
    """Trim a URL column and drop its query string and fragment; null if the result is empty."""
    return f"nullif(substring_index(substring_index({strip_column(column)}, '?', 1), '#', 1), '')"


def decode(encoded: str) -> str:
    """Decode ``+`` and ``%XX`` once as UTF-8. Malformed escapes are preserved and invalid bytes become U+FFFD."""
    escaped = f"regexp_replace({encoded}, {literal(_UNESCAPED_PERCENT)}, '%25')"
    # The JVM replaces an encoded surrogate with a single U+FFFD, whereas Unicode recommends one per byte.
    decoded = (
        f"url_decode(regexp_replace({escaped}, {literal(_ENCODED_SURROGATE)}, '%FF'))"
    )
    return f"IF(contains({encoded}, '%'), {decoded}, replace({encoded}, '+', ' '))"


def parameters(url: str) -> str:
    """Parse the query into decoded ``(name, value)`` pairs in URL order, keeping duplicates but not empty values."""
    name = decode("substring_index(piece, '=', 1)")
    value = decode("substring(piece, instr(piece, '=') + 1)")
    raw_params = f"regexp_extract_all(regexp_extract({url}, {literal(_QUERY)}), {literal(_PARAMETER)})"
    return f"transform({raw_params}, piece -> named_struct('name', {name}, 'value', {value}))"


def query_param_values(column: str, names: Sequence[str]) -> str:
    """Extract the trimmed values of the named query parameters in URL order; null if the URL is malformed."""
    url = clean_url(column)
    matched = f"filter({parameters(url)}, one -> array_contains(array({', '.join(map(literal, names))}), one.name))"
    return f"IF({is_malformed(url)}, NULL, transform({matched}, one -> {strip('one.value')}))"


def encoded_keyword(url: str, names: Sequence[str]) -> str:
    """Extract the URL-encoded keyword from the first of ``names`` whose first value is not blank; ``''`` if none.

    A single regex selects the value, so only that value needs decoding. Alternatives are tried in the order of
    ``names`` without backtracking: a blank value falls through to the next name, never to the same name's next value.
    """
    if not names:
        return "''"
    key_patterns = ("".join(map(_char_encodings_pattern, name)) + "=" for name in names)
    alternatives = "|".join(
        rf"(?:(?!{key_pattern}[^&#])[^&#]*+&)*+{key_pattern}"
        for key_pattern in key_patterns
    )
    blank_pattern = rf"(?![0-9A-Za-z])(?:{'|'.join(map(_char_encodings_pattern, WHITESPACE))})*+(?![^&#])"
    pattern = rf"^[^?#]*+\?(?:{alternatives})(?!{blank_pattern})([^&#]+)"
    return f"regexp_extract({url}, {literal(pattern)})"


def keyword(encoded: str) -> str:
    """Decode, trim and lowercase a column produced by ``encoded_keyword``; null if there is no keyword."""
    is_plain = f"{has_visible_ascii_ends(encoded)} AND NOT ({encoded} LIKE ANY ('+%', '%+') OR contains({encoded}, '%'))"
    return f"""lower(CASE
        WHEN {is_plain} THEN replace({encoded}, '+', ' ')
        WHEN {encoded} != '' THEN {strip(decode(encoded))}
    END)"""


def _char_encodings_pattern(character: str) -> str:
    """Build a regex that matches every representation of the character in a query string."""
    encoded_pattern = (
        "(?i:" + "".join(f"%{byte:02X}" for byte in character.encode()) + ")"
    )
    if character in "&=+#":
        return encoded_pattern
    literal_pattern = {" ": "[ +]", "%": _UNESCAPED_PERCENT}.get(
        character, escape_regex(character)
    )
    return f"(?:{literal_pattern}|{encoded_pattern})"
