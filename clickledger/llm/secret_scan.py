"""Detect and mask credentials.

A single Aho-Corasick pass finds the keywords of all rules. Each rule's regex runs only at its keyword hits, anchored
at the hit offset. A match is reported only if it meets the minimum length and its embedded checksum, if any, is valid.
No shuffle is required.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from clickledger.llm import checksums
from clickledger.llm.batches import map_slices, map_text_column
from clickledger.llm.documents import select_texts, update_texts


@dataclass(frozen=True)
class Rule:
    """Detection rule for one kind of secret. Leftmost, non-overlapping matches are found first, then validated.

    Attributes:
        kind: The name under which matches are reported.
        pattern: An ASCII regex, which sees non-ASCII characters as ``?``. The secret is the named group ``secret``
            if there is one, otherwise the full match.
        keywords: Case-insensitive prefixes. Every match starts with one of them.
        alphabet: For secrets without a keyword: every match starts with ``min_length`` of these characters.
        min_length: The minimum length of the secret, in characters.
        is_valid: An optional validator that the secret must pass.
    """

    kind: str
    pattern: str
    keywords: tuple[str, ...] = ()
    alphabet: str = ""
    min_length: int = 1
    is_valid: Callable[[str], bool] | None = None

    def __post_init__(self) -> None:
        if bool(self.keywords) == bool(self.alphabet):
            raise ValueError(f"rule {self.kind} needs either keywords or an alphabet")


# Secrets detected by pattern alone: assigned values, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<secret>[A-Za-z0-9+/_.=-]+)""",
        keywords=("password", "passwd", "secret", "token", "apikey", "api_key"),
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", keywords=("AKIA",), min_length=20),
    Rule("hex", r"[0-9a-f]+", alphabet="0123456789abcdef", min_length=24),
)

# Published credential formats, validated by checksum or internal structure.
FORMAT_RULES = (
    Rule(
        "github",
        r"gh[pousr]_[A-Za-z0-9]{36}",
        keywords=("ghp_", "gho_", "ghu_", "ghs_", "ghr_"),
        is_valid=checksums.has_crc32_suffix,
    ),
    Rule(
        "npm",
        r"npm_[A-Za-z0-9]{36}",
        keywords=("npm_",),
        is_valid=checksums.has_crc32_suffix,
    ),
    Rule(
        "age",
        r"AGE-SECRET-KEY-1[A-Z0-9]{58}",
        keywords=("AGE-SECRET-KEY-1",),
        is_valid=checksums.is_bech32,
    ),
    Rule(
        "wallet",
        r"[xyz]prv[1-9A-HJ-NP-Za-km-z]{107}",
        keywords=("xprv", "yprv", "zprv"),
        is_valid=checksums.is_base58check,
    ),
    Rule(
        "jwt",
        r"(?<![\w-])eyJ[\w-]++\.[\w-]++\.[\w-]+",
        keywords=("eyJ",),
        is_valid=checksums.has_signature_header,
    ),
    Rule(
        "private_key",
        r"-----BEGIN ((?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?)-----(?:[^-]++|-(?!----))++-----END \1-----",
        keywords=("-----BEGIN ",),
    ),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``, an array of ``(kind, start, end, match_start)``.

    ``start`` and ``end`` delimit the secret itself; ``match_start`` includes the key name of an assignment.
    Secrets are sorted by start, then rule, and secrets of different kinds may overlap. A null or empty text gives
    an empty array. Rows are scanned independently, so null ids and duplicate rows pass through.
    """
    scanner = _SecretScanner(rules)
    return map_slices(
        select_texts(docs),
        lambda batch: {
            "secrets": [scanner.secrets(text) for text in batch["text"].to_pylist()]
        },
        "doc_id BIGINT, secrets ARRAY<STRUCT<kind: STRING, start: INT, end: INT, match_start: INT>>",
    )


def mask_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "<SECRET>"
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with ``mask``.

    ``n_chars`` is updated where the text changes. All other rows, including null texts, are returned unchanged.
    """
    scanner = _SecretScanner(rules)

    def mask_text(text: str) -> str | None:
        unmasked_parts, position = [], 0
        for _, start, end, _ in scanner.secrets(text):
            if start >= position:
                unmasked_parts.append(text[position:start])
            position = max(position, end)
        return mask.join([*unmasked_parts, text[position:]]) if unmasked_parts else None

    def mask_batch(texts: pa.Array) -> list[str | None]:
        return [mask_text(text) for text in texts.to_pylist()]

    return update_texts(docs, map_text_column(mask_batch, StringType()))


class _SecretScanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self._rules = list(rules)
        self._patterns = [re.compile(rule.pattern.encode("ascii")) for rule in rules]
        self._alphabets = {
            rule_index: bytes(chr(byte) in rule.alphabet for byte in range(256))
            for rule_index, rule in enumerate(rules)
            if rule.alphabet
        }
        rules_by_keyword = defaultdict(list)
        for rule_index, rule in enumerate(rules):
            for keyword in rule.keywords:
                rules_by_keyword[keyword.lower()].append(rule_index)
        self._automaton = ahocorasick.Automaton()
        for keyword, rule_indices in rules_by_keyword.items():
            self._automaton.add_word(keyword, (len(keyword), rule_indices))
        self._automaton.make_automaton()

    def secrets(self, text: str) -> list[tuple[str, int, int, int]]:
        # Encode one byte per code point so that byte offsets equal character offsets.
        data = text.encode("ascii", "replace")
        matches = [
            secret
            for rule_index, starts in sorted(self._hits(data).items())
            for secret in self._confirm(data, rule_index, sorted(starts))
        ]
        return sorted(matches, key=lambda secret: secret[1])

    def _hits(self, data: bytes) -> dict[int, list[int]]:
        """Return the candidate match start offsets, keyed by rule index."""
        hits = defaultdict(list)
        if len(self._automaton):
            for last_offset, (length, rule_indices) in self._automaton.iter(
                data.lower().decode("ascii")
            ):
                for rule_index in rule_indices:
                    hits[rule_index].append(last_offset + 1 - length)
        # Map each character to an alphabet membership flag, so a substring search can find long runs.
        for rule_index, table in self._alphabets.items():
            flags = data.translate(table) + b"\0"
            min_run = b"\1" * self._rules[rule_index].min_length
            start = flags.find(min_run)
            while start >= 0:
                hits[rule_index].append(start)
                start = flags.find(min_run, flags.find(b"\0", start))
        return hits

    def _confirm(
        self, data: bytes, rule_index: int, starts: Iterable[int]
    ) -> Iterator[tuple[str, int, int, int]]:
        rule = self._rules[rule_index]
        pattern = self._patterns[rule_index]
        group = pattern.groupindex.get("secret", 0)
        last_match_end = 0
        for start in starts:
            if start >= last_match_end and (match := pattern.match(data, start)):
                last_match_end = match.end()
                secret = match[group].decode("ascii")
                if len(secret) >= rule.min_length and (
                    rule.is_valid is None or rule.is_valid(secret)
                ):
                    yield rule.kind, *match.span(group), start
