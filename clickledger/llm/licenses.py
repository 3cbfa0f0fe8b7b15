"""Licence detection using MinHash LSH over sliding text windows, verified by exact shingle containment.

Templates are bucketed by length. For each bucket, texts are scanned in half-overlapping windows wide enough that any
occurrence fits entirely in one. That window's Jaccard similarity to the template has a known lower bound, which
determines the number of bands needed for a negligible false negative rate. Each candidate window is then verified by
the fraction of the template's shingles it contains. No shuffle is needed; the templates ship in the task closure.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm.arrays import RaggedArray, sizes_to_bounds, hash_combine
from clickledger.llm.bands import band_keys, min_band_count
from clickledger.llm.batches import Columns, map_slices
from clickledger.llm.documents import select_texts
from clickledger.llm.license_templates import LICENSE_TEMPLATES
from clickledger.llm.words import Words, alphanumeric

SHINGLE_WORDS = 3
ROWS_PER_BAND = 2
# Maximum length of an occurrence relative to its template, allowing for inserted words.
MAX_SPAN_RATIO = 1.25

_WINDOW_BATCH_SIZE = 1024


def find_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = LICENSE_TEMPLATES,
    min_containment: float = 0.8,
    false_negative_rate: float = 1e-6,
) -> DataFrame:
    """Detect licence notices, returning each row's ``doc_id``, sorted ``licenses`` and their ``matches``.

    A match is ``(license, start, end, containment)``. Among overlapping matches, the one with the highest score
    (matched minus missing shingles) is kept, with ties broken by licence name. Null or empty texts have no matches.
    Rows are scanned independently, so null ids and duplicate rows pass through.

    Args:
        templates: Template texts for each licence, each of at least three words. Case and punctuation are ignored.
        min_containment: The minimum fraction of a template's three-word shingles that a match must contain.
        false_negative_rate: The maximum probability that LSH misses an occurrence with that containment.
    """
    scanner = _LicenseScanner(templates, min_containment, false_negative_rate)
    matches_field = "matches ARRAY<STRUCT<license: STRING, start: INT, end: INT, containment: DOUBLE>>"
    matches_df = map_slices(
        select_texts(docs), scanner.scan, f"doc_id BIGINT, {matches_field}"
    )
    return matches_df.selectExpr(
        "doc_id", "sort_array(array_distinct(matches.license)) AS licenses", "matches"
    )


@dataclass(frozen=True, eq=False)
class _Template:
    license: str
    shingles: frozenset[int]
    needed: int


class _Match(NamedTuple):
    """A verified match. The best match sorts first; ``first`` and ``last`` are word indices into the whole batch."""

    misfit: int
    license: str
    extent: int
    first: int
    last: int
    containment: float


class _TemplateIndex:
    """An LSH index of the templates whose occurrences fit in windows of ``2 * stride`` shingles."""

    def __init__(
        self, stride: int, templates: list[_Template], false_negative_rate: float
    ) -> None:
        self._stride = stride
        self._needed = min(template.needed for template in templates)
        min_similarity = min(
            template.needed / (2 * stride + len(template.shingles) - template.needed)
            for template in templates
        )
        self._hashes = ROWS_PER_BAND * min_band_count(
            min_similarity, ROWS_PER_BAND, false_negative_rate
        )
        self._shingles = np.array(
            [shingle for template in templates for shingle in template.shingles],
            np.uint64,
        )
        self._index = defaultdict(list)
        for template in templates:
            for key in self._keys(np.array([list(template.shingles)], np.uint64))[
                0
            ].tolist():
                self._index[key].append(template)

    def matches(
        self, words: Words, shingles: np.ndarray, hits: np.ndarray
    ) -> Iterator[_Match]:
        """Yield verified matches. Windows with too few prefilter ``hits`` to pass verification are not hashed."""
        hits = hits[np.isin(shingles[hits], self._shingles)]
        doc_starts = words.bounds[words.owners[hits]]
        aligned_starts = doc_starts + (hits - doc_starts) // self._stride * self._stride
        starts = np.unique(
            np.concatenate(
                [aligned_starts, np.maximum(aligned_starts - self._stride, doc_starts)]
            )
        )
        ends = np.minimum(
            starts + 2 * self._stride,
            words.bounds[words.owners[starts] + 1] - SHINGLE_WORDS + 1,
        )
        candidates = np.flatnonzero(
            np.searchsorted(hits, ends) - np.searchsorted(hits, starts) >= self._needed
        )
        for batch_start in range(0, len(candidates), _WINDOW_BATCH_SIZE):
            batch = candidates[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            windows = shingles[
                np.minimum(
                    starts[batch, None] + np.arange(2 * self._stride),
                    ends[batch, None] - 1,
                )
            ]
            for start, end, keys in zip(
                starts[batch].tolist(),
                ends[batch].tolist(),
                self._keys(windows).tolist(),
            ):
                for template in {
                    template
                    for key in self._index.keys() & keys
                    for template in self._index[key]
                }:
                    yield from _verify_match(
                        template, shingles[start:end].tolist(), start
                    )

    def _keys(self, windows: np.ndarray) -> np.ndarray:
        signatures = np.full(
            (len(windows), self._hashes), np.iinfo(np.uint64).max, np.uint64
        )
        for shingles in windows.T:
            np.minimum(
                signatures,
                hash_combine(shingles[:, None], np.arange(self._hashes)),
                out=signatures,
            )
        return band_keys(signatures, ROWS_PER_BAND)


class _LicenseScanner:
    def __init__(
        self,
        templates: Mapping[str, Sequence[str]],
        min_containment: float,
        false_negative_rate: float,
    ) -> None:
        if not 0 < min_containment <= 1:
            raise ValueError("min_containment must lie in (0, 1]")
        named_texts = [
            (name, text) for name, texts in templates.items() for text in texts
        ]
        words = Words([text for _, text in named_texts], alphanumeric)
        if (words.counts < SHINGLE_WORDS).any():
            raise ValueError(f"a template needs at least {SHINGLE_WORDS} words")
        full_shingles = words.shingles(SHINGLE_WORDS)[
            words.followed_by(SHINGLE_WORDS - 1)
        ]
        by_stride = defaultdict(list)
        for (name, _), shingles in zip(
            named_texts,
            RaggedArray(
                full_shingles, sizes_to_bounds(words.counts - SHINGLE_WORDS + 1)
            ),
        ):
            distinct = frozenset(shingles.tolist())
            stride = 1 << (ceil(MAX_SPAN_RATIO * len(shingles)) - 2).bit_length()
            by_stride[stride].append(
                _Template(name, distinct, ceil(min_containment * len(distinct) - 1e-9))
            )
        self._shelves = [
            _TemplateIndex(stride, bucket, false_negative_rate)
            for stride, bucket in by_stride.items()
        ]
        self._endings = np.unique(_endings(full_shingles))

    def scan(self, batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist(), alphanumeric)
        shingles = words.shingles(SHINGLE_WORDS)
        passes_prefilter = np.isin(_endings(shingles), self._endings, kind="table")
        hits = np.flatnonzero(passes_prefilter & words.followed_by(SHINGLE_WORDS - 1))
        is_matched = np.zeros(len(words), bool)
        matches_by_doc = [[] for _ in range(len(batch))]
        for match in sorted(
            match
            for index in self._shelves
            for match in index.matches(words, shingles, hits)
        ):
            if not is_matched[match.first : match.last + 1].any():
                is_matched[match.first : match.last + 1] = True
                span = words.starts(match.first), words.ends(match.last)
                matches_by_doc[words.owners[match.first]].append(
                    (match.license, *span, match.containment)
                )
        return {
            "matches": [
                sorted(matches, key=lambda match: match[1])
                for matches in matches_by_doc
            ]
        }


def _endings(shingles: np.ndarray) -> np.ndarray:
    """Return the low 20 bits of each hash, a range small enough for a lookup table."""
    return (shingles & 0xFFFFF).astype(np.int32)


def _verify_match(
    template: _Template, window: list[int], start: int
) -> Iterator[_Match]:
    """Yield the window's shortest span covering all shingles shared with the template, if containment is sufficient."""
    positions = [
        pos for pos, shingle in enumerate(window) if shingle in template.shingles
    ]
    num_shared = len({window[pos] for pos in positions})
    if num_shared < template.needed:
        return
    last_seen, spans = {}, []
    for pos in positions:
        last_seen.pop(window[pos], None)
        last_seen[window[pos]] = pos
        if len(last_seen) == num_shared:
            first_pos = next(iter(last_seen.values()))
            spans.append(
                (pos - first_pos, start + first_pos, start + pos + SHINGLE_WORDS - 1)
            )
    num_shingles = len(template.shingles)
    yield _Match(
        num_shingles - 2 * num_shared,
        template.license,
        *min(spans),
        num_shared / num_shingles,
    )
