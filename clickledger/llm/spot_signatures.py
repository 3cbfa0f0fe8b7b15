"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords indicate running prose, as opposed to menus and lists. Each stopword anchors a signature made of the stopword
and a short chain of the content words after it. A fingerprint is the bag (multiset) of a text's signatures, and
fingerprints are compared by Jaccard similarity. Two filters prune comparisons without losing any pair that reaches
the threshold:

- Length filtering: fingerprints are partitioned by length so that matches fall in the same or adjacent partitions.
- Prefix filtering: matching fingerprints must share one of their first few signatures in hash order.
"""

import base64
from collections.abc import Mapping
from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from clickledger.llm.arrays import RaggedArray, multisets_to_sets, hash_combine, expand
from clickledger.llm.batches import Columns, map_slices
from clickledger.llm.documents import to_valid_utf8
from clickledger.llm.similarity import similarity_classes
from clickledger.llm.words import Words, alphanumeric

# Stopwords for English, German, French and Spanish: articles, forms of "to be" and the most common linking words.
ANCHOR_WORDS = (
    *("the", "a", "an", "is", "are", "was", "be", "of", "and", "to"),
    *("der", "die", "das", "den", "dem", "ein", "eine", "ist", "und", "von"),
    *("le", "la", "les", "un", "une", "des", "du", "est", "et", "de"),
    *("el", "los", "las", "una", "del", "es", "y", "que"),
)

# After this many words without an anchor, one word in four is sampled by hash as a fallback anchor.
_ANCHOR_GAP = 16


@dataclass(frozen=True)
class SpotSigs:
    """Extract and compare SpotSigs signatures. Words are case-insensitive runs of letters and digits.

    The first word of a text is also an anchor, and long spans without stopwords get hash-sampled anchors, so that
    short texts, lists and other languages still have fingerprints.

    Attributes:
        anchor_words: The stopwords. All other words are content words.
        chain_length: The number of content words per signature, or fewer at the end of a text.
        spot_distance: The chain's stride: 1 takes every content word, 2 every second one, and so on.
        threshold: The minimum similarity for a match, strictly between 0 and 1.
    """

    anchor_words: tuple[str, ...] = ANCHOR_WORDS
    chain_length: int = 3
    spot_distance: int = 1
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1:
            raise ValueError("the threshold must lie above 0 and below 1")

    def bags(self, texts: pa.Array) -> RaggedArray:
        """Return each text's sorted signatures, including duplicates."""
        words = Words(texts.to_pylist(), alphanumeric)
        positions = np.arange(len(words))
        is_stopword = np.isin(
            words.hashes, Words(self.anchor_words, alphanumeric).hashes
        )
        is_anchor = is_stopword | (positions == words.bounds[words.owners])
        is_far_from_anchor = (
            positions - np.maximum.accumulate(positions * is_anchor) >= _ANCHOR_GAP
        )
        anchors = np.flatnonzero(
            is_anchor | is_far_from_anchor & (words.hashes & 3 == 0)
        )

        content_positions = np.append(np.flatnonzero(~is_stopword), len(words))
        content_offsets = np.cumsum(~is_stopword)[anchors]
        text_ends = words.bounds[words.owners[anchors] + 1]
        signatures = words.hashes[anchors]
        for step in range(1, self.chain_length + 1):
            chain_positions = content_positions.take(
                content_offsets + step * self.spot_distance - 1, mode="clip"
            )
            signatures = hash_combine(
                signatures,
                words.hashes.take(chain_positions, mode="clip")
                * (chain_positions < text_ends),
            )
        return RaggedArray.grouped(
            signatures, words.owners[anchors], len(texts)
        ).sorted()

    def keys(self, bags: RaggedArray) -> RaggedArray:
        """Build blocking keys by hashing each bag's prefix signatures with its length partition and the next one."""
        sets = multisets_to_sets(bags).sorted()
        relaxed_threshold = self.threshold - 1e-9
        partitions = (
            np.log(np.maximum(sets.sizes, 1)) / -log(relaxed_threshold)
        ).astype(np.int64)
        rows, positions = expand(
            np.minimum(
                sets.sizes,
                sets.sizes
                - np.ceil(relaxed_threshold * sets.sizes).astype(np.int64)
                + 1,
            )
        )
        keys = hash_combine(
            sets.values[sets.bounds[rows] + positions, None],
            partitions[rows, None] + np.arange(2),
        )
        return RaggedArray.grouped(keys.ravel(), rows.repeat(2), len(bags))

    def fingerprints(self, texts: pa.Array) -> list[bytes]:
        """Return each text's signatures, truncated to 32 bits and base64-encoded."""
        return [base64.b64encode((bag >> 32).astype(">u4")) for bag in self.bags(texts)]

    def likenesses(self, left: pa.Array, right: pa.Array) -> np.ndarray:
        """Return the Jaccard similarity of each pair of fingerprints, or 0 if it is below the threshold."""
        left = _parse_fingerprints(left)
        right = _parse_fingerprints(right)
        similarities = (left.sizes + right.sizes == 0).astype(float)
        pairs = zip(
            self.keys(left),
            self.keys(right),
            multisets_to_sets(left),
            multisets_to_sets(right),
        )
        for row, (
            left_keys,
            right_keys,
            left_signatures,
            right_signatures,
        ) in enumerate(pairs):
            if _intersection_size(left_keys, right_keys):
                overlap = _intersection_size(left_signatures, right_signatures)
                similarities[row] = overlap / (
                    len(left_signatures) + len(right_signatures) - overlap
                )
        return np.where(similarities >= self.threshold, similarities, 0)


def with_fingerprints(
    df: DataFrame,
    columns: Mapping[str, str] | None = None,
    method: SpotSigs = SpotSigs(),
) -> DataFrame:
    """Replace text columns with their fingerprints, which depend only on the text. No shuffle is required.

    A text that is null or has no words gets an empty fingerprint. All other columns pass through, except that an
    existing column with the same name as a fingerprint column is overwritten.

    Args:
        columns: Maps each text column to its fingerprint column. By default, ``text`` becomes ``fingerprint``.
    """
    columns = columns or {"text": "fingerprint"}
    output_cols = list(columns.values())
    passthrough_cols = (
        f"`{name.replace('`', '``')}`"
        for name in df.drop(*columns, *output_cols).columns
    )
    text_exprs = (
        f"{to_valid_utf8(text_col)} AS {name}" for text_col, name in columns.items()
    )
    packed = df.selectExpr(
        f"struct({', '.join(passthrough_cols)}) AS others", *text_exprs
    )

    def compute_fingerprints(batch: pa.RecordBatch) -> Columns:
        return {name: method.fingerprints(batch[name]) for name in output_cols}

    return map_slices(packed, compute_fingerprints, packed.schema.toDDL()).select(
        "others.*", *output_cols
    )


def fingerprint_similarity(
    left_col: Column | str, right_col: Column | str, method: SpotSigs = SpotSigs()
) -> Column:
    """Return the Jaccard similarity of two fingerprint columns, or 0 if it is below the method's threshold.

    Identical fingerprints score 1, even when empty. Null is treated as empty.
    """

    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        offsets = range(0, len(left) + 1, 256)
        return pa.array(
            np.concatenate(
                [
                    method.likenesses(left[i : i + 256], right[i : i + 256])
                    for i in offsets
                ]
            )
        )

    return arrow_udf(compare, "DOUBLE")(left_col, right_col)


def similar_documents(docs: DataFrame, method: SpotSigs = SpotSigs()) -> DataFrame:
    """Cluster documents by SpotSigs similarity, with no false negatives. See ``similarity_classes`` for the output.

    Texts that are null or have no words form one cluster.
    """
    return similarity_classes(docs, method)


def _parse_fingerprints(fingerprints: pa.Array) -> RaggedArray:
    data = RaggedArray.of_bytes(
        pa.array(
            map(base64.b64decode, fingerprints.fill_null("").to_pylist()),
            pa.large_binary(),
        )
    )
    return RaggedArray(data.values.view(">u4").astype(np.uint64), data.bounds // 4)


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    merged = np.sort(np.concatenate([left, right]))
    return np.count_nonzero(merged[1:] == merged[:-1])
