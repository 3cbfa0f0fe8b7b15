"""Near-duplicate detection using DartMinHash over word shingles, weighted by their frequency in each text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickledger.llm.arrays import RaggedArray, run_bounds
from clickledger.llm.bands import band_keys, min_band_count
from clickledger.llm.darts import dart_signatures
from clickledger.llm.documents import filter_kept_documents
from clickledger.llm.similarity import similarity_classes
from clickledger.llm.words import Words, lower_case


@dataclass(frozen=True)
class DartMinHash:
    """Similarity and LSH parameters for near-duplicate detection.

    Attributes:
        shingle_words: The number of words per shingle. Texts are split on whitespace, and case is ignored. A text with
            fewer words yields a single shingle containing all of them.
        threshold: The minimum weighted Jaccard similarity of a near-duplicate pair. It is verified exactly.
        rows_per_band: More rows per band give fewer false positive candidates but require more bands.
        miss_chance: The probability that a pair exactly at the threshold shares no band. The defaults give 31 bands,
            with a false negative rate below one in ten billion at similarity 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    rows_per_band: int = 6
    miss_chance: float = 1e-4

    def bags(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted shingle hashes of each text, including duplicates."""
        words = Words(texts.to_pylist(), lower_case)
        start_mask = words.followed_by(self.shingle_words - 1)
        start_mask[words.bounds[:-1][words.counts > 0]] = True
        return RaggedArray.grouped(
            words.shingles(self.shingle_words)[start_mask],
            words.owners[start_mask],
            len(texts),
        ).sorted()

    def keys(self, bags: RaggedArray) -> RaggedArray:
        """Return the LSH band keys for each bag of shingles."""
        num_bands = min_band_count(self.threshold, self.rows_per_band, self.miss_chance)
        runs = run_bounds(bags.owners, bags.values)
        distinct_shingles = RaggedArray(
            bags.values[runs[:-1]], np.searchsorted(runs, bags.bounds)
        )
        signatures = dart_signatures(
            distinct_shingles, np.diff(runs), num_bands * self.rows_per_band
        )
        return RaggedArray(
            band_keys(signatures, self.rows_per_band).ravel(),
            np.arange(len(bags) + 1) * num_bands,
        )


def near_duplicates(docs: DataFrame, method: DartMinHash = DartMinHash()) -> DataFrame:
    """Assign each row to a cluster of near-duplicates. See ``similarity_classes`` for the output.

    Null, empty and blank texts form one cluster. Repeated rows count as duplicates, of which exactly one is ``kept``.
    """
    return similarity_classes(docs, method)


def drop_near_duplicates(
    docs: DataFrame, method: DartMinHash = DartMinHash()
) -> DataFrame:
    """Return the document with the smallest id in each near-duplicate cluster, unchanged."""
    return filter_kept_documents(docs, near_duplicates(docs, method))
