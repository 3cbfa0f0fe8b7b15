"""Toxic passage detection using maximal-scoring segments.

1. Score words and their stems by the log-odds of toxic versus clean text, smoothed with Dirichlet priors (Monroe,
   Colaresi and Quinn, 2008). Words without significant evidence get a slightly negative default score.
2. Find all maximal segments of a text's word scores in one linear scan (Ruzzo and Tompa, 1999).
3. Compute a length-adjusted p-value for each segment from the extreme-value distribution of segment scores in clean
   text, and sum the significant segments' normalised scores (Karlin and Altschul, 1990 and 1993).
4. Calibrate that sum to a probability with logistic regression.

The distribution and the calibration curve are fitted on out-of-fold scores. The corpus is never shuffled: both the
size-limited label sample and the model are broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from math import exp, expm1, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast
from pyspark.sql.types import DoubleType

from clickledger.functions.sql import exprs
from clickledger.llm.arrays import RaggedArray, sizes_to_bounds, hash_combine
from clickledger.llm.batches import Columns, map_slices, map_text_column
from clickledger.llm.documents import stratified_sample, select_texts
from clickledger.llm.words import Words, alphanumeric
from clickledger.plans.checkpoints import settle_sized, temporary_tables

# A word's terms are the full word and its prefixes of these lengths.
STEM_LENGTHS = (4, 5, 6)
# Terms are hashed to this many bits, which bounds the model size regardless of the vocabulary.
TERM_BITS = 26
# Minimum toxic-to-clean frequency ratio and minimum log-likelihood ratio for a term to enter the lexicon.
MIN_ODDS = 20
MIN_EVIDENCE = 10
# Maximum p-value for a reported passage, relative to clean text of the same length.
SIGNIFICANCE = 0.05

_FOLDS = 5
_CLEAN_COLUMNS = [f"clean{fold}" for fold in range(_FOLDS)]
_TOXIC_COLUMNS = [f"toxic{fold}" for fold in range(_FOLDS)]
# Word scores are fixed-point integers, so their sums are exact regardless of a text's position in its batch.
_SCORE_SCALE = 1000


@dataclass(frozen=True)
class Lexicon:
    """Toxic ``terms`` in ascending order, their ``scores``, and the default score (``ordinary``) for other words."""

    terms: np.ndarray
    scores: np.ndarray
    ordinary: int

    def segments(self, words: Words) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (first word index, last word index, score) tuples."""
        terms = _extract_terms(words)
        candidates = np.nonzero(
            np.isin(terms & 0xFFFFF, self.terms & 0xFFFFF, kind="table")
        )
        positions = np.searchsorted(self.terms, terms[candidates]).clip(
            max=len(self.terms) - 1
        )
        scores = np.full(len(words), self.ordinary)
        is_match = self.terms[positions] == terms[candidates]
        np.maximum.at(scores, candidates[1][is_match], self.scores[positions[is_match]])
        prefix_sums = sizes_to_bounds(scores)
        positive_indices = np.flatnonzero(scores > 0)
        for indices in RaggedArray.grouped(
            positive_indices, words.owners[positive_indices], len(words.counts)
        ):
            segments = maximal_segments(
                prefix_sums[indices].tolist(), prefix_sums[indices + 1].tolist()
            )
            yield [
                (indices[first], indices[last], score / _SCORE_SCALE)
                for first, last, score in segments
            ]


@dataclass(frozen=True)
class ExtremeValueLaw:
    """Null distribution of segment scores.

    Clean text of ``n`` words has about ``rate * n * exp(-decay * s)`` segments that score at least ``s``.
    """

    rate: float
    decay: float

    def surprise(self, score: float, n_words: int) -> float:
        """Normalise the score to the standard Gumbel scale."""
        return self.decay * score - log(self.rate * n_words)

    def p_value(self, score: float, n_words: int) -> float:
        """Return the probability that clean text of ``n_words`` words has a segment scoring at least ``score``."""
        return -expm1(-exp(-self.surprise(score, n_words)))

    def evidence(self, scores: Sequence[float], n_words: int) -> float:
        """Return the log-scaled sum statistic of a text's significant segments, or 0 if there are none."""
        return log(
            1
            + sum(
                self.surprise(s, n_words)
                for s in scores
                if self.p_value(s, n_words) <= SIGNIFICANCE
            )
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the null distribution of segment scores, and the logistic calibration coefficients."""

    lexicon: Lexicon
    law: ExtremeValueLaw
    intercept: float
    slope: float

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``score`` and ``passages`` for each text. ``texts`` must not contain nulls."""
        words = Words(texts.to_pylist(), alphanumeric)
        evidence, passages = [], []
        for n_words, segments in zip(
            words.counts.tolist(), self.lexicon.segments(words)
        ):
            evidence.append(
                self.law.evidence([score for _, _, score in segments], n_words)
            )
            candidates = (
                (words.starts(a), words.ends(b), s, self.law.p_value(s, n_words))
                for a, b, s in segments
            )
            passages.append(
                [passage for passage in candidates if passage[3] <= SIGNIFICANCE]
            )
        return {
            "score": _sigmoid(self.intercept + self.slope * np.array(evidence)),
            "passages": passages,
        }


@temporary_tables()
def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 100_000
) -> ToxicityModel:
    """Train a model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    Other values, nulls and labels with no matching document are ignored. Duplicate labels count once. If the labels
    carry no signal, every text scores the toxic base rate, capped below 0.5.

    Args:
        max_rows: Maximum number of labels to use, with half allocated to each class.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
    valid_labels = valid_labels.selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id", "int(toxic) AS toxic"
    )
    training = settle_sized(
        select_texts(docs)
        .join(
            broadcast(stratified_sample(valid_labels, "toxic", "doc_id", max_rows)),
            "doc_id",
        )
        .selectExpr(
            "text", "toxic", "weight", f"pmod(xxhash64(text), {_FOLDS}) AS fold"
        )
    )
    *fold_lexicons, lexicon = _fit_lexicons(training)
    oof_segments = settle_sized(_out_of_fold_segments(training, fold_lexicons))
    null_dist = _fit_extreme_value_law(oof_segments)
    return ToxicityModel(
        lexicon, null_dist, *_fit_calibration_curve(oof_segments, null_dist)
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``passages`` for every row, based only on its text.

    The score is the probability that the text is toxic. The passages are all its significant segments, in order, as
    ``(start, end, log_odds, p_value)``. A null or empty text has no passages and gets the lowest score.
    """
    passages_type = (
        "ARRAY<STRUCT<start: INT, end: INT, log_odds: DOUBLE, p_value: DOUBLE>>"
    )
    schema = f"doc_id BIGINT, score DOUBLE, passages {passages_type}"
    return map_slices(
        select_texts(docs), lambda batch: model.predict(batch["text"]), schema
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the documents that score below ``threshold``, unchanged."""
    return docs.filter(
        map_text_column(lambda texts: model.predict(texts)["score"], DoubleType())
        < threshold
    )


def maximal_segments(
    sums_before: Sequence[int], sums_after: Sequence[int]
) -> list[tuple[int, int, int]]:
    """Find all maximal segments in linear time, given the prefix sums before and after each positive score.

    Returns:
        For each segment, the indices of its first and last positive score, and its total score.
    """
    # The last field of each entry is the index of the nearest earlier segment that starts at a lower prefix sum.
    stack: list[tuple[int, int, int, int, int]] = []
    for last, (low, high) in enumerate(zip(sums_before, sums_after)):
        first, prev_index = last, len(stack) - 1
        while prev_index >= 0:
            prev_first, _, prev_low, prev_high, back_pointer = stack[prev_index]
            if prev_low < low:
                if prev_high >= high:
                    break
                first, low = prev_first, prev_low
                del stack[prev_index:]
            prev_index = back_pointer
        stack.append((first, last, low, high, prev_index))
    return [(first, last, high - low) for first, last, low, high, _ in stack]


def _extract_terms(words: Words) -> np.ndarray:
    """Return a matrix of hashed terms with one column per word."""
    hashes = [
        words.hashes,
        *(hash_combine(words.stems(length), length) for length in STEM_LENGTHS),
    ]
    return (np.stack(hashes) >> (64 - TERM_BITS)).astype(np.int64)


def _count_terms(training: DataFrame) -> DataFrame:
    """Count each ``term`` per fold into ``_CLEAN_COLUMNS`` and ``_TOXIC_COLUMNS``. Term -1 holds the word totals.

    Words in toxic text are deduplicated by context (the previous and next word). Otherwise duplicates and
    near-duplicates of one toxic text would make all its rare words look toxic.
    """

    def extract_contexts(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist(), alphanumeric)
        is_first = np.arange(len(words)) == words.bounds[words.owners]
        terms = _extract_terms(words)
        return {
            "context": np.where(
                is_first, words.shingles(2), np.roll(words.shingles(3), 1)
            ).view(np.int64),
            "terms": RaggedArray(
                terms.T.ravel(), np.arange(len(words) + 1) * len(terms)
            ).as_arrays(),
            "fold": batch["fold"].take(words.owners),
        }

    def count_clean_terms(batch: pa.RecordBatch) -> Columns:
        words = Words(batch["text"].to_pylist(), alphanumeric)
        folds = batch["fold"].to_numpy()
        term_fold_keys, counts = np.unique(
            _extract_terms(words) * _FOLDS + folds[words.owners], return_counts=True
        )
        return {
            "term": np.concatenate([term_fold_keys // _FOLDS, np.full(len(batch), -1)]),
            "fold": np.concatenate([term_fold_keys % _FOLDS, folds]),
            "clean": np.concatenate([counts, words.counts]),
        }

    toxic = (
        map_slices(
            training.filter("toxic = 1"),
            extract_contexts,
            "context BIGINT, terms ARRAY<INT>, fold INT",
        )
        .groupBy("context", "terms")
        .agg(*exprs("min(fold) AS fold"))
        .selectExpr(
            "explode(array_append(terms, -1)) AS term",
            "fold",
            "0L AS clean",
            "1L AS toxic",
        )
    )
    clean = map_slices(
        training.filter("toxic = 0"),
        count_clean_terms,
        "term INT, fold INT, clean BIGINT",
        slice_bytes=2 << 20,
    )
    sums = (
        f"sum(IF(fold = {n}, {label}, 0)) AS {label}{n}"
        for label in ("clean", "toxic")
        for n in range(_FOLDS)
    )
    return (
        toxic.union(clean.selectExpr("*", "0L AS toxic"))
        .groupBy("term")
        .agg(*exprs(*sums))
    )


def _fit_lexicons(training: DataFrame) -> list[Lexicon]:
    """Fit one lexicon per held-out fold, followed by a final lexicon on all folds."""
    counts = settle_sized(_count_terms(training))
    totals = np.array(
        counts.filter("term = -1").select(*_CLEAN_COLUMNS, *_TOXIC_COLUMNS).first()
        or [0] * 2 * _FOLDS
    ).reshape(2, -1)
    clean_words, toxic_words = totals.sum(axis=1).tolist()
    clean = " + ".join(_CLEAN_COLUMNS)
    toxic = " + ".join(_TOXIC_COLUMNS)
    scores = [
        _term_score(
            f"{toxic} - {_TOXIC_COLUMNS[fold]}",
            f"{clean} - {_CLEAN_COLUMNS[fold]}",
            toxic_words - fold_toxic,
            clean_words - fold_clean,
        )
        for fold, (fold_clean, fold_toxic) in enumerate(totals.T.tolist())
    ] + [_term_score(toxic, clean, toxic_words, clean_words)]
    scored = counts.filter("term >= 0").selectExpr(
        "term", f"posexplode(array({', '.join(scores)})) AS (lexicon, found)"
    )
    entries = (
        scored.filter("found IS NOT NULL")
        .select("lexicon", "term", "found.*")
        .toArrow()
    )
    entries = entries.sort_by([("lexicon", "ascending"), ("term", "ascending")])

    lexicons = []
    for start, end in pairwise(
        np.searchsorted(entries["lexicon"], np.arange(_FOLDS + 2)).tolist()
    ):
        terms, log_odds, excess = (
            entries[name][start:end].to_numpy()
            for name in ("term", "log_odds", "excess")
        )
        # Toxic terms' excess rate lowers the probability mass of other words. A word may count under each of its terms.
        default_score = log(1 - min(0.5, excess.sum() / (1 + len(STEM_LENGTHS))))
        lexicons.append(
            Lexicon(
                terms,
                (log_odds * _SCORE_SCALE).astype(np.int64),
                min(-1, round(default_score * _SCORE_SCALE)),
            )
        )
    return lexicons


def _term_score(
    toxic_count: str, clean_count: str, toxic_words: int, clean_words: int
) -> str:
    """Build a SQL expression for a term's log-odds and excess rate in toxic text, or null if not significant.

    The priors add one pseudo-count per term, split between the classes in proportion to their sizes.
    """
    prior = (toxic_words + 1) / (toxic_words + clean_words + 2)
    toxic = f"({toxic_count})"
    clean = f"({clean_count})"
    toxic_prior = f"{prior}D"
    clean_prior = f"{1 - prior}D"
    log_odds = f"ln(({toxic} / {toxic_prior} + 1) / ({clean} / {clean_prior} + 1))"
    log_likelihood_ratio = " + ".join(
        f"IF({count} = 0, 0, {count} * ln({count} / (({toxic} + {clean}) * {class_prior})))"
        for count, class_prior in ((toxic, toxic_prior), (clean, clean_prior))
    )
    excess = f"{toxic} / {toxic_words + 1} - {clean} / {clean_words + 1}"
    is_significant = (
        f"{log_odds} >= ln({MIN_ODDS}) AND {log_likelihood_ratio} >= {MIN_EVIDENCE}"
    )
    return f"IF({is_significant}, struct({log_odds} AS log_odds, {excess} AS excess), NULL)"


def _out_of_fold_segments(
    training: DataFrame, lexicons: Sequence[Lexicon]
) -> DataFrame:
    """Score each labelled text's segments with the lexicon fitted without its fold."""

    def score_batch(batch: pa.RecordBatch) -> Columns:
        n_words = np.zeros(len(batch), np.int64)
        scores = [[] for _ in range(len(batch))]
        for fold, lexicon in enumerate(lexicons):
            rows = np.flatnonzero(batch["fold"].to_numpy() == fold)
            words = Words(batch["text"].take(rows).to_pylist(), alphanumeric)
            n_words[rows] = words.counts
            for row, segments in zip(rows, lexicon.segments(words)):
                scores[row] = [score for _, _, score in segments]
        return {"n_words": n_words, "scores": scores}

    return map_slices(
        training,
        score_batch,
        "toxic INT, weight DOUBLE, n_words BIGINT, scores ARRAY<DOUBLE>",
        1 << 20,
    )


def _fit_extreme_value_law(oof_segments: DataFrame) -> ExtremeValueLaw:
    """Fit an exponential tail to clean-text segment scores above the minimum term score.

    One pseudo-observation with a decay of 1, the value for true log-odds, keeps the fit defined with no segments.
    """
    min_score = log(MIN_ODDS)
    excess = f"aggregate(scores, 0L, (total, score) -> total + bigint({_SCORE_SCALE} * (score - {min_score}D)))"
    n_words, n_segments, total_excess = (
        oof_segments.filter("toxic = 0")
        .selectExpr(
            *(
                f"coalesce(sum({value}), 0)"
                for value in ("n_words", "size(scores)", excess)
            )
        )
        .first()
    )
    decay = min(1.0, (n_segments + 1) / (total_excess / _SCORE_SCALE + 1))
    return ExtremeValueLaw(
        (n_segments + 1) / (n_words + 1) * exp(decay * min_score), decay
    )


def _fit_calibration_curve(
    oof_segments: DataFrame, null_dist: ExtremeValueLaw
) -> tuple[float, float]:
    """Fit a weakly regularised logistic regression on binned evidence and return its intercept and slope."""

    def compute_evidence(batch: pa.RecordBatch) -> Columns:
        return {
            "evidence": list(
                map(
                    null_dist.evidence,
                    batch["scores"].to_pylist(),
                    batch["n_words"].to_pylist(),
                )
            )
        }

    histogram = (
        map_slices(
            oof_segments, compute_evidence, "evidence DOUBLE, toxic INT, weight DOUBLE"
        )
        .groupBy(*exprs("round(evidence, 1)"), "toxic", "weight")
        .count()
    )
    evidence, toxic, weight, count = (
        np.array(sorted(histogram.collect()), float).reshape(-1, 4).T
    )
    design = np.column_stack([np.ones_like(evidence), evidence])
    weight = weight * count
    coefs = np.zeros(2)
    while True:
        fitted = _sigmoid(design @ coefs)
        gradient = design.T @ (weight * (toxic - fitted)) - 0.1 * coefs
        step = np.linalg.solve(
            design.T * (weight * fitted * (1 - fitted)) @ design + 0.1 * np.eye(2),
            gradient,
        )
        coefs += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-9:
            # Clamp so that texts without passages score below 0.5 and passages never lower the score.
            return min(-0.1, float(coefs[0])), max(0.0, float(coefs[1]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
