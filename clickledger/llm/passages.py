"""Detect passages repeated across documents using a word-level sparse suffix array.

Suffixes are sampled with minimisers: a suffix is selected when its leading words (its anchor) have the lowest hash in
a window of ``min_words`` words. Selection depends only on the window's content, so all copies of a passage select the
same suffixes, about one in sixteen.

1. Count the anchors and drop those that occur once. They cannot start a match, so this prunes most of the corpus.
2. Sort the remaining suffixes, each with enough context on both sides to cover the windows that selected it.
3. Compare adjacent suffixes on their right context. Then extend all suffixes to the left one word at a time, using
   one stable sort per step to keep them ordered, and compare again. This finds every repeated window.
4. Merge each document's windows into maximal passages.

Very frequent anchors are salted across several sort groups to limit skew. Each group emits only its first occurrence
of a window for cross-group comparison, so no group holds much more than the square root of a passage's copy count.
Anchors are compared as 64-bit hashes and single words as 32-bit hashes.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickledger.functions.sql import exprs
from clickledger.llm.arrays import RaggedArray, hash_combine, mix64, run_bounds
from clickledger.llm.batches import Columns, map_groups, map_slices
from clickledger.llm.documents import ROW_KEY, hint_large_side, select_texts_with_hash
from clickledger.llm.words import Words, as_written
from clickledger.plans.checkpoints import settle_sized

MIN_WORDS = 50
SUFFIXES_PER_SORT = 256

_DOCUMENT_FIELD = "document STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def repeated_passages(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    suffixes_per_sort: int = SUFFIXES_PER_SORT,
) -> DataFrame:
    """Find shared passages of at least ``min_words`` words and remove them from all but the first document.

    Words are split on whitespace and compared without normalisation. The first document is the one with the smallest
    id, nulls first. Repeats within one text are ignored. Rows with the same id and text count as one document and
    all get the same result. A null text is returned as an empty string.

    Args:
        suffixes_per_sort: Anchors with more suffixes than this are salted. Does not affect the result.

    Returns:
        One row per input row: ``doc_id``; the ``repeated`` spans ``(start, end)`` and their ``repeated_words`` count;
        the ``removed`` spans, which occur in an earlier document, and their ``removed_words`` count; and the ``text``
        without the removed spans.
    """
    if min_words < 2:
        raise ValueError("a passage needs at least two words")
    suffix_array = _SparseSuffixArray(
        anchor_words=max(1, min_words * 2 // 5), min_words=min_words
    )
    texts = select_texts_with_hash(docs).selectExpr(f"{ROW_KEY} AS document", "text")

    doc_anchors = settle_sized(
        map_slices(
            texts, suffix_array.anchors, f"{_DOCUMENT_FIELD}, anchors ARRAY<BIGINT>"
        )
    )
    anchors = doc_anchors.selectExpr(
        "document.*", "posexplode(anchors) AS (number, anchor)"
    )
    repeated_anchors = settle_sized(
        anchors.groupBy("anchor").count().filter("count > 1")
    )
    salt_expr = f"pmod(xxhash64(doc_id, text_hash, number), ceil(count / greatest({suffixes_per_sort}, sqrt(count))))"
    candidates = (
        anchors.join(repeated_anchors, "anchor")
        .groupBy(*exprs(f"{ROW_KEY} AS document"))
        .agg(
            *exprs(
                f"collect_set(struct(number, int(IF(count > {suffixes_per_sort}, {salt_expr}, -1)) AS sort)) AS wanted"
            )
        )
    )
    requests = settle_sized(
        candidates.selectExpr("*", "monotonically_increasing_id() AS request")
    )

    suffix_schema = f"{_DOCUMENT_FIELD}, anchor BIGINT, sort INT, place INT, least INT, most INT, flanks BINARY"
    suffixes = map_slices(
        texts.join(hint_large_side(requests), "document"),
        suffix_array.suffixes,
        suffix_schema,
        skip_repeats=["request"],
    )
    sorted_suffixes = suffixes.repartition("anchor", "sort").sortWithinPartitions(
        "anchor", "sort", "flanks"
    )
    match_schema = f"{_DOCUMENT_FIELD}, start INT, end INT, later BOOLEAN, repeated BOOLEAN, window BIGINT"
    matches = map_groups(
        sorted_suffixes, ["anchor", "sort"], suffix_array.matches, match_schema
    )

    over_clause = "OVER (PARTITION BY window, IF(window IS NULL, document, NULL))"
    is_later_expr = f"later OR min(document) {over_clause} < document"
    is_shared_expr = (
        f"max(repeated) {over_clause} OR max(document) {over_clause} > document"
    )
    matches_by_doc = (
        matches.selectExpr(
            "document",
            "start",
            "end",
            f"{is_later_expr} AS later",
            f"{is_shared_expr} AS shared",
        )
        .filter("later OR shared")
        .groupBy("document")
        .agg(*exprs("sort_array(collect_set(struct(start, end, later))) AS matches"))
    )
    span_fields = [
        f"{name}_words BIGINT, {name} ARRAY<STRUCT<start: INT, end: INT>>"
        for name in ("repeated", "removed")
    ]
    texts_with_matches = texts.join(matches_by_doc, "document", "left").select(
        "document.doc_id", "text", "matches"
    )
    return map_slices(
        texts_with_matches,
        _remove_repeated_spans,
        ", ".join(["doc_id BIGINT", *span_fields, "text STRING"]),
    )


@dataclass(frozen=True)
class _SparseSuffixArray:
    anchor_words: int
    min_words: int

    @property
    def reach(self) -> int:
        """The number of words in a window outside its anchor. Any number of them may precede the anchor."""
        return self.min_words - self.anchor_words

    def anchors(self, batch: pa.RecordBatch) -> Columns:
        """Return the anchor hashes of each text's selected suffixes, in text order."""
        words = Words(batch["text"].to_pylist(), as_written)
        anchors, positions, _, _ = self._minimisers(words)
        return {
            "anchors": RaggedArray.grouped(
                anchors, words.owners[positions], len(batch)
            ).as_arrays()
        }

    def suffixes(self, batch: pa.RecordBatch) -> Columns:
        """Extract the suffixes listed in ``wanted``. ``flanks`` holds the anchor's right context, then its left."""
        words = Words(batch["text"].to_pylist(), as_written)
        minimisers = self._minimisers(words)
        candidates = batch["wanted"].flatten()
        doc_indices = np.arange(len(batch)).repeat(
            batch["wanted"].value_lengths().to_numpy()
        )
        selected = (
            np.searchsorted(minimisers[1], words.bounds)[doc_indices]
            + candidates.field("number").to_numpy()
        )
        anchors, positions, min_left, max_left = (
            column[selected] for column in minimisers
        )

        # Zero out words outside the windows that selected this suffix, so they compress away in the shuffle.
        steps = np.arange(self.reach)
        offsets = np.concatenate([self.anchor_words + steps, steps - self.reach])
        in_window = (offsets >= -max_left[:, None]) & (
            offsets < self.min_words - min_left[:, None]
        )
        context = (
            np.maximum(words.hashes.astype(np.uint32), 1).take(
                positions[:, None] + offsets, mode="clip"
            )
            * in_window
        )
        return {
            "document": batch["document"].take(doc_indices),
            "anchor": anchors.view(np.int64),
            "sort": candidates.field("sort"),
            "place": positions - words.bounds[doc_indices],
            "least": min_left,
            "most": max_left,
            "flanks": RaggedArray(
                context.ravel(), np.arange(len(context) + 1) * len(offsets)
            ).as_binary(),
        }

    def matches(self, batch: pa.RecordBatch, bounds: np.ndarray) -> Columns:
        """Find the word spans that sorted suffixes share with suffixes from other documents.

        A span with a ``window`` hash is that window's first occurrence within one sort group of a salted anchor.
        """
        context = (
            RaggedArray.of_bytes(batch["flanks"])
            .values.view(np.uint32)
            .reshape(len(batch), -1)
        )
        words = np.roll(context, self.reach, axis=1)
        is_selected, is_repeated, is_later = self._compare(
            batch, words, np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        )
        is_representative = (
            is_selected & ~is_later & (batch["sort"].to_numpy() >= 0)[:, None]
        )

        # Merge a suffix's consecutive windows into one span when they have the same match status.
        rows, left_offsets = np.nonzero(is_repeated | is_representative)
        split_keys = np.where(is_representative[rows, left_offsets], left_offsets, -1)
        runs = run_bounds(
            rows,
            left_offsets - np.arange(len(left_offsets)),
            is_later[rows, left_offsets],
            split_keys,
        )
        rows = rows[runs[:-1]]
        min_left = left_offsets[runs[:-1]]
        max_left = left_offsets[runs[1:] - 1]
        window_hashes = batch["anchor"].to_numpy().view(np.uint64)[rows]
        for step in range(self.reach):
            window_hashes = hash_combine(
                window_hashes, words[rows, self.reach - min_left + step]
            )
        positions = batch["place"].to_numpy()[rows]
        return {
            "document": batch["document"].take(rows),
            "start": positions - max_left,
            "end": positions - min_left + self.min_words,
            "later": is_later[rows, min_left],
            "repeated": is_repeated[rows, min_left],
            "window": pa.array(
                hash_combine(window_hashes, min_left).view(np.int64),
                mask=~is_representative[rows, min_left],
            ),
        }

    def _compare(
        self, batch: pa.RecordBatch, words: np.ndarray, group_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Flag windows, by suffix and left offset, that select the suffix, occur in another document, or in an earlier one."""
        ranks = pc.rank(
            batch["document"].field("doc_id"),
            null_placement="at_start",
            tiebreaker="dense",
        ).to_numpy()
        ranks = (
            ranks << 32
            | pc.rank(
                batch["document"].field("text_hash"), tiebreaker="dense"
            ).to_numpy()
        )
        left_offsets = np.arange(self.reach + 1)
        is_selected = (left_offsets >= batch["least"].to_numpy()[:, None]) & (
            left_offsets <= batch["most"].to_numpy()[:, None]
        )
        is_repeated = np.zeros_like(is_selected)
        is_later = np.zeros_like(is_selected)
        order = np.arange(len(batch))
        for offset in left_offsets:
            windows = words[:, self.reach - offset : 2 * self.reach - offset]
            if offset:
                order = order[
                    np.argsort(group_ids << 32 | windows[order, 0], kind="stable")
                ]
            rows = order[is_selected[order, offset]]
            sorted_windows = windows[rows]
            is_run_start = np.ones(len(rows), bool)
            is_run_start[1:] = (sorted_windows[1:] != sorted_windows[:-1]).any(
                axis=1
            ) | (np.diff(group_ids[rows]) != 0)
            starts = np.flatnonzero(is_run_start)
            run_ids = np.cumsum(is_run_start) - 1
            min_rank = np.minimum.reduceat(ranks[rows], starts)[run_ids]
            max_rank = np.maximum.reduceat(ranks[rows], starts)[run_ids]
            is_repeated[rows, offset], is_later[rows, offset] = (
                min_rank != max_rank,
                min_rank != ranks[rows],
            )
        return is_selected, is_repeated, is_later

    def _minimisers(self, words: Words) -> tuple[np.ndarray, ...]:
        """Return each selected suffix's anchor hash, position, and the min and max left context length of its windows.

        Ties within a window go to the leftmost anchor.
        """
        anchors = words.shingles(self.anchor_words)
        rolling_min = mix64(anchors) << 32 | np.arange(len(words), dtype=np.uint64)
        span = 1
        while span <= self.reach:
            step = min(span, self.reach + 1 - span)
            rolling_min[:-step] = np.minimum(rolling_min[:-step], rolling_min[step:])
            span += step
        starts = np.flatnonzero(words.followed_by(self.min_words - 1))
        window_argmins = rolling_min[starts].astype(np.uint32).astype(np.int64)
        runs = run_bounds(window_argmins)
        positions = window_argmins[runs[:-1]]
        return (
            anchors[positions],
            positions,
            positions - starts[runs[1:] - 1],
            positions - starts[runs[:-1]],
        )


def _remove_repeated_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each text's sorted matches into character spans and remove those that occur in an earlier document."""
    texts = batch["text"].to_pylist()
    matches = batch["matches"]
    words = Words(
        [
            text if matched else ""
            for text, matched in zip(texts, matches.is_valid().to_pylist())
        ],
        as_written,
    )
    doc_indices = np.arange(len(batch)).repeat(
        matches.value_lengths().fill_null(0).to_numpy()
    )
    start, end, is_later = (
        field.to_numpy(zero_copy_only=False) for field in matches.flatten().flatten()
    )
    columns = {}
    for name, selector in (("repeated", slice(None)), ("removed", is_later)):
        rows = doc_indices[selector]
        starts = start[selector] + words.bounds[rows]
        ends = np.maximum.accumulate(end[selector] + words.bounds[rows])
        runs = run_bounds(rows, np.cumsum(starts > np.roll(ends, 1)))
        rows, starts, ends = rows[runs[:-1]], starts[runs[:-1]], ends[runs[1:] - 1]
        spans = np.column_stack([words.starts(starts), words.ends(ends - 1)])
        columns[name] = [
            list(map(tuple, doc_spans.tolist()))
            for doc_spans in RaggedArray.grouped(spans, rows, len(batch))
        ]
        columns[f"{name}_words"] = np.bincount(rows, ends - starts, len(batch)).astype(
            np.int64
        )
    return {**columns, "text": list(map(_remove_spans, texts, columns["removed"]))}


def _remove_spans(text: str, spans: list[tuple[int, int]]) -> str:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(text[start:end] for start, end in zip(offsets[0::2], offsets[1::2]))
