"""Language identification using a byte-level convolutional network.

The network is trained on a bounded sample of labelled text. For prediction, each full text is split into overlapping
fixed-length windows, which are batched across documents and combined by weighted voting. Prediction needs no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from clickledger.llm.arrays import RaggedArray, sizes_to_bounds, expand
from clickledger.llm.batches import Columns, map_slices
from clickledger.llm.byte_network import PADDING, ByteNetwork
from clickledger.llm.documents import stratified_sample, to_valid_utf8, select_texts

UNDETERMINED = "und"

WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16

# Windows overlap just enough for the widest filter to cover every position in the text.
_STRIDE = WINDOW_BYTES - max(FILTER_WIDTHS) + 1
_TRAINING_BATCH = 128
_PREDICTION_BATCH = 2048
_SPACE = ord(" ")
# ASCII digits, punctuation and whitespace carry no language signal, so they are all mapped to spaces.
_BYTE_NORMALISATION_TABLE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: the language labels and the network that predicts them."""

    languages: tuple[str, ...]
    network: ByteNetwork

    def predict(self, texts: pa.Array) -> Columns:
        """Return ``lang_pred`` and ``score`` for each text. The input must not contain nulls."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        data = _to_normalised_bytes(texts)
        text_indices, window_indices = expand(
            1 + np.maximum(0, data.sizes - WINDOW_BYTES + _STRIDE - 1) // _STRIDE
        )
        starts = data.bounds[text_indices] + window_indices * _STRIDE
        ends = data.bounds[text_indices + 1]
        votes = np.zeros((len(texts), len(self.languages)))
        for batch_start in range(0, len(text_indices), _PREDICTION_BATCH):
            batch = slice(batch_start, batch_start + _PREDICTION_BATCH)
            windows = _extract_windows(data.values, starts[batch], ends[batch])
            weights = ((windows != _SPACE) & (windows != PADDING)).sum(axis=0)
            np.add.at(
                votes,
                text_indices[batch],
                self.network.probabilities(windows) * weights[:, None],
            )
        has_letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        return {
            "lang_pred": np.where(
                has_letters,
                np.array(self.languages, object)[votes.argmax(axis=1)],
                UNDETERMINED,
            ),
            "score": has_letters
            * votes.max(axis=1)
            / np.maximum(votes.sum(axis=1), 1e-9),
        }


def train_language_model(
    labelled_df: DataFrame,
    max_rows: int = 20_000,
    steps: int = 600,
    excerpt_chars: int = 512,
) -> LanguageModel:
    """Train a classifier on the ``text`` and ``lang`` columns, ignoring rows with a null language or no letters.

    The model depends on these two columns only, not on ids, row order or partitioning.

    Args:
        max_rows: The maximum number of labelled rows to use, split equally among the languages. Duplicate texts
            count once.
        steps: The number of gradient steps.
        excerpt_chars: The maximum number of characters taken from each row, starting at a pseudo-random offset in its
            text. The training sample thus has at most ``max_rows * excerpt_chars`` characters.
    """
    num_offsets = f"greatest(1, length(text) - {excerpt_chars - 1})"
    excerpts = (
        labelled_df.filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
        .selectExpr(
            "string(lang) AS lang",
            f"{to_valid_utf8('text')} AS text",
            "xxhash64(text) AS draw",
        )
        .selectExpr(
            "lang",
            "draw",
            f"substring(text, 1 + int(pmod(draw, {num_offsets})), {excerpt_chars}) AS excerpt",
        )
    )
    sample = stratified_sample(excerpts, "lang", "draw", max_rows).toArrow()
    sample = sample.sort_by([("lang", "ascending"), ("draw", "ascending")])
    languages, labels = np.unique(
        np.array(sample["lang"].to_pylist(), object), return_inverse=True
    )
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(
        FILTER_WIDTHS, FILTERS_PER_WIDTH, len(languages), rng
    )
    data = _to_normalised_bytes(sample["excerpt"].combine_chunks())
    label_bounds = np.searchsorted(labels, np.arange(len(languages) + 1))

    def sample_batch() -> tuple[np.ndarray, np.ndarray]:
        """Sample windows and labels uniformly across languages. About half are truncated to mimic short texts."""
        batch_labels = rng.integers(len(languages), size=_TRAINING_BATCH)
        rows = rng.integers(label_bounds[batch_labels], label_bounds[batch_labels + 1])
        lengths = np.minimum(
            rng.integers(6, 2 * WINDOW_BYTES, len(rows)).clip(max=WINDOW_BYTES),
            data.sizes[rows],
        )
        starts = rng.integers(data.bounds[rows], data.bounds[rows + 1] - lengths + 1)
        return _extract_windows(data.values, starts, starts + lengths), batch_labels

    if len(languages) > 1:
        network.train(sample_batch, steps)
    return LanguageModel(tuple(languages), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning ``doc_id``, ``lang_pred`` and ``score``.

    The score is the language's mean probability over the windows, weighted by their letter counts, so a mixed text
    scores roughly its main language's proportion. Ties are broken by language name. A text that is null or has no
    letters gets ``und`` and 0, as does every text if the model had no training data.
    """
    schema = "doc_id BIGINT, lang_pred STRING, score DOUBLE"
    return map_slices(
        select_texts(docs), lambda batch: model.predict(batch["text"]), schema
    )


def _to_normalised_bytes(texts: pa.Array) -> RaggedArray:
    """Encode each text's words as lowercase UTF-8, separated and surrounded by single spaces."""
    data = RaggedArray.of_bytes(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    normalised = _BYTE_NORMALISATION_TABLE[data.values]
    keep_mask = (normalised != _SPACE) | (np.roll(normalised, 1) != _SPACE)
    keep_mask[data.bounds[:-1]] = True
    return RaggedArray(normalised[keep_mask], sizes_to_bounds(keep_mask)[data.bounds])


def _extract_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), PADDING
    ).astype(np.intp)
