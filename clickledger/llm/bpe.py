"""Byte-level BPE encoding and decoding on the SentencePiece runtime.

A ranked byte vocabulary is serialised as a SentencePiece BPE model. Each byte maps to a unique character, each
piece's score is its negated rank, and normalisation is the identity, so the runtime always merges the pair of lowest
rank, leftmost first. Texts are pre-tokenized, and each worker caches the token ids of the words it has encoded, so
only cache misses reach the runtime. Decoding maps the model's pieces back to bytes. No shuffle is required.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import batched, compress, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from clickledger.llm.arrays import RaggedArray, sizes_to_bounds
from clickledger.llm.batches import Columns, map_slices
from clickledger.llm.documents import select_texts
from clickledger.llm.memo import MemoCache

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Pre-tokenizer regex of the published byte-level vocabularies: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Byte b maps to code point _FIRST_CHARACTER + b. The code point after that range separates pre-tokens and never merges.
_FIRST_CHARACTER = 0x100
_SEPARATOR = chr(_FIRST_CHARACTER + 256)
# Each slice has a fixed overhead for encoding uncached words, and needs about 20x its size in memory.
_SLICE_BYTES = 1 << 20
_PRE_TOKENS_PER_CALL = 16


class Tokenizer:
    """A byte-level BPE tokenizer that uses ranks as token ids and has no special tokens.

    Instances cache encoded words (up to about 130 MB) and are therefore not thread-safe.

    Attributes:
        size: The vocabulary size.
        model: The serialised SentencePiece model, which is sent to tasks without any cached state.
    """

    def __init__(self, tokens: Sequence[bytes]) -> None:
        if not {bytes([byte]) for byte in range(256)} <= set(tokens):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.size = len(tokens)
        self.model = _serialise_model_proto(
            _tokens_to_strings(RaggedArray.of_bytes(pa.array(tokens, pa.binary())))
        )

    @classmethod
    def from_ranks(cls, path: str | None = None) -> Tokenizer:
        """Load a file with one base64 token and its rank per line, by default ``DEFAULT_RANKS`` in ``$TOKENIZER_DIR``."""
        fields = (
            Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
            .read_bytes()
            .split()
        )
        ranked_tokens = sorted(
            zip(
                map(int, fields[1::2]), map(base64.b64decode, fields[0::2]), strict=True
            )
        )
        if [rank for rank, _ in ranked_tokens] != list(range(len(ranked_tokens))):
            raise ValueError("the ranks must count from 0 without gaps or repeats")
        return cls([token for _, token in ranked_tokens])

    def __reduce__(self) -> tuple:
        return _deserialize_tokenizer, (self.size, self.model)

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Encode each text as a list of token ids."""
        segments, ids = self._encode_stretches(texts)
        return segments.spelled_out(ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Count the tokens in each text."""
        segments, ids = self._encode_stretches(texts)
        token_counts = ids.bounds[1:].take(segments.values) - ids.bounds.take(
            segments.values
        )
        return np.diff(sizes_to_bounds(token_counts)[segments.bounds])

    def decode(self, ids: RaggedArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        if (
            len(ids.values)
            and not 0 <= ids.values.min() <= ids.values.max() < self.size
        ):
            raise ValueError(f"token ids must lie between 0 and {self.size - 1}")
        return ids.spelled_out(self._token_bytes).as_binary()

    def pack(self, ids: RaggedArray) -> pa.Array:
        """Pack each list of token ids as little-endian uint16, or uint32 if the vocabulary size requires it."""
        return RaggedArray(ids.values.astype(self._packed_type), ids.bounds).as_binary()

    def unpack(self, packed: pa.Array) -> RaggedArray:
        """Unpack the output of ``pack`` into token ids, treating nulls as empty lists."""
        data = RaggedArray.of_bytes(packed.fill_null(b""))
        bytes_per_id = self._packed_type.itemsize
        if (data.bounds % bytes_per_id).any():
            raise ValueError(f"packed token ids must have {bytes_per_id} bytes each")
        return RaggedArray(
            data.values.view(self._packed_type), data.bounds // bytes_per_id
        )

    @property
    def _packed_type(self) -> np.dtype:
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.model)

    @cached_property
    def _pieces(self) -> list[str]:
        return self._processor.id_to_piece(list(range(self.size)))

    @cached_property
    def _ranks(self) -> dict[str, int]:
        return {piece: rank for rank, piece in enumerate(self._pieces)}

    @cached_property
    def _token_bytes(self) -> RaggedArray:
        code_points = np.frombuffer(
            "".join(self._pieces).encode("utf-16-le"), np.uint16
        )
        return RaggedArray(
            (code_points - _FIRST_CHARACTER).astype(np.uint8),
            sizes_to_bounds(list(map(len, self._pieces))),
        )

    @cached_property
    def _memo(self) -> MemoCache:
        return MemoCache(self._encode_new_stretches)

    def _encode_stretches(self, texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
        """Segment texts at pre-token boundaries; return segment indices per text and token ids per segment."""
        data = RaggedArray.of_bytes(texts)
        split_offsets = _safe_split_offsets(data)
        segment_indices, ids = self._memo.look_up(
            RaggedArray(data.values, split_offsets)
        )
        return (
            RaggedArray(segment_indices, np.searchsorted(split_offsets, data.bounds)),
            ids,
        )

    def _encode_new_stretches(self, segments: RaggedArray) -> RaggedArray:
        split_offsets = _all_split_offsets(segments)
        pre_tokens = (
            RaggedArray(segments.values, split_offsets).as_binary().dictionary_encode()
        )
        pre_token_indices = RaggedArray(
            pre_tokens.indices.to_numpy(),
            np.searchsorted(split_offsets, segments.bounds),
        )
        return pre_token_indices.spelled_out(
            self._encode_pre_tokens(pre_tokens.dictionary)
        )

    def _encode_pre_tokens(self, pre_tokens: pa.Array) -> RaggedArray:
        """Encode each pre-token. An exact vocabulary match becomes a single token, even if no merges produce it."""
        pieces = _tokens_to_strings(RaggedArray.of_bytes(pre_tokens))
        exact_match_ids = np.fromiter(
            map(self._ranks.get, pieces, repeat(-1)), np.int64, len(pieces)
        )
        unmatched_pieces = compress(pieces, (exact_match_ids < 0).tolist())
        inputs = [
            _SEPARATOR.join(batch) + _SEPARATOR
            for batch in batched(unmatched_pieces, _PRE_TOKENS_PER_CALL)
        ]
        encoded = (self._processor.encode(text, return_type="numpy") for text in inputs)
        ids = np.concatenate([np.zeros(0, np.int32), *encoded])
        separator_indices = np.flatnonzero(ids == self.size)
        lookup_table = RaggedArray(
            np.concatenate(
                [
                    np.arange(self.size, dtype=np.int32),
                    np.delete(ids, separator_indices),
                ]
            ),
            np.concatenate(
                [
                    np.arange(self.size + 1),
                    self.size + separator_indices - np.arange(len(separator_indices)),
                ]
            ),
        )
        lookup_indices = np.where(
            exact_match_ids < 0,
            self.size + np.cumsum(exact_match_ids < 0) - 1,
            exact_match_ids,
        )
        return RaggedArray(
            lookup_indices, np.arange(len(lookup_indices) + 1)
        ).spelled_out(lookup_table)


@dataclass(frozen=True)
class TokenSummary:
    """A ``function`` that derives columns from a slice's token ids and decoded bytes, and its output ``schema``."""

    function: Callable[[RaggedArray, pa.Array], Columns]
    schema: str


def encode(docs: DataFrame, tokenizer: Tokenizer, packed: bool = False) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each document. Null or empty text produces no tokens.

    Args:
        packed: Return the ids in the binary format of ``Tokenizer.pack``. Spark copies binary values in bulk, but
            arrays element by element.
    """
    to_column = tokenizer.pack if packed else RaggedArray.as_arrays
    return map_slices(
        select_texts(docs),
        lambda batch: {"ids": to_column(tokenizer.encode(batch["text"]))},
        f"doc_id BIGINT, ids {'BINARY' if packed else 'ARRAY<INT>'}",
        _SLICE_BYTES,
    )


def count_tokens(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` per document without materialising its ids. Null or empty text counts as 0."""
    return map_slices(
        select_texts(docs),
        lambda batch: {"n_tokens": tokenizer.count(batch["text"])},
        "doc_id BIGINT, n_tokens BIGINT",
        _SLICE_BYTES,
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, summary: TokenSummary | None = None
) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the ``decoded`` bytes for each row.

    The ids may be an array or packed binary. The output is valid UTF-8 if they encode a complete text. A null ``ids``
    value decodes to empty bytes, but a null or out-of-vocabulary element raises an error.

    Args:
        summary: Columns to return instead of ``ids`` and ``decoded``, which avoids sending those two back to the JVM.
    """
    is_packed = encoded_df.select("ids").dtypes[0][1] == "binary"

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        ids = (
            tokenizer.unpack(batch["ids"])
            if is_packed
            else RaggedArray.of_arrays(batch["ids"])
        )
        decoded = tokenizer.decode(ids)
        return summary.function(ids, decoded) if summary else {"decoded": decoded}

    output_schema = (
        summary.schema
        if summary
        else f"ids {'BINARY' if is_packed else 'ARRAY<INT>'}, decoded BINARY"
    )
    return map_slices(
        encoded_df.select("doc_id", "ids"),
        decode_batch,
        f"doc_id BIGINT, {output_schema}",
    )


@lru_cache(maxsize=1)
def _deserialize_tokenizer(size: int, model: bytes) -> Tokenizer:
    """Rebuild a pickled tokenizer. Each worker reuses the latest instance, and its word cache, across tasks."""
    tokenizer = Tokenizer.__new__(Tokenizer)
    tokenizer.size, tokenizer.model = size, model
    return tokenizer


def _safe_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return offsets where ``SPLIT_PATTERN`` always splits, so each side can be pre-tokenized independently.

    When followed by non-whitespace, a space starts a pre-token and a newline is a pre-token by itself. A pre-token
    also ends where an ASCII letter is followed by an ASCII non-letter.
    """
    data = texts.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[texts.bounds] = True
    # In UTF-8, the first byte of a whitespace character is <= 0x20, 0xC2, or in the range 0xE1 to 0xE3.
    maybe_whitespace = (data <= 0x20) | (data == 0xC2) | (data - 0xE1 < 3)
    is_letter = (data | 0x20) - ord("a") < 26
    precedes_non_whitespace = ~(maybe_whitespace[1:] | is_boundary[1:-1])
    is_boundary[:-2] |= (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & precedes_non_whitespace
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & precedes_non_whitespace | is_letter[
        :-1
    ] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)


def _all_split_offsets(texts: RaggedArray) -> np.ndarray:
    """Return all pre-token boundary offsets. Most segments are single words, which skip ``SPLIT_PATTERN``."""
    strings = texts.as_binary().cast(pa.large_string())
    indices_to_split = np.flatnonzero(
        ~pc.match_substring_regex(strings, r"^ ?\p{L}+$").to_numpy(zero_copy_only=False)
    )
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[texts.bounds] = True
    for offset, text in zip(
        texts.bounds[indices_to_split].tolist(),
        strings.take(indices_to_split).to_pylist(),
    ):
        for pre_token in pre_tokenize(text):
            is_boundary[offset] = True
            offset += len(pre_token.encode())
    return np.flatnonzero(is_boundary)


def _tokens_to_strings(tokens: RaggedArray) -> list[str]:
    code_points = np.insert(
        tokens.values.astype(np.uint16) + _FIRST_CHARACTER,
        tokens.bounds[1:],
        ord(_SEPARATOR),
    )
    return code_points.tobytes().decode("utf-16-le").split(_SEPARATOR)[:-1]


def _serialise_model_proto(pieces: Iterable[str]) -> bytes:
    """Serialise a ``ModelProto`` with the pieces, then the separator, then the ``<unk>`` piece the runtime requires.

    Field numbers and enum values follow SentencePiece's published model schema.
    """
    normal_type = 1
    unknown_type = 2
    bpe_model_type = 2
    typed_pieces = [
        *((piece, normal_type) for piece in pieces),
        (_SEPARATOR, normal_type),
        ("<unk>", unknown_type),
    ]
    entries = (
        _encode_field(1, text)
        + _encode_field(2, -float(rank))
        + _encode_field(3, piece_type)
        for rank, (text, piece_type) in enumerate(typed_pieces)
    )
    trainer_spec = _encode_field(3, bpe_model_type) + _encode_field(
        4, len(typed_pieces)
    )
    # Disable add_dummy_prefix, remove_extra_whitespaces and escape_whitespaces.
    normaliser_spec = (
        _encode_field(1, "identity")
        + _encode_field(3, False)
        + _encode_field(4, False)
        + _encode_field(5, False)
    )
    return b"".join(
        [
            *(_encode_field(1, entry) for entry in entries),
            _encode_field(2, trainer_spec),
            _encode_field(3, normaliser_spec),
        ]
    )


def _encode_field(field_number: int, value: int | float | str | bytes) -> bytes:
    """Encode a single field in the Protocol Buffers wire format."""
    if isinstance(value, int):
        return _encode_varint(field_number << 3) + _encode_varint(value)
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    data = value.encode() if isinstance(value, str) else value
    return _encode_varint(field_number << 3 | 2) + _encode_varint(len(data)) + data


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
