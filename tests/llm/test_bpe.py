import base64
import hashlib
import os
import pickle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm import queries
from clickledger.llm.arrays import RaggedArray
from clickledger.llm.bpe import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    Tokenizer,
    count_tokens,
    decode,
    encode,
)
from tests.llm.corpora import EDGE_CASE_ROWS, corpus, load_shared_documents
from tests.support import get_data_dir

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]
EDGE_CASE_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r\n",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "\x00",
    "'",
    "'s",
    "'ll",
    "'RE",
]
EDGE_CASE_FRAGMENTS += [
    "the",
    "Word",
    "é",
    "12",
    "½",
    "...",
    "<unk>",
    "<|endoftext|>",
    "▁",
    "Ȁ",
    "日本",
    "😀",
    "aaaaaaa",
]
CHARACTERS = st.characters(exclude_categories=["Cs", "Cn"])


@pytest.fixture(scope="module", params=[DEFAULT_RANKS, "byte_bpe_multi_50k.tiktoken"])
def pair(request):
    return load_tokenizers(request.param)


def load_tokenizers(name):
    path = Path(os.environ["TOKENIZER_DIR"], name)
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return Tokenizer.from_ranks(str(path)), reference


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | CHARACTERS, max_size=25).map(
            "".join
        ),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_tiktoken_and_round_trip(pair, texts):
    tokenizer, reference = pair
    ids = tokenizer.encode(pa.array(texts))
    assert [token_ids.tolist() for token_ids in ids] == list(
        map(reference.encode_ordinary, texts)
    )
    assert tokenizer.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_pre_token_in_vocabulary_encodes_to_one_token_without_merge_path():
    encoded = Tokenizer([*BYTE_TOKENS, b"aa", b"xyz"]).encode(
        pa.array(["xyz", "xyzz", "aaa"])
    )
    assert [ids.tolist() for ids in encoded] == [[257], [*b"xyzz"], [256, 97]]


def test_rejects_invalid_vocabulary_and_token_ids():
    with pytest.raises(ValueError):
        Tokenizer(BYTE_TOKENS[1:])
    with pytest.raises(ValueError):
        Tokenizer(BYTE_TOKENS).decode(RaggedArray(np.array([256]), np.array([0, 1])))


def test_edge_case_texts_round_trip(spark):
    tokenizer, reference = load_tokenizers(DEFAULT_RANKS)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    docs = corpus(spark, enumerate(text for _, text in EDGE_CASE_ROWS))
    rows = sorted(decode(encode(docs, tokenizer), tokenizer).collect())
    assert [row.decoded.decode() for row in rows] == texts
    assert [row.ids for row in rows] == list(map(reference.encode_ordinary, texts))
    assert sorted(count_tokens(docs, tokenizer).collect()) == [
        (row.doc_id, len(row.ids)) for row in rows
    ]
    assert (
        decode(
            spark.sql("SELECT 1L AS doc_id, CAST(NULL AS ARRAY<INT>) AS ids"), tokenizer
        )
        .first()
        .decoded
        == b""
    )


def test_worker_reuses_cached_merges_across_tasks(monkeypatch):
    serialized = pickle.dumps(Tokenizer([*BYTE_TOKENS, b"ab", b" ab"]))
    pickle.loads(serialized).encode(pa.array([" abc abab"]))
    monkeypatch.delattr(Tokenizer, "_encode_pre_tokens")
    assert pickle.loads(serialized).encode(pa.array([" abab abc"])).values.tolist() == [
        257,
        256,
        257,
        ord("c"),
    ]


def test_packed_ids_match_tiktoken_and_round_trip(spark):
    tokenizer, reference = load_tokenizers(DEFAULT_RANKS)
    texts = [text or "" for _, text in EDGE_CASE_ROWS]
    docs = corpus(spark, enumerate(text for _, text in EDGE_CASE_ROWS))
    rows = sorted(decode(encode(docs, tokenizer, packed=True), tokenizer).collect())
    assert [np.frombuffer(row.ids, "<u2").tolist() for row in rows] == list(
        map(reference.encode_ordinary, texts)
    )
    assert [row.decoded.decode() for row in rows] == texts


def test_large_vocabulary_packs_with_wider_dtype_and_rejects_malformed_ids():
    tokenizer = Tokenizer(
        [
            *BYTE_TOKENS,
            *(first + second for first in BYTE_TOKENS for second in BYTE_TOKENS),
        ]
    )
    packed = tokenizer.pack(
        RaggedArray(np.array([65_791, 97]), np.array([0, 2]))
    ).to_pylist()
    assert tokenizer.decode(
        tokenizer.unpack(pa.array([*packed, None]))
    ).to_pylist() == [b"\xff\xffa", b""]
    with pytest.raises(ValueError):
        tokenizer.unpack(pa.array([b"ab", b"\0\0"]))


def test_query_hashes_match_reference_on_shared_documents(spark):
    _, reference = load_tokenizers(DEFAULT_RANKS)

    def build_expected_row(document):
        ids = reference.encode_ordinary(document["text"])
        texts = (" ".join(map(str, ids)), document["text"])
        return (
            document["doc_id"],
            len(ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        )

    rows = queries.token_round_trip(spark, get_data_dir("sf0.01")).collect()
    assert sorted(rows) == sorted(map(build_expected_row, load_shared_documents()))
