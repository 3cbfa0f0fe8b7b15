import re

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.llm.words import Words, alphanumeric, as_written

TEXTS = st.lists(st.text("ab Aé\n .1😀\x00", max_size=30), max_size=5)


@settings(deadline=None)
@given(TEXTS)
def test_word_offsets_match_str_split_and_hashes_are_unique_per_word(texts):
    words = Words(texts, as_written)
    indices = np.arange(len(words))
    actual = [
        texts[text_idx][start:end]
        for text_idx, start, end in zip(
            words.owners, words.starts(indices), words.ends(indices)
        )
    ]
    assert actual == [word for text in texts for word in text.split()]
    assert (
        len(set(zip(actual, words.hashes)))
        == len(set(actual))
        == len(set(words.hashes))
    )


@settings(deadline=None)
@given(TEXTS)
def test_shingles_are_independent_of_batching_case_and_punctuation(texts):
    normalized_texts = [
        " ".join(re.findall(r"[^\W_]+", text.lower())) for text in texts
    ]
    expected = [
        shingle
        for text in normalized_texts
        for shingle in Words([text], alphanumeric).shingles(3)
    ]
    assert Words(texts, alphanumeric).shingles(3).tolist() == expected


def test_stem_hash_matches_hash_of_equivalent_word():
    assert (
        Words(["walking on"], as_written).stems(4).tolist()
        == Words(["walk on"], as_written).hashes.tolist()
    )
