import random
import re
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from clickledger.llm import queries
from clickledger.llm.passages import repeated_passages
from tests.llm.corpora import corpus, generate_text, load_shared_documents
from tests.support import configured, get_data_dir


def find_passages_by_brute_force(texts, min_words):
    """Yield the expected rows using an inverted index of every word n-gram in every text."""
    words_by_doc = {doc_id: text.split() for doc_id, text in texts.items()}
    ngrams = {
        i: [
            tuple(words[pos : pos + min_words])
            for pos in range(len(words) - min_words + 1)
        ]
        for i, words in words_by_doc.items()
    }
    doc_ids_by_ngram = defaultdict(set)
    for doc_id, doc_ngrams in ngrams.items():
        for ngram in doc_ngrams:
            doc_ids_by_ngram[ngram].add(doc_id)

    def compute_coverage(doc_id, predicate):
        starts = [
            pos
            for pos, ngram in enumerate(ngrams[doc_id])
            if predicate(doc_ids_by_ngram[ngram])
        ]
        positions = sorted(
            {pos + offset for pos in starts for offset in range(min_words)}
        )
        runs = [
            [pos for _, pos in run]
            for _, run in groupby(enumerate(positions), lambda pair: pair[1] - pair[0])
        ]
        spans = [match.span() for match in re.finditer(r"\S+", texts[doc_id])]
        return len(positions), [(spans[run[0]][0], spans[run[-1]][1]) for run in runs]

    for doc_id, text in sorted(texts.items()):
        removed = compute_coverage(doc_id, lambda ids: min(ids) < doc_id)
        for start, end in reversed(removed[1]):
            text = text[:start] + text[end:]
        yield doc_id, *compute_coverage(
            doc_id, lambda ids: len(ids) > 1
        ), *removed, text


@pytest.mark.parametrize("min_words, suffixes_per_sort", [(2, 256), (13, 256), (13, 2)])
def test_finds_all_repeated_ngrams_with_two_word_vocabulary(
    spark, min_words, suffixes_per_sort
):
    rng = random.Random(min_words)
    texts = {
        n: " ".join(rng.choices(["é", "b"], k=rng.randrange(120))) for n in range(60)
    }
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        rows = repeated_passages(
            corpus(spark, texts.items()), min_words, suffixes_per_sort
        ).collect()
    assert sorted(rows) == list(find_passages_by_brute_force(texts, min_words))


@pytest.mark.parametrize("suffixes_per_sort", [256, 5])
def test_finds_exact_boundaries_of_excerpts_from_frequent_passage(
    spark, suffixes_per_sort
):
    rng = random.Random(3)
    passage = generate_text("hot", 130).split()
    texts = {}
    for n in range(80):
        start = rng.randrange(60)
        excerpt = rng.choice([" ", "\n", "  "]).join(
            passage[start : start + rng.choice([49, 50, 51, 70])]
        )
        texts[n] = (
            f"{generate_text(n, n % 7)} {excerpt} {generate_text(-n, n % 5 * 20)}"
        )
    texts |= {
        100: "la " * 300,
        101: "la " * 50,
        102: (generate_text("own", 60) + " ") * 3,
    }
    rows = repeated_passages(
        corpus(spark, texts.items()), suffixes_per_sort=suffixes_per_sort
    ).collect()
    assert sorted(rows) == list(find_passages_by_brute_force(texts, 50))
    assert sum(row.removed_words > 0 for row in rows) > 30


def test_duplicate_rows_count_as_one_document_and_null_id_sorts_first(spark):
    unique = generate_text(1, 60)
    shared = generate_text(2, 60)
    rows = repeated_passages(
        corpus(
            spark, [(1, unique), (1, unique), (None, shared), (2, shared), (3, None)]
        )
    ).collect()
    assert sorted(
        ((row.doc_id or 0, row.repeated_words, row.text) for row in rows)
    ) == [*((0, 60, shared), (1, 0, unique), (1, 0, unique), (2, 60, ""), (3, 0, ""))]


def test_heavily_duplicated_row_counts_as_one_document(spark):
    unique = generate_text(1, 60)
    shared = generate_text(2, 60)
    docs_df = corpus(spark, [(1, shared), *[(2, f"{unique} {shared}")] * 500])
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        rows = (
            repeated_passages(docs_df)
            .select("doc_id", "repeated_words", "text")
            .collect()
        )
    assert Counter(rows) == {(1, 60, shared): 1, (2, 60, f"{unique} "): 500}


def test_query_matches_brute_force_on_shared_documents(spark):
    texts = {
        document["doc_id"]: document["text"] for document in load_shared_documents()
    }
    assert sorted(
        queries.repeated_passages(spark, get_data_dir("sf0.01")).collect()
    ) == list(find_passages_by_brute_force(texts, 50))
