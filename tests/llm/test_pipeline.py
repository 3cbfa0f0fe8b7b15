from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from clickledger.llm.secret_scan import find_secrets
from tests.llm.brute_force import cluster_by_brute_force, scan_full_text, shingles
from tests.llm.corpora import make_edge_case_corpus, load_shared_documents
from tests.support import get_data_dir


def write_tables(docs_df, data_dir):
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    docs_df.selectExpr("doc_id", "IF(doc_id = 2, NULL, 0) AS toxic").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_full_output_of_previous_stage(spark, tmp_path):
    packed_rows = corpus_pipeline.run(
        spark, get_data_dir("sf0.01"), str(tmp_path)
    ).collect()
    input_docs = {row["doc_id"]: row for row in load_shared_documents()}
    stage_outputs = (
        pq.read_table(tmp_path / name).to_pylist()
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    non_toxic, exact_deduped, near_deduped, masked = (
        {row["doc_id"]: row for row in rows} for rows in stage_outputs
    )
    assert all(
        row == input_docs[doc_id]
        for docs in (non_toxic, exact_deduped, near_deduped)
        for doc_id, row in docs.items()
    )

    labels = pq.read_table(f"{get_data_dir('sf0.01')}/labels.parquet").to_pylist()
    outcomes = Counter(
        (label["toxic"], label["doc_id"] in non_toxic) for label in labels
    )
    assert (
        outcomes[1, True] <= 0.1 * outcomes[1, False]
        and outcomes[0, False] <= 0.01 * outcomes[0, True]
    )

    assert set(exact_deduped) == set(
        {
            non_toxic[doc_id]["text"].encode().lower(): doc_id
            for doc_id in sorted(non_toxic)
        }.values()
    )
    shingle_counts = {
        doc_id: Counter(map(hash, shingles(row["text"]).elements()))
        for doc_id, row in exact_deduped.items()
    }
    assert (
        set(near_deduped)
        == set(cluster_by_brute_force(shingle_counts, 0.8).values())
        != set(exact_deduped)
    )

    ids_with_secrets = {
        doc_id for doc_id, row in near_deduped.items() if scan_full_text(row["text"])
    }
    assert (
        ids_with_secrets
        and {
            doc_id for doc_id in near_deduped if masked[doc_id] != near_deduped[doc_id]
        }
        == ids_with_secrets
    )
    assert (
        find_secrets(spark.read.parquet(f"{tmp_path}/secret_scan"))
        .filter("size(secrets) > 0")
        .isEmpty()
    )
    assert {piece.doc_id for piece in packed_rows} == set(masked)


def test_pipeline_handles_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    docs_df = make_edge_case_corpus(spark)
    packed_df = corpus_pipeline.run(
        spark, write_tables(docs_df, tmp_path / "in"), f"{tmp_path}/out"
    )
    cleaned_df = spark.read.parquet(f"{tmp_path}/out/secret_scan")
    assert cleaned_df.dtypes == docs_df.dtypes and set(cleaned_df.collect()) < set(
        docs_df.collect()
    )
    expected = Counter([2, 4, 5, 6, 7, 7, 8, 9, None, -(2**63), 2**63 - 1])
    assert (
        Counter(piece.doc_id for piece in packed_df.filter("token_start = 0").collect())
        == expected
    )


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(make_edge_case_corpus(spark).limit(0), tmp_path)
        ).collect()
        == []
    )
