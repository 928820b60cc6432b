"""Test the pipeline end to end on synthetic cases, and every job on empty tables. The toxic word is made up."""

import pytest

import corpus_pipeline
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows, write_rows
from tradeloom.llm import jobs
from tradeloom.plans.parallel import run_concurrently

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic string, n_lines string"


def write_tables(data_dir, docs, labels, benchmark_items) -> str:
    rows = [
        (doc_id, text, None, "web", len(text or ""), "own", "own")
        for doc_id, text in docs
    ]
    write_rows(data_dir / "documents.parquet", rows, DOCUMENTS_SCHEMA)
    write_rows(data_dir / "labels.parquet", labels, "doc_id long, toxic int")
    write_rows(
        data_dir / "benchmark.parquet", benchmark_items, "item_id long, text string"
    )
    return str(data_dir)


@pytest.mark.usefixtures("either_join")
def test_each_stage_drops_expected_documents(spark, tmp_path):
    texts = {
        doc_id: generate_text(doc_id) + " blorp" * 3 * (doc_id < 20)
        for doc_id in range(200)
    }
    texts |= {
        300: f"{generate_text(300)} blorp blorp blorp",
        301: texts[50],
        302: f"{generate_text(302)}\n{texts[51]} more",
        303: texts[52].replace(" ", "\t"),
        304: f"{generate_text(304)} {generate_text(999, 20).upper()}",
        305: None,
        306: "",
        307: generate_text(307, 50_000),
    }
    docs = [*texts.items(), (60, texts[60]), (None, generate_text(308))]
    labels = [(doc_id, int(doc_id < 20)) for doc_id in range(200)]
    data_dir = write_tables(tmp_path, docs, labels, [(1, generate_text(999, 20))])
    result_df = corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output")

    remaining_ids = {*texts, None}
    input_df = jobs.read_table(spark, data_dir, "documents")
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, [{*range(20), 300}, {301}, {303, 306}, {304}]
    ):
        stage_df = spark.read.parquet(f"{tmp_path}/output/{name}")
        remaining_ids -= removed_ids
        assert stage_df.schema == input_df.schema
        assert {
            doc_id for (doc_id,) in collect_sorted_rows(stage_df, "doc_id")
        } == remaining_ids, name
    assert collect_sorted_rows(stage_df.filter("doc_id = 302")) == [
        (302, generate_text(302), None, "web", len(generate_text(302)), "own", "own")
    ]
    encoded_rows = result_df.collect()
    assert len(encoded_rows) == len(remaining_ids)
    assert all(
        len(row.token_ids) == row.n_tokens
        and (row.n_tokens == 0) == (row.doc_id == 305)
        for row in encoded_rows
    )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_tables(tmp_path, [], [], [])
    all_jobs = [
        corpus_pipeline.run,
        jobs.remove_repeated_lines,
        jobs.encode_documents,
        jobs.shard_documents,
        jobs.find_benchmark_leaks,
        jobs.find_personal_data,
        jobs.grade_toxicity,
        jobs.group_near_duplicates,
        jobs.judge_quality,
    ]
    assert not any(
        run_concurrently(
            spark, *(lambda job=job: job(spark, data_dir).collect() for job in all_jobs)
        )
    )
