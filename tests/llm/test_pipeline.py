"""Tests that each pipeline stage's output feeds the next and that the jobs' query plans scale."""

import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    assert_conflicting_columns_preserved,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)
from tests.plans import find_antipatterns, get_physical_plan
from warnpanel.llm import jobs
from warnpanel.llm.fingerprints import fingerprint_texts
from warnpanel.session import create_local_dataframe

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def document_fingerprints(spark, data_dir: str):
    return fingerprint_texts(jobs.read_corpus_table(spark, data_dir, "documents"))


JOBS_WITHOUT_UDFS = [
    jobs.document_shards,
    jobs.texts_without_common_lines,
    document_fingerprints,
]
JOBS = [
    *JOBS_WITHOUT_UDFS,
    jobs.near_duplicate_documents,
    jobs.texts_without_repeated_passages,
    jobs.token_round_trips,
    jobs.packed_sequences,
    jobs.page_main_texts,
    jobs.document_languages,
    jobs.near_duplicate_embeddings,
    corpus_pipeline.run,
]


def run_stages(spark, tmp_path, rows: list[tuple], transform=lambda docs: docs) -> dict:
    """Run the pipeline and return each stage's output DataFrame, keyed by stage name."""
    document_rows = [
        (doc_id, text, "en", None, len(text or "")) for doc_id, text in rows
    ]
    docs = transform(create_local_dataframe(spark, document_rows, TABLES["documents"]))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    stages = dict(corpus_pipeline.STAGES)
    return {name: spark.read.parquet(str(tmp_path / "out" / name)) for name in stages}


def test_each_stage_removes_only_expected_content(spark, tmp_path):
    notice = "A notice on two pages"
    passage = generate_text(0, 50)
    texts = {
        1: generate_text(1, 80),
        2: "1234 5678",
        3: f"{notice}\n{generate_text(3, 30)}",
        4: f"{generate_text(4, 30)}\n{notice}",
        5: generate_text(1, 80),
        6: generate_text(6, 100),
        7: generate_text(6, 95),
        8: f"{generate_text(8, 10)} {passage}",
        9: f"{passage} {generate_text(9, 40)}",
    }
    outputs = run_stages(spark, tmp_path, list(texts.items()))

    def collect_texts(stage_name: str) -> dict:
        assert outputs[stage_name].columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
        ]
        rows = outputs[stage_name].collect()
        assert all(row.n_chars == len(row.text) for row in rows)
        return {row.doc_id: row.text for row in rows}

    del texts[2]
    assert collect_texts("language_id") == texts
    del texts[5]
    texts[4] = generate_text(4, 30)
    assert collect_texts("line_dedup") == texts
    del texts[7]
    assert collect_texts("minhash_dedup") == texts
    texts |= {8: f"{generate_text(8, 10)} ", 9: generate_text(9, 40)}
    assert collect_texts("substring_dedup") == texts
    assert {row.doc_id for row in outputs["packing"].collect()} == set(texts)


def test_edge_case_rows_pass_through_all_stages(spark, tmp_path):
    extra_columns = dict.fromkeys(
        ["n_lines", "n_dropped", "n_removed", "score"], F.lit("mine")
    )
    outputs = run_stages(
        spark,
        tmp_path,
        make_edge_case_rows(),
        lambda df: add_conflicting_columns(df).withColumns(extra_columns),
    )
    deduplicated_df = outputs["substring_dedup"]
    assert deduplicated_df.columns[5:] == [*CONFLICTING_COLUMNS, *extra_columns]
    assert set(deduplicated_df.select(*extra_columns).collect()) == {
        ("mine",) * len(extra_columns)
    }
    assert_conflicting_columns_preserved(deduplicated_df)
    assert {row.doc_id for row in outputs["packing"].collect()} >= {-4, 5, 7}


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[1:]])
def test_downstream_stages_keep_documents_with_null_or_empty_input_text(spark, stage):
    rows = [(1, None, None, None, None), (2, "", "en", "web", 0)]
    result = stage(spark, create_local_dataframe(spark, rows, TABLES["documents"]), "")
    assert sorted(row.doc_id for row in result.collect()) == [1, 2]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty-corpus")
    for name, schema in TABLES.items():
        create_local_dataframe(spark, [], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


@pytest.mark.parametrize("job", JOBS)
def test_empty_input_returns_no_rows_and_plans_have_no_antipatterns(
    spark, empty_dir, job, monkeypatch
):
    dfs, dataframe_cls = [], type(spark.range(0))

    def record_calls(method):
        return lambda df: dfs.append(df) or method(df)

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", record_calls(dataframe_cls.checkpoint)
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(record_calls(dataframe_cls.write.fget))
    )
    dfs.append(job(spark, empty_dir))
    assert not find_antipatterns(dfs)
    if job in JOBS_WITHOUT_UDFS:
        assert not any(
            re.search("Python|Pandas|InArrow", get_physical_plan(df)) for df in dfs
        )
    assert dfs[-1].collect() == []
