import pytest

import corpus_pipeline
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
)

BENCHMARK_ITEM = generate_text(900, 30)


@pytest.fixture
def folder(spark, tmp_path) -> str:
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean = [(n, generate_text(n, 150)) for n in range(10, 60)]
    uppercase_row = (1, generate_text(61, 150).upper().replace("É", "é"))
    # The email is synthetic. Document 61 duplicates 1 but is kept because the first stage drops 1.
    injected = [
        uppercase_row,
        (61, generate_text(61, 150)),
        (62, clean[0][1]),
        (63, f"{generate_text(63, 99)} {BENCHMARK_ITEM}"),
    ]
    docs = documents(
        spark, [*clean, *injected, (64, f"{generate_text(64, 150)} jo@example.com")]
    )
    ids = {row.doc_id for row in docs.collect()}
    dropped_ids = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        columns, docs = docs.columns, spark.read.parquet(f"{folder}/{name}")
        assert docs.columns == columns
        dropped_ids.append(ids - (ids := {row.doc_id for row in docs.collect()}))
    assert dropped_ids == [{1}, {62}, {63}, set()]
    assert (
        docs.filter("doc_id = 64").first().text == f"{generate_text(64, 150)} [EMAIL]"
    )


@pytest.mark.parametrize(
    ("stage", "rows"), list(zip(corpus_pipeline.STAGES, (6, 7, 11, 11, None)))
)
def test_each_stage_handles_edge_cases_and_empty_input(spark, folder, stage, rows):
    _, run_stage = stage
    result = run_stage(spark, documents(spark, make_edge_case_rows()), folder)
    if rows is None:
        assert collect_sorted_tuples(result.filter("piece = 0"), "doc_id") == sort_rows(
            row[:1] for row in make_edge_case_rows()
        )
    else:
        assert result.count() == rows
    assert run_stage(spark, documents(spark, []), folder).count() == 0


def test_end_to_end_run_packs_most_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    packed = corpus_pipeline.run(spark, data_dir).filter("piece = 0")
    assert (
        0.6
        < packed.count() / spark.read.parquet(f"{data_dir}/documents.parquet").count()
        < 0.95
    )
