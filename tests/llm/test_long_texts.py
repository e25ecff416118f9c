"""Check that every document operator processes a multi-megabyte text without truncation."""

import pytest

from reelhouse.llm import queries
from reelhouse.sources.datasets import load_table
from tests.llm.corpus import collect_sorted_tuples, documents, generate_text

BODY_WORD_COUNT = 700_000
ITEM = generate_text(-2001, 30)
PASSAGE = generate_text(-2002, 80)
# The email address and access key are fake test values.
ENDING = (
    f"{ITEM} jo@example.com AKIA{'X' * 16} All rights reserved. {'la ' * 30}{PASSAGE}"
)
TOTAL_WORD_COUNT = BODY_WORD_COUNT + len(ENDING.split())


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("long")
    docs_df = documents(
        spark, [(1, PASSAGE), (2, f"{generate_text(1, BODY_WORD_COUNT)} {ENDING}")]
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def periodic_runs(spark, folder: str):
    return queries.run_report(load_table(spark, folder, "documents"))


@pytest.mark.parametrize(
    ("query", "holds"),
    [
        (
            queries.packed_sequences,
            f"sum(length) = max(start + length) AND max(start) > {BODY_WORD_COUNT}",
        ),
        (queries.benchmark_leaks, "count(*) = 1 AND min(start) > 4e6"),
        (queries.balanced_shards, f"sum(tokens) = {TOTAL_WORD_COUNT}"),
        (queries.secret_spans, "sum(n_access) = 1"),
        (queries.quality_verdicts, f"sum(n_words) = {TOTAL_WORD_COUNT}"),
        (queries.simhash_groups, "min(component_id) = 2"),
        (
            queries.repeated_passages,
            f"count(*) = 1 AND min(start) = {TOTAL_WORD_COUNT - 80}",
        ),
        (queries.language_model_scores, f"sum(n_tokens) = {TOTAL_WORD_COUNT + 1}"),
        (queries.personal_data_spans, "sum(n_email) = 1"),
        (queries.license_matches, "count(*) = 1 AND min(start) > 4e6"),
        (periodic_runs, f"sum(n_runs) = 1 AND min(start) = {TOTAL_WORD_COUNT - 110}"),
    ],
    ids=lambda value: getattr(value, "__name__", "holds"),
)
def test_long_text_is_not_truncated(spark, folder, query, holds):
    assert collect_sorted_tuples(
        query(spark, folder).filter("doc_id = 2").selectExpr(holds)
    ) == [(True,)]
