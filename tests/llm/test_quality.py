from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import queries
from reelhouse.llm.mcd import chi_square_quantile, fit_mcd
from reelhouse.llm.quality import assess_quality, filter_by_quality, text_statistics
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    collect_sorted_tuples,
    documents,
    make_edge_case_rows,
    generate_text,
    load_reference_sql,
)


def test_text_statistics_match_hand_computed_values():
    text = "a b c d e f\n \nÉ# 1\na b c d e f\n \n\x0ba B".encode()
    assert text_statistics(text) == (15, 18, 1, 1, 12, 4, 1, 2)
    assert text_statistics(b"") == (0,) * 8


def test_chi_square_quantiles_match_tabulated_values():
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8], [0.8, 1]])
    inliers = rng.multivariate_normal([5, -3], covariance, 4000)
    strata = {
        "clean": inliers,
        "dirty": np.vstack([inliers, rng.normal([9, -9], 0.3, (1000, 2))]),
    }
    points = [
        (name, *map(float, point))
        for name, samples in strata.items()
        for point in samples
    ]
    df = spark.createDataFrame(points, "stratum string, x double, y double")
    for estimate in fit_mcd(df, {"x": 0.01, "y": 0.01}).collect():
        whitening = np.reshape(estimate.whitening, (2, 2))
        fitted_cov = np.linalg.inv(whitening.T @ whitening)
        assert estimate.center == pytest.approx([5, -3], abs=0.1)
        assert fitted_cov[0, 1] / np.sqrt(
            fitted_cov[0, 0] * fitted_cov[1, 1]
        ) == pytest.approx(0.8, abs=0.05)
        assert fitted_cov[0, 0] == pytest.approx(
            1, abs=0.1 if estimate.stratum == "clean" else 0.6
        )


def test_mcd_matches_exhaustive_search(spark):
    rng, strata = np.random.default_rng(2), {}
    for name in "abcdefghij":
        inliers = rng.multivariate_normal([0, 0], [[1, 0.7], [0.7, 1]], 12)
        strata[name] = np.vstack([inliers, rng.normal([6, -6], 1, (4, 2))])
    points = [
        (name, *map(float, point))
        for name, samples in strata.items()
        for point in samples
    ]
    df = spark.createDataFrame(points, "stratum string, x double, y double")
    for estimate in fit_mcd(df, {"x": 0.01, "y": 0.01}, tolerance=1e-9).collect():
        subsets = map(np.array, combinations(strata[estimate.stratum], 12))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert estimate.center == pytest.approx(best_subset.mean(axis=0))


def test_outliers_are_detected_per_source(spark):
    # Uppercase is normal for one source. A third of the other source is duplicates of one text.
    rows = [
        (n, generate_text(n if n % 3 else 0, 200), "en", "books") for n in range(90)
    ]
    rows += [
        (n, generate_text(n, 200).upper(), "en", "telegrams") for n in range(100, 160)
    ]
    rows += [(n, generate_text(n, 200), None, f"small {n}") for n in range(200, 240)]
    outliers = [
        (300, generate_text(300, 200).upper(), "en", "books"),
        (301, generate_text(301, 200), "en", "telegrams"),
        (302, generate_text(302, 200).replace(" ", " | "), None, None),
        (303, generate_text(303, 200).replace(" ", " | "), "fr", "books"),
        (304, generate_text(304, 200).replace(" ", " | "), "en", "tiny"),
    ]
    rows += [
        (305, generate_text(305, 200), "fr", "books"),
        (306, generate_text(306, 200), "en", "tiny"),
    ]
    assessed = assess_quality(documents(spark, [*rows, *outliers]))
    assert assessed.filter("distance IS NULL").isEmpty()
    assert collect_sorted_tuples(
        assessed.filter("NOT kept"), "doc_id", "base_failed"
    ) == [(doc_id, False) for doc_id, *_ in outliers]


def test_edge_case_rows_are_assessed_independently(spark):
    rows = [*make_edge_case_rows(), (5, "too short"), (None, "spam " * 50)]
    valid_rows = [
        row for row in make_edge_case_rows() if len((row[1] or "").split()) >= 10
    ]
    docs = documents(spark, rows)
    assert assess_quality(docs).count() == len(rows)
    assert collect_sorted_tuples(filter_by_quality(docs)) == collect_sorted_tuples(
        documents(spark, valid_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert filter_by_quality(documents(spark, [])).count() == 0


def test_quality_query_matches_reference_sql_and_labels(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    assessed = queries.quality_verdicts(spark, data_dir).cache()
    assert_matches_sql(
        assessed.drop("kept", "distance"),
        load_reference_sql("text_statistics"),
        data_dir,
    )
    labelled = assessed.filter("NOT base_failed").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.05


def test_duplicated_outlier_does_not_skew_source_baseline(spark):
    # Synthetic junk that passes the fixed thresholds: long uppercase words, each with symbols.
    junk = " ".join(f"#{word.upper() * 4}$%" for word in generate_text(0, 80).split())
    rows = [(n, generate_text(n, 150)) for n in range(1, 61)] + [
        (n, junk) for n in range(100, 500)
    ]
    assessed = assess_quality(documents(spark, rows))
    assert not assessed.filter("base_failed").count()
    assert {row.doc_id for row in assessed.filter("kept").collect()} == set(
        range(1, 61)
    )
