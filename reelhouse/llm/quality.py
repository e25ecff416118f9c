"""Quality filtering: two fixed thresholds, then robust outlier detection per language and source.

Each text is reduced to counts, then to a feature vector of transformed ratios. `mcd` uses all
documents to estimate the distribution of each language and source in a way that is robust to junk,
and documents far from it are rejected. Identical texts are deduplicated before fitting, since a
large group of duplicates would otherwise dominate the estimate. The text is read once and never
shuffled.
"""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.batches import apply_text_udf
from reelhouse.llm.mcd import chi_square_quantile, fit_mcd, squared_distance
from reelhouse.llm.verdicts import filter_by_doc_keys, prepare_lookup_table, row_digest
from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
)
REPEAT_WINDOW = 5

# Each feature's SQL expression and standard deviation floor. Square roots stabilize the variance of
# ratios. Good prose usually has no repetition but can have some, so those floors are higher.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.1),
    "symbols": ("sqrt(n_symbols / word_chars)", 0.025),
    "capitals": ("sqrt(n_capitals / word_chars)", 0.05),
    "marks": ("sqrt(n_marks / word_chars)", 0.05),
    "repeated_lines": ("sqrt(n_dup_lines / n_lines)", 0.2),
    "repeated_words": ("sqrt(n_repeat_words / n_words)", 0.2),
}

_ORIGIN_COLUMNS = ("lang", "source")
_DEDUP_COLUMNS = ("text", *_ORIGIN_COLUMNS)
_WHITESPACE, _SYMBOLS = string.whitespace.encode(), b"#*$%&|<>"
_CAPITALS = string.ascii_uppercase.encode()
_MARKS = (string.punctuation + string.digits).encode()


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for `assess_quality`.

    - `min_words`, `max_repeat_percent`: the fixed thresholds.
    - `false_alarm`: the probability that a normally distributed vector exceeds the distance cutoff.
    - `noise_words`: the length at which sampling noise doubles the variance of a text's ratios.
      Distances are scaled down to match, so a short text is not rejected for one unusual word.
    - `min_rows`: the minimum number of distinct texts per estimate. A smaller source falls back to
      its language's pooled small sources, then to its whole language, then to the whole corpus.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    false_alarm: float = 1e-6
    noise_words: int = 30
    min_rows: int = 30


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return each row's `doc_id`, `STATISTICS` columns, `base_failed`, `distance` and `kept`.

    A null or empty text has no words and fails the fixed thresholds; such rows are excluded from
    the estimates and have a null distance. A null language or source is treated as a regular value.
    Duplicate rows count once and get the same result, regardless of id. A document exactly at the
    cutoff is kept, and long texts are not truncated.
    """
    return _compute_quality_scores(docs, rules).drop("digest")


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `assess_quality`, with all their columns."""
    rejected = (
        _compute_quality_scores(docs, rules)
        .filter(~F.col("kept"))
        .select("doc_id", "digest")
        .distinct()
    )
    return filter_by_doc_keys(
        docs, prepare_lookup_table(rejected), row_digest(_DEDUP_COLUMNS), "anti"
    )


def text_statistics(text: bytes) -> tuple[int, ...]:
    """Compute `STATISTICS` for a UTF-8 text. Words are split on ASCII whitespace, lines on LF."""
    words = text.split()
    word_bytes = text.translate(None, _WHITESPACE)
    lines = [line for line in text.split(b"\n") if line.strip()]
    symbols, capitals, marks = (
        len(word_bytes) - len(word_bytes.translate(None, char_class))
        for char_class in (_SYMBOLS, _CAPITALS, _MARKS)
    )
    repeats = len(lines) - len(set(lines)), _count_repeated_words(words)
    return (
        len(words),
        len(word_bytes.decode()),
        symbols,
        *repeats,
        len(lines),
        capitals,
        marks,
    )


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by an n-gram of `REPEAT_WINDOW` words that occurs more than once."""
    ngrams = list(zip(*(words[shift:] for shift in range(REPEAT_WINDOW))))
    counts = Counter(ngrams)
    if len(counts) == len(ngrams):
        return 0
    starts = np.flatnonzero(np.fromiter(map(counts.get, ngrams), int, len(ngrams)) > 1)
    return int(np.minimum(np.diff(starts), REPEAT_WINDOW).sum()) + REPEAT_WINDOW


def _chunk_statistics(texts: pa.Array) -> list[tuple[int, ...]]:
    return [text_statistics(text) for text in texts.cast(pa.binary()).to_pylist()]


def _compute_quality_scores(docs: DataFrame, rules: QualityRules) -> DataFrame:
    counts = apply_text_udf(
        docs, _chunk_statistics, ", ".join(f"{name} long" for name in STATISTICS)
    )
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col("n_words")
    )
    doc_stats = materialize(
        docs.select(
            "doc_id",
            "lang",
            "source",
            row_digest(_DEDUP_COLUMNS).alias("digest"),
            counts.alias("counts"),
        )
        .select("doc_id", "lang", "source", "digest", "counts.*")
        .withColumn("base_failed", base_failed)
    )
    features = doc_stats.withColumns(
        {
            name: F.when(~F.col("base_failed"), F.expr(sql))
            for name, (sql, _) in FEATURES.items()
        }
    )
    strata = materialize(_assign_strata(doc_stats, rules.min_rows))
    training_rows = join_key_aggregates(
        features.filter("NOT base_failed"), strata, _ORIGIN_COLUMNS
    )
    estimates = fit_mcd(
        materialize(training_rows.select("stratum", "digest", *FEATURES).distinct()),
        {name: floor for name, (_, floor) in FEATURES.items()},
    )
    source_estimates = join_key_aggregates(
        strata.filter("judges"), estimates, "stratum"
    )
    reliability = F.col("n_words") / F.greatest(
        F.col("n_words") + rules.noise_words, F.lit(1)
    )
    distance = F.sqrt(squared_distance(list(FEATURES)) * reliability)
    cutoff = chi_square_quantile(1 - rules.false_alarm, len(FEATURES)) ** 0.5
    return (
        join_key_aggregates(
            features, materialize(source_estimates), _ORIGIN_COLUMNS, "left"
        )
        .select(
            "doc_id", "digest", *STATISTICS, "base_failed", distance.alias("distance")
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0)) <= cutoff)
        )
    )


def _assign_strata(doc_stats: DataFrame, min_rows: int) -> DataFrame:
    """Map each (language, source) to its strata, with `judges` flagging the one used to score it.

    The narrowest stratum with enough texts is used. Strata that score no source are dropped.
    """
    unique_texts = (
        doc_stats.filter("NOT base_failed")
        .select(*_ORIGIN_COLUMNS, "digest")
        .distinct()
    )
    source_key, pool_key, lang_key, corpus_key = (
        F.to_json(F.array(F.lit(kind), *columns))
        for kind, columns in (
            ("own", _ORIGIN_COLUMNS),
            ("pool", ["lang"]),
            ("lang", ["lang"]),
            ("all", []),
        )
    )
    hierarchy = F.array(
        F.when(F.col("count") >= min_rows, source_key).otherwise(pool_key),
        lang_key,
        corpus_key,
    )
    source_counts = unique_texts.groupBy(*_ORIGIN_COLUMNS).count()
    members = materialize(
        source_counts.select("*", F.posexplode(hierarchy).alias("width", "stratum"))
    )
    sizes = members.groupBy("stratum").agg(F.sum("count").alias("rows"))
    eligible_strata = sizes.filter(
        (F.col("rows") >= min_rows) | (F.col("stratum") == corpus_key)
    )
    chosen_strata = (
        join_key_aggregates(members, eligible_strata, "stratum")
        .groupBy(*_ORIGIN_COLUMNS)
        .agg(F.min_by("stratum", "width").alias("chosen"))
    )
    active_members = join_key_aggregates(
        members, chosen_strata.selectExpr("chosen AS stratum").distinct(), "stratum"
    )
    return join_key_aggregates(active_members, chosen_strata, _ORIGIN_COLUMNS).select(
        *_ORIGIN_COLUMNS,
        "stratum",
        (F.col("stratum") == F.col("chosen")).alias("judges"),
    )
