"""Secret scanning with a trigram inverted index, using only built-in DataFrame functions.

1. Each rule's regex is compiled to a Boolean query over trigrams.
2. The index maps each trigram in those queries to the documents that contain it. Postings are
   bitmaps over blocks of 64 ids, so even a trigram found in every document causes no skew.
3. The queries are evaluated per block, by bitwise AND and OR of the bitmaps.
4. A rule's regex runs only on its candidates, or on every text if it requires no trigram.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.trigram_query import AllOf, Query, build_trigram_query, trigrams_in
from reelhouse.llm.verdicts import BROADCAST_ROWS, prepare_lookup_table


@dataclass(frozen=True)
class SecretRule:
    """A rule that reports `pattern` matches whose capture `group` has at least `min_length` chars.

    The pattern is a Java regex that must not match the empty string. Matches are leftmost and
    non-overlapping; a match that is too short is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Published key and token formats, which their issuers designed to be easy to detect.
FORMAT_RULES = (
    SecretRule(
        "private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*"
    ),
    SecretRule("github_token", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<=://)[^\s/:@]+:[^\s/@]{3,}(?=@)"),
)

RULES = BASE_RULES + FORMAT_RULES


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """Return each row's `doc_id` and `spans`, an array of (kind, start, end).

    Spans are sorted by start, then by rule. Offsets are in code points, and the end is exclusive.
    A null or empty text has no spans. Rows with a null or duplicate id share postings, which only
    adds candidates: each row is verified against its own text and gets its own output row.
    """
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = build_index(docs, sorted(set().union(*map(trigrams_in, queries))))
    candidates = prepare_lookup_table(candidate_bitmaps(index, queries), broadcast_rows)
    joined = docs.select("doc_id", "text", _block().alias("block")).join(
        candidates, "block", "left"
    )

    def is_candidate(rule_index: int) -> Column:
        if queries[rule_index] is None:
            return F.lit(True)
        return F.col("candidates")[rule_index].bitwiseAND(_doc_bitmask()) != 0

    empty_spans = F.array().cast("array<struct<start: long, rule: int, end: long>>")
    spans_per_rule = (
        F.when(is_candidate(rule_index), _verified_spans(rule, rule_index)).otherwise(
            empty_spans
        )
        for rule_index, rule in enumerate(rules)
    )
    kinds = F.lit([rule.kind for rule in rules]).cast("array<string>")
    spans = F.transform(
        F.sort_array(F.concat(empty_spans, *spans_per_rule)),
        lambda span: F.struct(
            kinds[span["rule"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return joined.select("doc_id", F.coalesce(spans, F.array()).alias("spans"))


def build_index(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Build (trigram, block, documents) postings for the given lowercase trigrams.

    Bit i of `documents` represents the id 64 * block + i; a null id is treated as 0.
    """
    lowercased = docs.select(
        _block().alias("block"),
        _doc_bitmask().alias("bit"),
        F.lower("text").alias("lowered"),
    )
    matched = F.array(
        *(F.when(F.col("lowered").contains(trigram), trigram) for trigram in trigrams)
    )
    return (
        lowercased.select(
            "block", "bit", F.explode(matched.cast("array<string>")).alias("trigram")
        )
        .filter(F.col("trigram").isNotNull())
        .groupBy("trigram", "block")
        .agg(F.bit_or("bit").alias("documents"))
    )


def candidate_bitmaps(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return `candidates`, one document bitmap per query, for each `block` that has a candidate."""
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "documents")))

    def evaluate(query: Query) -> Column:
        if query is None:
            return F.lit(0).cast("long")
        if isinstance(query, str):
            return F.coalesce(F.col("postings")[query], F.lit(0))
        bitwise_op = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
        return reduce(bitwise_op, map(evaluate, query.parts))

    bitmaps = F.array(*map(evaluate, queries)).cast("array<long>")
    return (
        index.groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", bitmaps.alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def _block() -> Column:
    return F.expr("shiftright(coalesce(CAST(doc_id AS long), 0), 6)")


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, CAST(coalesce(doc_id, 0) & 63 AS int))")


def _verified_spans(rule: SecretRule, rule_index: int) -> Column:
    """Return the rule's match spans in `text`, deriving offsets from the gap and match lengths."""
    text = F.coalesce("text", F.lit(""))
    pattern = F.lit(rule.pattern)

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        entries = F.arrays_zip(
            _running_sums(lengths).alias("end"),
            matches.alias("match"),
            (
                F.regexp_extract_all(text, pattern, rule.group)
                if rule.group
                else matches
            ).alias("key"),
        )
        return F.transform(
            F.filter(entries, lambda entry: F.length(entry["key"]) >= rule.min_length),
            lambda entry: F.struct(
                (entry["end"] - F.length(entry["match"])).cast("long").alias("start"),
                F.lit(rule_index).alias("rule"),
                entry["end"].cast("long").alias("end"),
            ),
        )

    # Wrap the matches in an array to evaluate them once, and compute spans only if any exist.
    wrapped_matches = F.filter(
        F.array(F.regexp_extract_all(text, pattern, 0)), lambda m: F.size(m) > 0
    )
    return F.flatten(F.transform(wrapped_matches, compute_spans))


def _running_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling in O(n log n); appending to an array takes O(n^2)."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(F.lit(2), level).cast("int")
        return F.transform(
            sums, lambda sum_, i: sum_ + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )

    levels = F.sequence(F.lit(0), F.floor(F.log2(F.size(values))).cast("int"))
    return F.aggregate(levels, values, add_shifted)
