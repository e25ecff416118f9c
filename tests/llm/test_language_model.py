import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import language_model, queries
from reelhouse.llm.language_model import (
    TreeSettings,
    fit_language_model,
    score_documents,
)
from reelhouse.llm.suffix_tree import tokenize
from reelhouse.llm.words import hash_words
from tests.llm.corpus import documents, make_edge_case_rows, sort_rows


def tokens_of(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), None]


class ReferenceTree:
    """Dictionary-based reference implementation that follows the model's definition."""

    def __init__(self, texts: list, settings: TreeSettings):
        self.settings, self.counts = settings, Counter()
        for tokens in map(tokens_of, texts):
            for order in range(1, settings.max_context + 2):
                self.counts.update(zip(*(tokens[shift:] for shift in range(order))))
        unigram_counts = [
            count for ngram, count in self.counts.items() if len(ngram) == 1
        ]
        self.denominator = sum(unigram_counts) + len(unigram_counts) + 1
        self.listed = defaultdict(dict)
        for ngram, count in self.counts.items():
            if len(ngram) > 1 and count >= max(
                settings.min_count, settings.support * sum(unigram_counts)
            ):
                self.listed[ngram[:-1]][ngram[-1]] = count
        self.states = {}
        for context in sorted(self.listed, key=len):
            self._test(context)

    def _test(self, context: tuple) -> None:
        context_count = self.counts[context]
        next_counts = self.listed[context]
        weight = self.settings.smoothing
        parent_probs = {
            token: self.probability(context[1:], token) for token in next_counts
        }
        outcomes = [(next_counts[token], parent_probs[token]) for token in next_counts]
        outcomes.append(
            (context_count - sum(next_counts.values()), 1 - sum(parent_probs.values()))
        )
        divergence = sum(
            count * math.log(count / context_count / p)
            for count, p in outcomes
            if count
        )
        if 2 * divergence > len(next_counts) * math.log(self.denominator):
            probs = {
                t: (next_counts[t] + weight * parent_probs[t])
                / (context_count + weight)
                for t in next_counts
            }
            self.states[context] = probs, (1 - sum(probs.values())) / outcomes[-1][1]

    def probability(self, context: tuple, token) -> float:
        if not context:
            return (self.counts[token,] + 1) / self.denominator
        probs, backoff = self.states.get(context, ({}, 1))
        return probs.get(token) or backoff * self.probability(context[1:], token)

    def row(self, text: str | None) -> tuple:
        tokens = tokens_of(text)
        scores = (
            sum(
                math.log10(self.probability(tuple(tokens[max(i - depth, 0) : i]), t))
                for i, t in enumerate(tokens)
            )
            for depth in (0, self.settings.max_context)
        )
        return len(tokens), sum((token,) in self.counts for token in tokens), *scores


def generate_markov_text(seed: int) -> str:
    """Generate random text in which "c" always follows "a b" and "e" always follows "d b"."""
    rng = random.Random(seed)
    return " ".join(
        rng.choices(
            ["a b c", "D b e", "f", "g", "h", f"rare{rng.randrange(400)}"], k=12
        )
    )


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"aAé\x00 \n\x0b\x1c", "b" * 7, "c" * 31])),
        max_size=6,
    )
)
def test_hashes_are_equal_iff_words_are_equal(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    hashes, offsets = hash_words(pa.array(texts, pa.string()))
    words_per_text = [tokens_of(text)[:-1] for text in texts]
    assert (offsets[1:] - offsets[:-1]).tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert (
        len({*zip(all_words, hashes, strict=True)})
        == len({*all_words})
        == len({*hashes})
    )


@pytest.mark.parametrize("support", [1e-6, 2e-3])
def test_scores_match_reference_model(spark, support):
    settings = TreeSettings(max_context=3, support=support)
    train_rows = [
        (n, generate_markov_text(n)) for n in range(300)
    ] + make_edge_case_rows()[:-1]
    eval_rows = [
        (n, generate_markov_text(n)) for n in range(290, 310)
    ] + make_edge_case_rows()
    model = fit_language_model(documents(spark, train_rows, partitions=3), settings)
    reference = ReferenceTree([row[1] for row in train_rows], settings)
    assert (
        sum(model.tree.retained_contexts)
        == len(reference.states)
        < len(reference.listed)
    )
    assert (b"a", b"b") in reference.states and (
        b"f",
        b"a",
        b"b",
    ) not in reference.states
    actual = sort_rows(
        map(tuple, score_documents(documents(spark, eval_rows), model).collect())
    )
    expected = sort_rows((row[0], *reference.row(row[1])) for row in eval_rows)
    assert actual == [pytest.approx(row) for row in expected]


def test_scores_match_reference_for_ngrams_too_rare_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_BUCKET_ENTRIES", 2000)
    monkeypatch.setattr(language_model, "_BUCKET_TEXT_BYTES", 8000)
    settings = TreeSettings(max_context=3, hot_share=0.02)
    train_rows = [(n, generate_markov_text(n)) for n in range(300)] + [
        (n, "p q r s t") for n in range(6)
    ]
    eval_rows = train_rows[290:] + make_edge_case_rows()
    model = fit_language_model(documents(spark, train_rows), settings)
    reference = ReferenceTree([row[1] for row in train_rows], settings)
    actual = sort_rows(
        map(tuple, score_documents(documents(spark, eval_rows), model).collect())
    )
    expected = sort_rows((row[0], *reference.row(row[1])) for row in eval_rows)
    assert actual == [pytest.approx(row) for row in expected]


def test_learns_rare_phrase_in_large_corpus(spark):
    phrase = "p q r s t"
    rows = [(n, "filler " * 20_000) for n in range(100)] + [
        (n, phrase) for n in range(5)
    ]
    model = fit_language_model(documents(spark, rows), TreeSettings(max_context=1))
    scores = score_documents(documents(spark, [(1, phrase)]), model).first()
    assert scores.score > scores.base_score + 20


def test_next_token_probabilities_sum_to_one(spark):
    texts = [generate_markov_text(n) for n in range(200)]
    model = fit_language_model(documents(spark, list(enumerate(texts))))
    counts = Counter(token for text in texts for token in tokens_of(text))
    for context in ("a b", "g d b", "f", "unseen"):
        total = 0
        for token in [*counts, b"unknown"]:
            log_lift = model.tree.walk(
                tokenize(pa.array([f"{context} {(token or b'').decode()}"]))
            )[1]
            unigram_prob = (counts[token] + 1) / (
                model.train_tokens + model.distinct_tokens + 1
            )
            total += unigram_prob * 10 ** log_lift[len(context.split())]
        assert total == pytest.approx(1)


def test_model_fit_on_empty_input_has_no_known_tokens(spark):
    model = fit_language_model(documents(spark, []))
    assert score_documents(documents(spark, []), model).count() == 0
    assert tuple(score_documents(documents(spark, [(1, "a")]), model).first()) == (
        1,
        2,
        0,
        0,
        0,
    )


def test_query_fits_on_training_split_only(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    reference = ReferenceTree(
        [texts[n] for n in texts.keys() - held_out_ids], TreeSettings(max_context=0)
    )
    rows = queries.language_model_scores(spark, data_dir).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids and len(
        rows
    ) == len(texts)
    for row in rows:
        assert row.train_tokens == reference.counts.total()
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            reference.row(texts[row.doc_id])[:3]
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
