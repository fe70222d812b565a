import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from feedmill.llm.jobs import score_documents
from feedmill.llm.scoring import gru, language_model
from feedmill.llm.scoring.language_model import LanguageModel
from feedmill.llm.scoring.vocabulary import Vocabulary
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    prose,
    with_clashing_columns,
    words,
)
from tests.llm.gradients import assert_gradients_match_finite_differences


def reference_count_scores(training_texts, texts):
    """Yield the token count, in-vocabulary token count and smoothed unigram score for each text."""
    counts = Counter(
        token for text in training_texts for token in [*words(text, lower=True), ""]
    )
    total = counts.total() + 0.1 * (len(counts) + 1)
    for text in texts:
        freqs = [counts[token] for token in [*words(text, lower=True), ""]]
        yield len(freqs), sum(map(bool, freqs)), pytest.approx(
            sum(math.log10((freq + 0.1) / total) for freq in freqs)
        )


def perturbed_weights():
    weights = gru.init_weights(np.ones(9), 5, 0)
    rng = np.random.default_rng(0)
    return {
        name: array + rng.normal(0, 0.5, array.shape) for name, array in weights.items()
    }


def reference_log_probability(weights, units):
    """Compute the natural log probability of a unit sequence directly from the GRU equations."""

    def softsign(values):
        return values / (1 + abs(values))

    def log_softmax(logits, index):
        return logits[index] - math.log(np.exp(logits).sum())

    state, total = np.zeros(len(weights["recurrent"][0])), 0.0
    for previous, unit in zip([0, *units], units):
        input_proj, hidden_proj = weights["input"][:, previous], [
            state @ matrix for matrix in weights["recurrent"]
        ]
        update, reset = (
            (softsign(input_proj[gate] + hidden_proj[gate]) + 1) / 2 for gate in (0, 1)
        )
        state = (1 - update) * state + update * softsign(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(unit, len(weights["class"]))
        total += log_softmax(
            weights["class"] @ state + weights["class_bias"][:, 0], class_id
        )
        total += log_softmax(
            weights["member"][class_id] @ state
            + weights["member_bias"][class_id, :, 0],
            member_id,
        )
    return total


def test_score_combines_gru_and_within_unit_word_probabilities(spark):
    rows = [(i, prose(i, 3 * i, "abC")) for i in range(40)]
    vocabulary = Vocabulary.count(documents(spark, rows[:30]), classes=4)
    model = LanguageModel.train(
        vocabulary, vocabulary.encode(documents(spark, rows[:30]))
    )
    encoded = vocabulary.encode(documents(spark, rows))
    units = {
        row.doc_id: np.frombuffer(row.encoded.units, np.uint16).tolist()
        for row in encoded.collect()
    }
    tokens = {
        doc_id: list(zip([*words(text, lower=True), ""], units[doc_id], strict=True))
        for doc_id, text in rows
    }
    counts = Counter(token for doc_id in range(30) for token in tokens[doc_id])
    unit_counts = Counter()
    for (_, unit), count in counts.items():
        unit_counts[unit] += count + 0.1
    # Units in the upper half are shared between words, and each includes one out-of-vocabulary word.
    unit_counts.update(dict.fromkeys(range(8, 16), 0.1))
    for row in model.score(encoded).collect():
        word_score = sum(
            math.log10((counts[token] + 0.1) / unit_counts[token[1]])
            for token in tokens[row.doc_id]
        )
        assert row.score == pytest.approx(
            reference_log_probability(model.weights, units[row.doc_id]) / math.log(10)
            + word_score
        )


def test_scores_do_not_depend_on_partitions_or_batches(
    spark, sample, settings, monkeypatch
):
    monkeypatch.setattr(language_model, "TOKENS_PER_REPLICA", 20_000)
    scores = []
    for partitions in (1, 4, 11):
        settings({"spark.sql.shuffle.partitions": partitions})
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 9 * partitions})
        docs = documents(
            spark,
            [(doc["doc_id"], doc["text"]) for doc in sample["documents"][:500]],
            partitions,
        )
        encoded = (vocabulary := Vocabulary.count(docs)).encode(docs)
        scored = LanguageModel.train(vocabulary, encoded).score(encoded)
        scores.append({row.doc_id: row.score for row in scored.collect()})
    assert scores[1] == pytest.approx(scores[0], abs=1e-6) == scores[2]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    units = rng.integers(9, size=(13, 4))
    state = rng.normal(0, 0.5, (4, 5))
    assert_gradients_match_finite_differences(
        perturbed_weights(),
        lambda weights: gru.loss_and_gradients(weights, units[:-1], units[1:], state),
    )


def test_hidden_state_propagates_through_documents_of_any_length():
    weights = perturbed_weights()
    rng = np.random.default_rng(2)
    texts = [
        np.append(rng.integers(1, 9, size=length), gru.END_UNIT)
        for length in (3, 17_000, 0, 40)
    ]
    actual = gru.log_likelihoods(
        weights, np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    columns = (text[:, None] for text in texts)
    expected = [
        -gru.loss_and_gradients(weights, np.roll(text, 1), text, np.zeros((1, 5)))[0]
        for text in columns
    ]
    assert actual == pytest.approx(expected, rel=1e-9)


def test_next_unit_probabilities_sum_to_one():
    texts = [[4, 7], *([4, 7, unit] for unit in range(9))]
    prefix_score, *extended_scores = gru.log_likelihoods(
        perturbed_weights(), np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    )
    assert np.exp(extended_scores - prefix_score).sum() == pytest.approx(1)


def test_job_counts_tokens_exactly_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample
):
    texts = {doc["doc_id"]: doc["text"] for doc in sample["documents"]}
    training = {
        doc_id: text
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 10
    }
    rows = score_documents(spark, sample.folder).collect()
    assert sorted((row.doc_id, row.held_out) for row in rows) == [
        (i, i not in training) for i in sorted(texts)
    ]
    expected = reference_count_scores(
        training.values(), (texts[row.doc_id] for row in rows)
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    held_out = [row for row in rows if row.held_out]
    assert sum(row.score - row.base_score for row in held_out) > 0.2 * sum(
        row.n_tokens for row in held_out
    )


def test_model_learns_word_order(spark):
    sentence = "one two three four five six seven eight".split()
    training = documents(
        spark,
        [(i, " ".join(sentence * (1 + i % 30))) for i in range(400)],
        partitions=2,
    )
    vocabulary = Vocabulary.count(training)
    model = LanguageModel.train(vocabulary, vocabulary.encode(training))
    texts = [
        (0, " ".join(sentence * 5)),
        (1, " ".join(random.Random(0).sample(sentence * 5, 40))),
    ]
    ordered, shuffled = (
        model.score(vocabulary.encode(documents(spark, texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < ordered.base_score < ordered.score - 25


@pytest.mark.parametrize(
    "training_rows",
    [[], [(1, None)], [*edge_case_rows()[:7], (1, prose(1, 900, "aB"))]],
)
def test_edge_cases_match_reference_with_small_broadcast_lexicon(spark, training_rows):
    training = documents(spark, training_rows)
    vocabulary = Vocabulary.count(training, frequent_words=5)
    model = LanguageModel.train(vocabulary, vocabulary.encode(training))
    docs = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (1, prose(2, 300, "Ab"))]),
        "score",
        "encoded",
    )
    rows = model.score(vocabulary.encode(docs.withColumn("copy", docs.text))).collect()
    expected = reference_count_scores(
        (row[1] for row in training_rows), (row["copy"] for row in rows)
    )
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    assert len(rows) == docs.count() and all(
        -math.inf < row.score < 0 and row["row"] == "row" for row in rows
    )
    assert len(vocabulary.lexicon.words) <= 5
    assert model.score(vocabulary.encode(documents(spark, []))).isEmpty()
