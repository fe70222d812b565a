import zlib

import numpy as np
import pytest

from feedmill.llm.jobs import predict_languages, read_documents
from feedmill.llm.language import network
from feedmill.llm.language.identify import (
    identify_languages,
    filter_by_language_score,
    train_identifier,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    explain_plan,
    prose,
    with_clashing_columns,
)
from tests.llm.gradients import assert_gradients_match_finite_differences
from tests.support.tables import assert_same_rows, collect_rows

ALPHABETS = {"aa": "abcdefghij", "el": "αβγδεζηθ", "zz": "hijklmnopq"}


@pytest.fixture(scope="module")
def identifier(spark):
    labels = ["aa"] * 300 + ["el", "zz"] * 10
    return train_identifier(
        documents(
            spark,
            [(i, prose(i, 60, ALPHABETS[lang]), lang) for i, lang in enumerate(labels)],
        )
    )


def random_windows():
    rng = np.random.default_rng(1)
    return rng.integers(
        256, size=(300, network.WINDOW_BYTES), dtype=np.uint8
    ), rng.integers(3, size=300)


def test_gradients_match_finite_differences():
    weights = network.init_weights(3, np.random.default_rng(0))
    assert_gradients_match_finite_differences(
        weights, lambda w: network.loss_and_gradients(w, *random_windows())
    )


def test_pair_lookup_tables_match_training_convolution():
    weights, (windows, labels) = (
        network.init_weights(3, np.random.default_rng(0)),
        random_windows(),
    )
    label_log_probs = network.WindowClassifier(weights).log_probabilities(windows)[
        np.arange(len(labels)), labels
    ]
    assert -label_log_probs.mean() == pytest.approx(
        network.loss_and_gradients(weights, windows, labels)[0], rel=1e-5
    )


def test_held_out_accuracy(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample["documents"]}
    rows = collect_rows(predict_languages(spark, sample.folder))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in rows
        if held_out
    ]
    assert sorted(row[:2] for row in rows) == [
        (i, zlib.crc32(str(i).encode()) % 3 == 1) for i in sorted(labels)
    ]
    assert np.mean(is_correct) > 0.98


def reference_language_prediction(identifier, text):
    """Return the expected language and score, using a naive convolution over each 64-byte window."""
    weights = identifier.weights
    logits = 0
    known_lang_prob = 0
    data = text.encode().lower().translate(bytes.maketrans(b"\t\n\v\f\r", b" " * 5))
    for start in range(0, len(data), 61):
        window, fraction = data[start : start + 64].ljust(64, b"\xff"), len(
            data[start : start + 61]
        ) / len(data)
        responses = [
            sum(weights["filters"][tap, window[pos + tap]] for tap in range(4))
            for pos in range(61)
        ]
        features = np.maximum(
            np.max(responses, axis=0) + weights["filter_bias"], 0
        ).astype(float)
        odds = np.exp(features @ weights["output"] + weights["output_bias"])
        logits = logits + fraction * np.log(odds[:-1])
        known_lang_prob = known_lang_prob + fraction * odds[:-1].sum() / odds.sum()
    return identifier.languages[logits.argmax()], pytest.approx(
        known_lang_prob / np.exp(logits - logits.max()).sum(), rel=1e-3
    )


def test_scores_match_per_window_reference(spark, identifier):
    texts = [
        "I",
        "H\tI\nj",
        "ab" * 30 + "q",
        "xw" * 31,
        *(prose(i, i, "abhijkqαβ") for i in range(1, 30)),
    ]
    predictions = collect_rows(
        identify_languages(documents(spark, enumerate(texts)), identifier).orderBy(
            "doc_id"
        )
    )
    assert [row[-2:] for row in predictions] == [
        reference_language_prediction(identifier, text) for text in texts
    ]


def test_filter_drops_gibberish_and_unknown_scripts_and_keeps_clean_documents(
    spark, sample
):
    docs = read_documents(spark, sample.folder)
    model = train_identifier(docs.filter("doc_id % 2 = 0"))
    assert (
        filter_by_language_score(docs.filter("doc_id % 2 = 1"), model).count()
        >= 0.99 * docs.count() / 2
    )
    # Synthetic test data: random words generated from each of these alphabets.
    scripts = [
        "bcdfghjklmnpqrstvwxz",
        "abcdefghijklmnopqrstuvwxyz",
        "αβγδεζηθικλμνξοπρστυφχψω",
        "абвгдежзиклмнопрст",
    ]
    scripts += [
        "ابتثجحخدذرزسش",
        "कखगघचछजझटठ",
        "的一是不了人我在有他这中",
        "あいうえおかきくけこ",
    ]
    gibberish_rows = [
        (i, prose(i, 20 + i, script), None, script)
        for script in scripts
        for i in range(100)
    ]
    retained_counts = (
        filter_by_language_score(documents(spark, gibberish_rows), model)
        .groupBy("source")
        .count()
    )
    assert all(count < 10 for _, count in collect_rows(retained_counts))


def test_prediction_uses_full_text_even_for_rare_language(spark, identifier):
    text = f"{prose(1, 3_000)} {prose(2, 60_000, ALPHABETS['zz'])}"
    predictions = identify_languages(documents(spark, [(1, text, "aa")]), identifier)
    assert collect_rows(predictions.select("lang_pred")) == [("zz",)]


def test_handles_edge_cases_and_column_name_collisions(spark, identifier):
    docs = with_clashing_columns(
        documents(spark, [*edge_case_rows(), (1, "12 + 3 = ?")]), "score"
    )
    predictions = identify_languages(docs, identifier)
    assert (
        predictions.columns == [*docs.columns, "lang_pred"]
        and explain_plan(predictions).count("ArrowEvalPython") == 1
    )
    rows = collect_rows(predictions.select("text", "lang_pred", "score"))
    assert len(rows) == docs.count()
    for text, predicted, score in rows:
        assert (
            0 < score <= 1
            if any(map(str.isalpha, text or ""))
            else (predicted, score) == ("und", 0)
        )

    filtered = filter_by_language_score(docs, identifier, min_score=0.9)
    assert filtered.columns == docs.columns
    expected = [(text, "score") for text, _, score in rows if score >= 0.9]
    assert_same_rows(collect_rows(filtered.select("text", "score")), expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    samples = []
    monkeypatch.setattr(
        network, "train", lambda windows, *args: samples.append(windows)
    )
    rows = [*edge_case_rows(), *((i, prose(i, 200), "bb") for i in range(200))]
    for partitions in (1, 5):
        train_identifier(
            with_clashing_columns(documents(spark, rows, partitions)), max_windows=100
        )
    assert 50 < len(samples[0]) <= 100 and np.array_equal(*samples)


def test_handles_unlabelled_and_empty_input(spark):
    unlabelled = documents(spark, [(1, "words")])
    identifier = train_identifier(unlabelled)
    assert collect_rows(
        identify_languages(unlabelled, identifier).select("lang_pred", "score")
    ) == [("und", 0)]
    assert identify_languages(
        documents(spark, []), train_identifier(documents(spark, []))
    ).isEmpty()
