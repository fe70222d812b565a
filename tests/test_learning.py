"""Tests for held-out model performance and label leakage."""

import json
import logging
import math
import random
import statistics
from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql.functions import col, count

from feedmill.clubs.feed import CLUBS
from feedmill.operators.cross_fit import cross_fit
from feedmill.plans.learning.abnormal_deliveries import learn_abnormal_deliveries
from feedmill.plans.learning.club_matches import learn_club_matches
from feedmill.plans.learning.market_values import learn_market_values
from feedmill.plans.learning.positions import learn_player_positions
from feedmill.sources.workspace import materialize_with_metrics
from tests.support.tables import Tables, assert_same_rows, collect_rows


@pytest.fixture(scope="module", autouse=True)
def after_an_observed_write(spark):
    """Run a write with observed metrics, which makes the session unserializable. The models must still work."""
    materialize_with_metrics(spark.range(1), "observed", rows_written=count("*"))


def test_position_model_beats_majority_class_baseline(spark, tables, caplog):
    with caplog.at_level(logging.INFO, "feedmill"):
        rows = collect_rows(learn_player_positions(spark, tables.folder))
    assert sorted(row[0] for row in rows) == sorted(
        {row["player_id"] for row in tables["legacy_players"]} - {None, ""}
    )
    label_counts = Counter(position for _, position, _, _ in rows if position)
    assert all(
        predicted in label_counts and 0 <= confidence <= 1
        for _, _, predicted, confidence in rows
    )
    accuracy = (
        sum(position == predicted for _, position, predicted, _ in rows)
        / label_counts.total()
    )
    assert accuracy > max(label_counts.values()) / label_counts.total() + 0.4
    assert f"'accuracy': {accuracy}" in caplog.text


def test_position_model_supports_high_cardinality_labels(spark, tmp_path):
    players = [
        {
            "row_id": i,
            "player_id": f"P{i}",
            "player_position": f"role {i % 80}",
            "shirt_number": str(i % 80),
        }
        for i in range(4_000)
    ]
    rows = collect_rows(
        learn_player_positions(
            spark, Tables.write(tmp_path, legacy_players=players).folder
        )
    )
    assert [
        label == predicted and confidence > 0.5
        for _, label, predicted, confidence in rows
    ] == [True] * 4_000


def test_market_value_model_beats_median_baseline(spark, tables):
    rows = collect_rows(learn_market_values(spark, tables.folder))
    assert len({player_id for player_id, _, _ in rows}) == len(rows)
    assert all(0 < predicted < math.inf for _, _, predicted in rows)
    log_values = [
        (math.log(actual), math.log(predicted))
        for _, actual, predicted in rows
        if actual
    ]
    median = statistics.median(actual for actual, _ in log_values)
    baseline_error = sum(abs(actual - median) for actual, _ in log_values)
    assert (
        sum(abs(actual - predicted) for actual, predicted in log_values)
        < 0.7 * baseline_error
    )


def test_club_match_model_exceeds_f1_threshold(spark, tables):
    rows = collect_rows(learn_club_matches(spark, tables.folder))
    labels = [
        (pair["pair_id"], pair["same_club"]) for pair in tables["club_pair_labels"]
    ]
    assert_same_rows([row[:2] for row in rows], labels)
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.5)
        for _, _, score, predicted in rows
    )
    confusion = Counter((label, predicted) for _, label, _, predicted in rows)
    true_positives = confusion[True, True]
    misclassified = confusion[True, False] + confusion[False, True]
    assert 2 * true_positives / (2 * true_positives + misclassified) > 0.9


def test_cross_fit_does_not_leak_subjects_across_folds(spark):
    examples_df = spark.range(300).selectExpr(
        "id", "id % 50 AS subject", "if(id % 7 = 0, NULL, 1) AS label"
    )

    def fit_predict(train_df, holdout_df):
        assert train_df.filter("label IS NULL").isEmpty() and not train_df.isEmpty()
        return holdout_df.join(train_df, "subject", "left_anti").select("id")

    assert cross_fit(examples_df, col("subject"), "label", fit_predict).count() == 300


def test_single_label_is_used_only_to_predict_other_subjects(spark, tmp_path):
    squad = [
        {"player_id": f"P{i}", "market_value": 500 if i == 0 else None}
        for i in range(12)
    ]
    rows = [
        {"row_id": i, "player_position": "Meia" if i == 0 else None, **player}
        for i, player in enumerate(squad)
    ]
    pairs = [{"pair_id": 1, "club_id_a": "A", "club_id_b": "B", "same_club": True}]
    pairs += [{"pair_id": 2, "club_id_a": "B", "club_id_b": "A", "same_club": None}]
    records = [{"record_id": 1, "received_at": datetime(2025, 1, 1), "players": squad}]
    data_dir = Tables.write(
        tmp_path, legacy_players=rows, club_records=records, club_pair_labels=pairs
    ).folder

    positions = {
        row[0]: row[2] for row in collect_rows(learn_player_positions(spark, data_dir))
    }
    assert positions["P0"] is None and set(positions.values()) == {None, "MEIA"}
    values = {
        row[0]: row[2] and round(row[2])
        for row in collect_rows(learn_market_values(spark, data_dir))
    }
    assert values["P0"] is None and set(values.values()) == {None, 500}
    assert [
        predicted for *_, predicted in collect_rows(learn_club_matches(spark, data_dir))
    ] == [False, False]


def test_anomaly_detection_uses_per_provider_baselines(spark, tmp_path):
    rng = random.Random(8)
    full_record = json.dumps({field.keys[0]: "value" for field in CLUBS.fields})
    sparse_record = json.dumps({"club_id": "v" * (len(full_record) - 15)})

    def make_file(provider, num_lines, malformed_rate=0.03, record=full_record):
        lines = [
            record[:-1] if rng.random() < malformed_rate else record
            for _ in range(num_lines)
        ]
        return {"provider": provider, "file_bytes": "\n".join(lines).encode()}

    normal_files = [make_file("small", rng.randint(20, 40)) for _ in range(30)]
    normal_files += [make_file("large", rng.randint(600, 1_200)) for _ in range(30)]
    normal_files += [
        make_file("dirty", rng.randint(150, 300), malformed_rate=0.5) for _ in range(30)
    ]
    anomalies = {
        "large_file": make_file("small", 900),
        "small_file": make_file("large", 0),
        "many_rejects": make_file("large", 900, malformed_rate=0.5),
        "missing_fields": make_file("small", 30, record=sparse_record),
    }
    files = [
        {"file_id": file_id, **row}
        for file_id, row in enumerate([*anomalies.values(), *normal_files])
    ]
    scored_df = learn_abnormal_deliveries(
        spark, Tables.write(tmp_path, feed_files=files).folder
    )
    assert scored_df.count() == len(files)
    assert sorted(
        collect_rows(scored_df.filter("is_abnormal").select("file_id", "findings"))
    ) == list(enumerate(anomalies))
