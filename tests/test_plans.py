"""Tests for the physical plan properties that determine how jobs scale to large inputs."""

import contextlib
import io
import re

import pytest

from feedmill.catalog import jobs
from feedmill.clubs.feed import CLUB_FEED, PLAYERS
from feedmill.operators.classify import ACCEPTED, has_status, with_members
from feedmill.operators.feed import process_lines
from feedmill.operators.mapping import explode_output
from feedmill.plans.ingest.nested_tables import with_nested_rows
from feedmill.plans.quality.nested_paths import count_shallow_fields
from feedmill.plans.warehouse.snapshots import top_scorers
from feedmill.sources.lines import read_lines, stream_lines


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def test_lines_are_parsed_once_without_python_or_shuffle(spark, tmp_path):
    processed_df = process_lines(read_lines(spark, str(tmp_path)), CLUB_FEED)
    plan = get_query_plan(
        explode_output(processed_df.where(has_status(ACCEPTED)), PLAYERS).where(
            "age = '27' AND club_id <> ''"
        )
    )
    assert plan.count("from_json(StructField(pair,ArrayType(StructType") == 1
    assert not re.search("Exchange|Python|Arrow|Pandas", plan)


def test_shallow_fields_are_counted_in_jvm_with_single_parse(spark, tmp_path):
    plan = get_query_plan(count_shallow_fields(read_lines(spark, str(tmp_path))))
    assert plan.count("from_json(StructField(pair,") == 1
    assert not re.search("Python|Arrow|Pandas", plan)


def test_nested_rows_are_built_without_shuffle_or_aggregation(spark, tmp_path):
    plan = get_query_plan(
        with_nested_rows(with_members(read_lines(spark, str(tmp_path))))
    )
    assert plan.count("from_json(StructField(pair,") == 1 and not re.search(
        "Exchange|Aggregate|Union", plan
    )


def test_ordered_csv_is_read_in_single_scan(spark, sample):
    plan = get_query_plan(jobs()["write_ordered_csv"](spark, sample.folder))
    assert plan.count("ReadSchema") == 1 and not re.search("Exchange|MapInArrow", plan)


def test_stream_line_numbering_does_not_send_line_text_to_python(spark, tmp_path):
    plan = get_query_plan(stream_lines(spark, str(tmp_path), max_bytes_per_batch=1))
    assert re.findall(r"_count_runs\((\w+)\([^()]*\)\)", plan) == ["xxhash64"]
    assert "MapInArrow" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "unnest_players",
        "find_oversize_lines",
        "verify_csv_exports",
        "normalize_dates",
        "apply_custom_rule",
    ],
)
def test_row_level_jobs_run_in_jvm_without_shuffle(spark, sample, name):
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_query_plan(jobs()[name](spark, sample.folder)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "audit_file_encoding",
        "classify_lines",
        "field_value_text",
        "validate_rule_chain",
    ],
)
def test_jobs_that_repartition_small_inputs_do_not_shuffle_large_inputs(
    spark, sample, monkeypatch, name
):
    monkeypatch.setattr("feedmill.sources.parquet.input_bytes", lambda df: 2**50)
    assert not re.search(
        "Exchange|Python|Arrow|Pandas",
        get_query_plan(jobs()[name](spark, sample.folder)),
    )


@pytest.mark.parametrize(
    ("name", "unread"),
    [
        ("championship_label_verdicts", "club_id"),
        ("apply_custom_converter", "players"),
        ("golden_club_records", "players"),
        ("diff_feed_against_legacy", "players"),
        ("top_scorers", "stadium"),
        ("top_scorers", "nationality"),
        ("latest_club_snapshot", "player_name"),
        ("squad_summary", "player_name"),
        ("measure_delivery_delays", "raw_line"),
    ],
)
def test_scans_prune_unused_columns(spark, sample, name, unread):
    schemas = re.findall(
        "ReadSchema: .*", get_query_plan(jobs()[name](spark, sample.folder))
    )
    assert schemas and not any(unread in schema for schema in schemas)


def test_window_group_limit_is_applied_before_shuffle(spark, sample):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(top_scorers(spark, sample.folder)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
@pytest.mark.parametrize(
    "name", ["similar_club_names", "players_with_club_as_of", "detect_schema_drift"]
)
def test_jobs_avoid_cross_joins(spark, sample, name):
    assert not re.search(
        "CartesianProduct|NestedLoop",
        get_query_plan(jobs()[name](spark, sample.folder)),
    )
