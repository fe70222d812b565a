"""Tests for key alias detection, including partitioning by input size. All input lines are synthetic."""

import json

from pyspark.sql.functions import col, concat, format_string, lit, repeat

from feedmill.plans.quality.key_aliases import find_key_aliases
from tests.support.tables import assert_same_rows, collect_rows

MAPPINGS = "mapping_id bigint, key_level string, json_keys array<string>"


def test_task_count_scales_with_input_size_not_core_count(spark):
    sc = spark.sparkContext
    size_mb = 32 * sc.defaultParallelism
    record = format_string(
        '{"club_id":%d,"name":"club %d","title":"club %d"', "id", "id", col("id") % 8
    )
    lines_df = spark.range(size_mb).select(
        concat(record, repeat(lit(" "), 2**20), lit("}")).alias("line_text")
    )
    sc.setLocalProperty("spark.jobGroup.id", "aliases")
    try:
        actual = collect_rows(
            find_key_aliases(
                lines_df, spark.createDataFrame([(1, "club", ["name"])], MAPPINGS)
            )
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert actual == [(1, "title", size_mb, 8, 8 / size_mb)]

    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup("aliases")
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts = [
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    ]
    assert sum(count >= size_mb / 16 for count in task_counts) == 3


def test_club_with_many_values_is_counted_once_and_separately_from_player_with_same_id(
    spark,
):
    records = [
        {"club_id": "A", "name": f"n{i}", "title": f"n{i + 498}", "city": f"c{i}"}
        for i in range(500)
    ] * 2
    records += [
        {"club_id": "B", "nome": "b"},
        {"club_id": "B", "title": "n1"},
        {"club_id": "C", "title": "c"},
    ]
    records += [
        {"players": [{"player_id": "A", "name": "c1", "city": "n1", "alias": "c1"}]}
    ]
    lines_df = spark.createDataFrame(
        [(json.dumps(record),) for record in records], "line_text string"
    )
    mappings_df = spark.createDataFrame(
        [(1, "club", ["name", "nome"]), (2, "player", ["name"])] * 2, MAPPINGS
    )
    assert_same_rows(
        collect_rows(find_key_aliases(lines_df, mappings_df)),
        [(1, "title", 2, 1, 0.5), (2, "alias", 1, 1, 1.0)],
    )
