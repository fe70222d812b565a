"""A table-driven chain of validation rules, with per-rule impact analysis."""

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    size,
    struct,
    when,
)

from feedmill.clubs.feed import PLAYERS_KEY, player_count
from feedmill.clubs.tables import collect_config_rows, read_messages, read_table
from feedmill.operators.classify import parse_records
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.rules import (
    Rule,
    array_rule,
    date_rule,
    integer_rule,
    required_keys,
    label_rule,
    text_rule,
)


def rules_from_table(rules: DataFrame) -> dict[int, Rule]:
    """Build the rule chain from a rules table, keyed and ordered by ``rule_id``."""
    return {
        row.rule_id: _build_rule(row) for row in collect_config_rows(rules, "rule_id")
    }


def find_first_failed_rules(
    lines: DataFrame, chain: dict[int, Rule], *keep_cols: str
) -> DataFrame:
    """Return ``is_valid`` for each record, with the id and reason of the first failed rule, if any."""
    record = col("record")
    failure = col("failure")
    failures = [
        when(rule.fails(record), _failure_struct(rule_id, rule.reason))
        for rule_id, rule in chain.items()
    ]
    parsed = parse_records(lines, required_keys(chain.values()))
    validated = evaluate_once(
        parsed, "failure", coalesce(*failures, _failure_struct(None, None))
    )
    return validated.select(
        *keep_cols, failure["failed_rule_id"].isNull().alias("is_valid"), "failure.*"
    )


def compute_rule_impact(lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Count total, first and sole failures per rule, attributing dropped players to the first failed rule."""
    chain = rules_from_table(rules)
    failed_rule_ids = [
        when(rule.fails(col("record")), rule_id) for rule_id, rule in chain.items()
    ]
    parsed = parse_records(lines, [*required_keys(chain.values()), PLAYERS_KEY])
    validated = evaluate_once(
        parsed, "failures", array_compact(array(*failed_rule_ids).cast("array<bigint>"))
    )
    failures = validated.select(
        "failures", "record", posexplode("failures").alias("rank", "rule_id")
    )
    is_first_failure = col("rank") == 0
    impact = failures.groupBy("rule_id").agg(
        count("*").alias("failed"),
        count_if(is_first_failure).alias("failed_first"),
        count_if(size("failures") == 1).alias("failed_alone"),
        F.sum(when(is_first_failure, player_count())).alias("players_dropped"),
    )
    return rules.select("rule_id", "reason").join(impact, "rule_id", "left").fillna(0)


def validate_rule_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every received record against the ``validation_rules`` table and report its first failure."""
    chain = rules_from_table(read_table(spark, data_dir, "validation_rules"))
    return find_first_failed_rules(read_messages(spark, data_dir), chain, "message_id")


def rule_impact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each rule in the ``validation_rules`` table rejects, for review before changing the chain."""
    return compute_rule_impact(
        read_messages(spark, data_dir), read_table(spark, data_dir, "validation_rules")
    )


def _build_rule(row: Row) -> Rule:
    """Build a rule from a config row. An unrecognized ``check_kind`` passes every record."""
    match row.check_kind:
        case "text":
            return text_rule(row.reason, row.json_key)
        case "label":
            return label_rule(row.reason, row.json_key, row.allowed_labels or ())
        case "date":
            return date_rule(row.reason, row.json_key)
        case "integer":
            return integer_rule(row.reason, row.json_key, row.min_value, row.max_value)
        case "array":
            return array_rule(row.reason, row.json_key, row.min_value, row.max_value)
        case _:
            return Rule(row.reason, lambda record: lit(True))


def _failure_struct(rule_id: int | None, reason: str | None) -> Column:
    return struct(
        lit(rule_id).cast("bigint").alias("failed_rule_id"),
        lit(reason).cast("string").alias("reason"),
    )
