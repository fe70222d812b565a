"""Run report counters. They are additive, so they can be aggregated globally, per group or per batch."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when

from feedmill.operators.classify import (
    ACCEPTED,
    BLANK,
    DEAD_LETTER_STATUSES,
    ERROR,
    FILTERED,
    INVALID_STATUSES,
    has_status,
)

LINE_COUNTER = "linhas_lidas"
INVALID_COUNTER = "linhas_json_invalido"
DEAD_LETTER_COUNTER = "linhas_dlq"
PARENT_COUNTER = "clubes_escritos"
CHILD_COUNTER = "jogadores_escritos"
ERROR_COUNTER = "erros_processamento"

# Maps each counter's name in the report to the line statuses it counts.
_COUNTED_STATUSES = {
    LINE_COUNTER: (BLANK, *INVALID_STATUSES, FILTERED, ACCEPTED, ERROR),
    "linhas_vazias": (BLANK,),
    INVALID_COUNTER: INVALID_STATUSES,
    DEAD_LETTER_COUNTER: DEAD_LETTER_STATUSES,
    "clubes_filtrados": (FILTERED,),
    PARENT_COUNTER: (ACCEPTED,),
    CHILD_COUNTER: (ACCEPTED,),
    ERROR_COUNTER: (ERROR,),
}
COUNTER_NAMES = tuple(_COUNTED_STATUSES)


def line_counters(child_count: Column) -> dict[str, Column]:
    """Return each counter's increment for a classified line: 1 (or its child count) if the status matches, else 0."""
    return {
        name: when(has_status(*statuses), child_count if name == CHILD_COUNTER else 1)
        .otherwise(0)
        .cast("bigint")
        for name, statuses in _COUNTED_STATUSES.items()
    }


def run_counters(child_count: Column) -> list[Column]:
    """Return the eight counters as aggregates over classified lines. All are 0 for empty input."""
    return [
        total(increment).alias(name)
        for name, increment in line_counters(child_count).items()
    ]


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(column), lit(0))
