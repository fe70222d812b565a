"""Visit every value of nested records, to any depth.

A *node* is a ``value`` with its ``route`` from the root and its ``depth``; arrays and objects are nodes too. The first
levels are expanded by expressions within the record's own row, each container being parsed once. The rare containers
below them are set aside, and only those are walked in Python, where depth costs nothing extra.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    octet_length,
    replace,
    sequence,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from feedmill.functions.json_scan import integers_of_any_length
from feedmill.functions.json_values import (
    array_elements,
    for_python,
    object_members,
    to_python,
)
from feedmill.operators.evaluate import evaluate_once

SHALLOW_LEVELS = 5

_NODES_TYPE = pa.list_(
    pa.struct([("route", pa.string()), ("depth", pa.int32()), ("value", pa.string())])
)


@dataclass(frozen=True)
class PathNotation:
    """How a route is spelled: its start, what precedes a key and a position, and the replacements within a key."""

    root: str
    key_step: str
    array_step: str
    positions: bool
    escapes: tuple[tuple[str, str], ...] = ()


# As in $.players[].age.
JSON_PATH_NOTATION = PathNotation("$", ".", "[]", positions=False)


def with_nodes(
    records: DataFrame, notation: PathNotation, show: Callable[[Column], Column]
) -> DataFrame:
    """Replace the records' ``members`` by two arrays.

    ``nodes`` holds what ``show`` makes of each node of the first levels. ``deep`` holds the non-empty containers of
    the last of these, for :func:`nodes_below`.
    """

    def member_nodes(route: Column, depth: Column, members: Column) -> Column:
        def step(member: Column) -> Column:
            key = reduce(
                lambda text, pair: replace(text, *map(lit, pair)),
                notation.escapes,
                member["json_key"],
            )
            return _node_struct(
                concat(route, lit(notation.key_step), key), depth, member["value"]
            )

        return transform(members, step)

    def children(node: Column) -> Column:
        route = node["route"]
        depth = node["depth"] + 1
        value = node["value"]

        def element(item: Column, at: Column) -> Column:
            position = [at.cast("string")] if notation.positions else []
            return _node_struct(
                concat(route, lit(notation.array_step), *position), depth, item
            )

        return coalesce(
            member_nodes(route, depth, object_members(value)),
            transform(array_elements(value), element),
        )

    def descend(state: Column, level: Column) -> Column:
        containers = F.filter(state["front"], _has_children)
        front = when(
            level < SHALLOW_LEVELS, flatten(transform(containers, children))
        ).otherwise(containers)
        return struct(
            concat(state["seen"], transform(state["front"], show)).alias("seen"),
            front.alias("front"),
        )

    none = transform(array().cast(from_arrow_type(_NODES_TYPE)), show)
    outset = struct(
        none.alias("seen"),
        member_nodes(lit(notation.root), lit(1), col("members")).alias("front"),
    )
    walked = evaluate_once(
        records,
        "_walk",
        aggregate(sequence(lit(1), lit(SHALLOW_LEVELS)), outset, descend),
    )
    return walked.withColumns(
        {"nodes": col("_walk.seen"), "deep": col("_walk.front")}
    ).drop("_walk", "members")


def walk_deep_nodes(
    deep: Column, notation: PathNotation, show: Callable[[Column], Column]
) -> Column:
    """What ``show`` makes of all nodes inside the ``deep`` containers of a record. It sees containers as empty."""

    def walk_batch(records: pa.Array) -> pa.Array:
        with integers_of_any_length():
            return pa.array(
                [
                    list(_iter_descendants(starts, notation))
                    for starts in records.to_pylist()
                ],
                _NODES_TYPE,
            )

    handed_over = transform(
        deep,
        lambda node: _node_struct(
            node["route"], node["depth"], for_python(node["value"])
        ),
    )
    return transform(
        arrow_udf(walk_batch, from_arrow_type(_NODES_TYPE))(handed_over), show
    )


def _node_struct(route: Column, depth: Column, value: Column) -> Column:
    return struct(route.alias("route"), depth.alias("depth"), value.alias("value"))


def _has_children(node: Column) -> Column:
    value = node["value"]
    return (value.startswith("{") | value.startswith("[")) & (octet_length(value) > 2)


def _iter_descendants(
    starts: list[dict], notation: PathNotation
) -> Iterator[tuple[bytes, int, bytes | None]]:
    def escaped(key: str) -> str:
        return reduce(lambda text, pair: text.replace(*pair), notation.escapes, key)

    pending = [
        (start["route"], start["depth"] + 1, to_python(start["value"]))
        for start in starts
    ]
    while pending:
        route, depth, container = pending.pop()
        if isinstance(container, dict):
            steps = (
                (notation.key_step + escaped(key), value)
                for key, value in container.items()
            )
        else:
            steps = (
                (notation.array_step + str(at) * notation.positions, value)
                for at, value in enumerate(container)
            )
        for step, value in steps:
            if isinstance(value, dict | list):
                pending.append((route + step, depth + 1, value))
                value = type(value)()
            marked = (
                " " + value.replace('"', '" ')
                if isinstance(value, str)
                else json.dumps(value)
            )
            shown = None if value is None else marked.encode(errors="replace")
            yield (route + step).encode(errors="replace"), depth, shown
