"""Small test corpora. All text is synthetic."""

import contextlib
import io
import random
import re
import string

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
# Names that collide with the operators' internal columns, plus some that need quoting.
CLASHING_NAMES = "row key node digest draw slice count word bits _key _page _verdict given document a.b x`y".split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def prose(seed, word_count, alphabet="abcdefghij"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(word_count)
    )


def words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER_CASE if lower else {})
    )


def edge_case_rows():
    """Return rows covering nulls in every column, empty, blank and very long texts, and duplicate rows and ids."""
    duplicate_row = (900, prose("twice", 70), "aa", "s1")
    return [
        (None, None, None, None),
        (None, prose("unnamed", 70), "aa", "s1"),
        (-(2**63), "", "aa", ""),
        (2**63 - 1, " \t\r\n\v\f", None, "s1"),
        (901, None, "aa", None),
        (902, "É\0\xa0\U0001f600 <|endoftext|> #", "aa", "s2"),
        (902, prose("same id", 9), "aa", "s2"),
        (903, prose("long", 60_000), "aa", "s2"),
        (904, "x" * 70_000, "aa", None),
        duplicate_row,
        duplicate_row,
    ]


def documents(spark, rows, partitions=3):
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(docs, *extra_names):
    return docs.select(
        "*", *(lit(name).alias(name) for name in (*CLASHING_NAMES, *extra_names))
    )


def explain_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def capture_plans(monkeypatch, df):
    """Return a list that collects the query plan of every subsequent DataFrame write."""
    plans, original_write = [], type(df).write
    monkeypatch.setattr(
        type(df),
        "write",
        property(
            lambda self: plans.append(explain_plan(self)) or original_write.fget(self)
        ),
    )
    return plans
