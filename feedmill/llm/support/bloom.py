"""Blocked Bloom filters as DataFrames, built and probed with SQL functions alone.

A key sets one bit in each quarter of one 64-bit word, and a filter is a table of pages of words, so probing takes a
single broadcast lookup. A filter never has more than ``max_words``: with more keys it only gets denser and lets more
rows through to the exact step that must follow it.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    floor,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from feedmill.llm.support.frames import unique_column_name
from feedmill.sources.workspace import materialize

# 128 MB of bits. A filter of this size passes under 1% of the strangers at 67 million keys, and a fifth at 270 million.
MAX_WORDS = 1 << 24

_BITS_PER_KEY = 4
_SECTOR_BITS = 64 // _BITS_PER_KEY
_KEYS_PER_WORD = 4
_WORDS_PER_PAGE = 16
# A counting filter is this many times as large as the one that is kept of it.
_FOLDING = 4


@dataclass(frozen=True)
class BloomFilter:
    """A set of keys that may answer "perhaps" for a stranger, but never "no" for a member."""

    pages: DataFrame
    words: int

    @classmethod
    def of_keys(
        cls, rows: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """A filter of all keys that occur in the rows. They are read twice, so they should be stored."""
        words = min(rows.count() // _KEYS_PER_WORD + 1, max_words)
        return cls._folded(
            rows.select(
                _word_index(key, words).alias("word"), _key_mask(key).alias("bits")
            ),
            words,
        )

    @classmethod
    def of_repeated_keys(
        cls, rows: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """A filter of the keys that occur more than once in stored rows, found without grouping by key.

        A counting filter, sized for all rows and never gathered, tells which bits are set at least twice. Words with
        too few such bits to match any key are left out, and the rest is folded to at most ``max_words``.
        """
        needed = rows.count() // 2 // _KEYS_PER_WORD + 1
        words = min(needed, max_words)
        counting_words = -(-needed // words) * words * _FOLDING
        cells = rows.select(
            _word_index(key, counting_words).alias("word"),
            explode(array(*_key_bits(key))).alias("bit"),
        )
        set_twice = cells.groupBy("word", "bit").count().filter(col("count") > 1)
        packed = set_twice.groupBy("word").agg(bit_or("bit").alias("bits"))
        return cls._folded(packed.filter(bit_count("bits") >= _BITS_PER_KEY), words)

    def perhaps(self, rows: DataFrame, key: Column) -> DataFrame:
        """The rows whose key may be in the filter. Nothing is shuffled."""
        return self._probe(rows, key, "left_semi")

    def surely_not(self, rows: DataFrame, key: Column) -> DataFrame:
        """All rows that :meth:`perhaps` leaves out."""
        return self._probe(rows, key, "left_anti")

    @classmethod
    def _folded(cls, entries: DataFrame, words: int) -> "BloomFilter":
        page, place = _page_and_offset(col("word") % words)
        each_word = ", ".join(
            f"bit_or(if(place = {at}, bits, 0))" for at in range(_WORDS_PER_PAGE)
        )
        placed = entries.select(page.alias("page"), place.alias("place"), "bits")
        return cls(
            materialize(
                placed.groupBy("page").agg(expr(f"array({each_word}) AS words")),
                "bloom",
            ),
            words,
        )

    def _probe(self, rows: DataFrame, key: Column, how: str) -> DataFrame:
        value, number, words = (
            unique_column_name(rows, name) for name in ("_key", "_page", "_words")
        )
        # As a generator's output, a costly key is computed once and not copied into each use in the condition.
        keyed = rows.withColumn(value, explode(array(key)))
        mask, (page, place) = _key_mask(col(value)), _page_and_offset(
            _word_index(col(value), self.words)
        )
        matches = (page == col(number)) & (col(words)[place].bitwiseAND(mask) == mask)
        return keyed.join(broadcast(self.pages.toDF(number, words)), matches, how).drop(
            value
        )


def bloom_prefilter(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Ahead of a join, leave out nearly all rows whose ``key`` a stored table lacks, so that they are not shuffled."""
    return BloomFilter.of_keys(stored, col(key)).perhaps(rows, col(key))


def _word_index(key: Column, words: int) -> Column:
    return pmod(xxhash64(key), lit(words))


def _page_and_offset(word: Column) -> tuple[Column, Column]:
    return floor(word / _WORDS_PER_PAGE), (word % _WORDS_PER_PAGE).cast("int")


def _key_bits(key: Column) -> list[Column]:
    draws = (
        shiftright(F.hash(key), 8 * quarter).bitwiseAND(_SECTOR_BITS - 1)
        for quarter in range(_BITS_PER_KEY)
    )
    one = lit(1).cast("bigint")
    return [
        call_function("shiftleft", one, draw + quarter * _SECTOR_BITS)
        for quarter, draw in enumerate(draws)
    ]


def _key_mask(key: Column) -> Column:
    return reduce(operator.add, _key_bits(key))
