"""An exact edit-distance self-join that uses blocking to avoid comparing all pairs in a group.

If two strings are within k edits and the shorter is split into k + 1 segments, one segment appears unchanged in the
other, near its original position (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2011). Segments therefore serve as
blocking keys. A frequent segment such as "ESPORTE CLUBE" produces an oversized block. Instead of being compared, its
strings are blocked again on the remainders left after removing that segment, which must also be within k edits, so the
size limit never drops a match. An oversized block that cannot be split further contains mostly similar strings; it is
partitioned into tiles to distribute the comparisons across tasks.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_position,
    bit_count,
    call_function,
    ceil,
    col,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    overlay,
    pmod,
    regexp_extract_all,
    reverse,
    sequence,
    split,
    struct,
    substr,
    when,
    xxhash64,
    zip_with,
)

from feedmill.functions.edit_distance import edit_distance, may_be_within_distance
from feedmill.operators.evaluate import evaluate_once
from feedmill.operators.lookup import salted_lookup_join
from feedmill.sources.parquet import spread
from feedmill.sources.workspace import materialize

MAX_BLOCK_PAIRS = 16_384
# A block's probe rows are replicated to every tile, which is only worthwhile with at least this many strings per tile.
_MIN_TILE_TEXTS = 16


def find_similar_pairs(
    texts: DataFrame, max_edits: int, max_block_pairs: int = MAX_BLOCK_PAIRS
) -> DataFrame:
    """Find all pairs of distinct ``text`` values per ``scope`` with a Levenshtein distance of at most ``max_edits``.

    Returns ``scope``, ``text_a``, ``text_b`` and ``edit_distance``, with ``text_a < text_b``. ``max_block_pairs`` only
    controls when a block is split further; it does not affect the result.
    """
    deduped = (
        texts.select("scope", "text")
        .distinct()
        .withColumn("letters", _char_parity_signature(col("text")))
    )
    block_rows = _block_by_length(spread(materialize(deduped, "texts")), max_edits)
    finalized = []
    while True:
        block_rows = _block_by_segment(block_rows, max_edits)
        oversized = materialize(
            _find_oversized_blocks(block_rows, max_block_pairs), "crowded"
        )
        if oversized.isEmpty():
            all_rows = reduce(
                DataFrame.unionByName,
                [*finalized, block_rows.withColumn("tiles", lit(1))],
            )
            return _find_verified_pairs(all_rows, max_edits)
        flagged = materialize(
            salted_lookup_join(block_rows, oversized, ["block"], spread_by="text"),
            "blocks",
        )
        should_split = col("tiles").isNotNull() & (col("width") > max_edits)
        finalized.append(flagged.filter(~should_split).fillna(1, ["tiles"]))
        block_rows = _strip_common_affixes(flagged.filter(should_split))


def _char_parity_signature(text: Column) -> Column:
    """Compute a 64-bit signature with one parity bit per character bucket. A single edit flips at most two bits."""

    def flip_bit(acc: Column, char: Column) -> Column:
        return acc.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), F.ascii(char) % 64)
        )

    return aggregate(
        regexp_extract_all(text, lit("(?s)."), 0), lit(0).cast("bigint"), flip_bit
    )


def _block_by_length(texts: DataFrame, max_edits: int) -> DataFrame:
    """Build the initial blocks, one per ``scope`` and ``width``.

    Each string is indexed by its own length and emitted as a probe for every length an equal or shorter match can have.
    """
    roles = [(False, 0), *((True, length_diff) for length_diff in range(max_edits + 1))]
    role = inline(
        array(
            *(
                struct(lit(is_probe), lit(length_diff))
                for is_probe, length_diff in roles
            )
        )
    )
    exploded = texts.select("*", role.alias("is_probe", "surplus"))
    width = length("text") - col("surplus")
    block_rows = exploded.withColumns(
        {"rest": col("text"), "width": width, "block": xxhash64("scope", width)}
    )
    return block_rows.filter(col("width") >= 0)


def _block_by_segment(block_rows: DataFrame, max_edits: int) -> DataFrame:
    """Split each block by the segments of its rows' remainders (``rest``), removing the shared segment from each."""
    segment = col("piece")
    length_diff = col("surplus")
    width = col("width")
    remainder = col("rest")
    start, end = (
        floor(width * boundary / (max_edits + 1)).cast("int")
        for boundary in (segment, segment + 1)
    )
    size, offset = end - start, start + col("shift")
    # At least one unchanged segment has no more edits than segments on each side of it, which bounds the shift.
    segments_after = max_edits - segment
    shifts = sequence(
        greatest(-segment, length_diff - segments_after),
        least(segment, length_diff + segments_after),
    )
    return (
        block_rows.withColumn("piece", explode(sequence(lit(0), lit(max_edits))))
        .withColumn(
            "shift", explode(when(col("is_probe"), shifts).otherwise(array(lit(0))))
        )
        .filter(offset.between(0, width + length_diff - size))
        .select(
            "scope",
            "text",
            "letters",
            "is_probe",
            "surplus",
            overlay(remainder, lit(""), offset + 1, size).alias("rest"),
            (width - size).alias("width"),
            xxhash64("block", segment, substr(remainder, offset + 1, size)).alias(
                "block"
            ),
        )
    )


def _find_oversized_blocks(block_rows: DataFrame, max_block_pairs: int) -> DataFrame:
    """Return the blocks that exceed ``max_block_pairs``, with the number of ``tiles`` to use if they cannot be split."""
    text_count = count_if(~col("is_probe"))
    tile_count = ceil(
        text_count
        * least(count_if("is_probe") / max_block_pairs, lit(1 / _MIN_TILE_TEXTS))
    )
    is_oversized = count_if("is_probe").cast("double") * text_count > max_block_pairs
    return (
        block_rows.groupBy("block")
        .agg(when(is_oversized, tile_count).alias("tiles"))
        .dropna()
    )


def _strip_common_affixes(block_rows: DataFrame) -> DataFrame:
    """Strip the prefix and suffix common to all ``rest`` values in a block. Edit distances are unaffected.

    Segments taken from a common affix would reproduce the block instead of splitting it.
    """

    def common_prefix_len(text: Column) -> Column:
        char_matches = zip_with(
            split(F.min(text), ""), split(F.max(text), ""), lambda a, b: a.eqNullSafe(b)
        )
        return (array_position(array_append(char_matches, False), False) - 1).cast(
            "int"
        )

    remainder, width = col("rest"), col("width")
    affixes = block_rows.groupBy("block").agg(
        common_prefix_len(remainder).alias("head"),
        common_prefix_len(reverse(remainder)).alias("tail"),
    )
    new_width = greatest(width - col("head") - col("tail"), lit(0))
    stripped = {
        "rest": substr(remainder, col("head") + 1, new_width + col("surplus")),
        "width": new_width,
    }
    return salted_lookup_join(
        block_rows, materialize(affixes, "ends"), ["block"], spread_by="text"
    ).withColumns(stripped)


def _generate_candidate_pairs(block_rows: DataFrame, max_edits: int) -> DataFrame:
    """Return the pairs within each tile that pass the prefilters, which are applied cheapest first."""
    a = (
        block_rows.filter(~col("is_probe"))
        .withColumn("tile", pmod(xxhash64("text"), "tiles"))
        .alias("a")
    )
    b = (
        block_rows.filter("is_probe")
        .withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
        .alias("b")
    )
    # Equal-length strings join in both directions; keep only one ordering.
    is_ordered = (col("b.surplus") > 0) | (col("a.text") < col("b.text"))
    similar_signatures = (
        bit_count(col("a.letters").bitwiseXOR(col("b.letters"))) <= 2 * max_edits
    )
    similar_remainders = may_be_within_distance(col("a.rest"), col("b.rest"), max_edits)
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it could broadcast far more than expected.
    return (
        a.join(b.hint("merge"), ["block", "scope", "tile"])
        .filter(when(is_ordered & similar_signatures, similar_remainders))
        .select(
            "scope",
            least("a.text", "b.text").alias("text_a"),
            greatest("a.text", "b.text").alias("text_b"),
        )
    )


def _find_verified_pairs(block_rows: DataFrame, max_edits: int) -> DataFrame:
    distance = edit_distance(col("text_a"), col("text_b"), max_edits)
    scored = evaluate_once(
        _generate_candidate_pairs(block_rows, max_edits).distinct(),
        "edit_distance",
        distance,
    )
    return scored.filter(col("edit_distance") > 0)
