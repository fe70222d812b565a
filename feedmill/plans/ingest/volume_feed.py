"""Generate a synthetic club feed of any size for load testing the batch job."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    date_add,
    format_string,
    get,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from feedmill.clubs.tables import read_table
from feedmill.sources.filesystem import escape_glob
from feedmill.sources.workspace import work_folder

DEFAULT_RECORD_COUNT = 1_000_000

# The percentage of records in each championship, and the inclusive range of each uniformly sampled number.
CHAMPIONSHIP_MIX = {"SERIE A": 45, "SERIE B": 45, "SERIE C": 5, "SEM CAMPEONATO": 5}
RANGES = {
    "titles": (0, 50),
    "players": (0, 5),
    "age": (16, 40),
    "goals": (0, 100),
    "shirt_number": (1, 99),
}

_POSITIONS = ("Goleiro", "Zagueiro", "Lateral", "Volante", "Meia", "Atacante")
_COLORS = ("azul", "branco", "grená", "preto", "verde", "vermelho")
_RECORDS_PER_FILE = 200_000


def synthetic_clubs(
    spark: SparkSession,
    record_count: int,
    seed: int = 0,
    num_partitions: int | None = None,
    squad_sizes: tuple[int, int] = RANGES["players"],
) -> DataFrame:
    """Generate clubs with the feed's field names, each with a player count in the inclusive ``squad_sizes`` range.

    Every pseudorandom value is a hash of the seed, the record number and a per-field salt, so the output is
    deterministic regardless of partitioning or task retries.
    """
    record_number = col("id")
    ranges = RANGES | {"players": squad_sizes}
    club_id = format_string("CLUB-%d", record_number)

    def random_below(limit: int, salt: str, *extra_keys: Column) -> Column:
        return pmod(
            xxhash64(lit(seed), lit(salt), record_number, *extra_keys), lit(limit)
        ).cast("int")

    def random_int(name: str, *extra_keys: Column) -> Column:
        low, high = ranges[name]
        return random_below(high - low + 1, name, *extra_keys) + low

    def random_choice(values: Sequence[str], salt: str, *extra_keys: Column) -> Column:
        return get(lit(list(values)), random_below(len(values), salt, *extra_keys))

    def random_date(start_date: str, num_days: int, *extra_keys: Column) -> Column:
        return date_add(
            lit(start_date).cast("date"),
            random_below(num_days, start_date, *extra_keys),
        ).cast("string")

    def build_player(index: Column) -> Column:
        return struct(
            format_string("%s-P%d", club_id, index).alias("player_id"),
            format_string("Jogador %d", index).alias("name"),
            random_int("age", index).alias("age"),
            random_int("goals", index).alias("goals"),
            random_date("2010-01-01", 5_000, index).alias("debut_date"),
            random_choice(_POSITIONS, "position", index).alias("position"),
            random_int("shirt_number", index).alias("shirt_number"),
        )

    percent = random_below(100, "championship")
    bounds = zip(CHAMPIONSHIP_MIX, accumulate(CHAMPIONSHIP_MIX.values()))
    player_indexes = F.slice(
        sequence(lit(0), lit(squad_sizes[1])), 1, random_int("players")
    )
    num_partitions = num_partitions or max(
        spark.sparkContext.defaultParallelism, record_count // _RECORDS_PER_FILE
    )
    return spark.range(1, record_count + 1, numPartitions=num_partitions).select(
        club_id.alias("club_id"),
        format_string("Clube Falso %d", record_number).alias("name"),
        coalesce(*(when(percent < bound, label) for label, bound in bounds)).alias(
            "championship"
        ),
        random_date("1900-01-01", 36_500).alias("founding_date"),
        format_string("Cidade %d", random_below(5_000, "city")).alias("city"),
        lit("ZZ").alias("state"),
        lit("Brasil").alias("country"),
        format_string("Estádio %d", record_number).alias("stadium"),
        format_string("Presidente %d", record_number).alias("president"),
        format_string("Apelido %d", record_number).alias("nickname"),
        array(
            random_choice(_COLORS, "first color"),
            random_choice(_COLORS, "second color"),
        ).alias("colors"),
        random_int("titles").alias("titles"),
        transform(player_indexes, build_player).alias("players"),
    )


def generate_feed(
    spark: SparkSession,
    path: str,
    record_count: int = DEFAULT_RECORD_COUNT,
    seed: int = 0,
    squad_sizes: tuple[int, int] = RANGES["players"],
) -> DataFrame:
    """Write a synthetic feed as UTF-8 JSON Lines files, then read it back and return the records."""
    clubs = synthetic_clubs(spark, record_count, seed, squad_sizes=squad_sizes)
    clubs.write.json(path)
    return spark.read.json(escape_glob(path), clubs.schema)


def generate_volume_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a synthetic feed with as many records as the real one has lines, and summarize each record."""
    clubs = generate_feed(
        spark,
        work_folder(spark, "volume-feed"),
        read_table(spark, data_dir, "feed_lines").count(),
    )
    player_count = array_size("players").alias("player_count")
    return clubs.select(
        "club_id",
        col("name").alias("club_name"),
        "championship",
        "titles",
        player_count,
    )
