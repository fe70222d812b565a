"""Write multiple text outputs in a single pass, without caching, sorting or shuffling."""

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, lit, stack

from feedmill.sources.filesystem import make_folder

_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def write_text_outputs(
    rows: DataFrame, columns: Mapping[str, Column], path: str, line_sep: str
) -> dict[str, str]:
    """Write the non-null values of each text column to its named output, and return each output's folder.

    Each task keeps one file open per output, which preserves its row order. This raises the session's limit on
    concurrent file writers and does not restore it. Above that limit, Spark would sort the rows and lose their order.
    """
    spark = rows.sparkSession
    spark.conf.set(
        _OPEN_FILES_SETTING,
        max(int(spark.conf.get(_OPEN_FILES_SETTING)), len(columns) + 1),
    )
    stack_args = chain.from_iterable(
        (lit(index), column) for index, column in enumerate(columns.values())
    )
    stacked = rows.select(
        stack(lit(len(columns)), *stack_args).alias("output", "text")
    ).filter(isnotnull("text"))
    stacked.write.option("maxRecordsPerFile", 0).partitionBy("output").text(
        path, lineSep=line_sep
    )
    folders = {name: f"{path}/output={index}" for index, name in enumerate(columns)}
    for folder in folders.values():
        make_folder(spark, folder)
    return folders
