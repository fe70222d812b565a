"""Build normalized search keys with vectorized Arrow kernels, since Spark has no Unicode normalization."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType


def search_key(text: Column) -> Column:
    """Build a lowercase ASCII slug: ``" União São-Zé "`` becomes ``uniao-sao-ze``, and null becomes ``""``."""
    return arrow_udf(_build_search_keys, StringType())(text)


def _build_search_keys(texts: pa.Array) -> pa.Array:
    unaccented = pc.replace_substring_regex(
        pc.utf8_normalize(texts.fill_null(""), "NFD"), r"\p{Mn}+", ""
    )
    return pc.ascii_trim(
        pc.replace_substring_regex(pc.ascii_lower(unaccented), "[^a-z0-9]+", "-"), "-"
    )
