import pytest

from feedmill.llm.jobs import RANKS_FILE, tokenizer_path
from feedmill.llm.tokens.byte_bpe import read_ranks


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture(scope="session")
def ranks():
    return read_ranks(tokenizer_path(RANKS_FILE))
