import os

import pytest
from tokenizers import Tokenizer

from comeback.llm.bpe import DEFAULT_TOKENIZER
from comeback.llm.frames import MAX_BROADCAST_BYTES_KEY


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{DEFAULT_TOKENIZER}")


@pytest.fixture
def without_broadcasts(settings):
    """Disable broadcast joins, as if every lookup table exceeded the size threshold."""
    settings(
        {MAX_BROADCAST_BYTES_KEY: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
