from __future__ import annotations

from collections.abc import Callable, Iterator

import pytest
from tokenizers import Tokenizer

from letwatch.llm.tokenizing import Encoder
from letwatch.operators.lookups import BROADCAST_ROWS_SETTING
from tests.support import session_settings


@pytest.fixture
def scattered(spark) -> Iterator[None]:
    """Disable partition coalescing and shrink Arrow batches so small tables act like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def without_broadcasts(spark) -> Iterator[None]:
    """Disable broadcast joins regardless of table size."""
    settings = {
        BROADCAST_ROWS_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="session")
def encoder() -> Encoder:
    return Encoder.from_file()


@pytest.fixture(scope="session")
def ids_of(encoder) -> Callable[[str | None], list[int]]:
    """Return a reference encoder that tokenizes a whole text and appends the EOS token id."""
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
