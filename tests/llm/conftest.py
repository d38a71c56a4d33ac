from __future__ import annotations

import pytest
from hypothesis import HealthCheck, settings

from tests.llm.samples import EDGE_CASE_TEXTS, read_fixture_rows, write_corpus

settings.register_profile(
    "corpus", deadline=None, database=None, suppress_health_check=list(HealthCheck)
)
settings.load_profile("corpus")


@pytest.fixture(scope="session")
def texts(small_data) -> list[str | None]:
    """Return the fixture document texts followed by the edge-case texts."""
    return [row["text"] for row in read_fixture_rows(small_data)] + EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def corpus(tmp_path_factory, small_data, texts) -> str:
    """Return a corpus directory with ``texts`` as documents (IDs from 0) and fixture and edge-case benchmark items."""
    items = [row["text"] for row in read_fixture_rows(small_data, "benchmark")] + [
        None,
        "?!",
        "two, WORDS",
        "same same",
        "same",
    ]
    return write_corpus(tmp_path_factory.mktemp("corpus"), texts, items)
