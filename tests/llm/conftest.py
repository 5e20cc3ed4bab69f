"""Override the `odd_dir` fixture with edge-case tables for the corpus tests."""

import pytest

from tests.llm.corpora import write_edge_case_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    output_dir = tmp_path_factory.mktemp("odd_corpus")
    write_edge_case_corpus(output_dir)
    return str(output_dir)
