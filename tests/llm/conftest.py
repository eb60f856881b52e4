import pytest

from tests.llm.corpora import edge_case_tables, write_tables


@pytest.fixture(scope="session")
def corpus_dirs(data_root, tmp_path_factory):
    return {
        "sf0.01": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward-corpus"), edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty-corpus"), {}),
    }
