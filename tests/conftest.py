import pytest

from tests.odd_rows import generate_edge_case_rows
from tests.support import get_data_folder, build_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return build_local_session()


@pytest.fixture(scope="session")
def small_tables():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_tables():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows(seed=1))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})
