import os
from contextlib import contextmanager

import pytest

from flowcast.queries.models import save_compact_model, materialize_history
from flowcast.schema import TABLE_SCHEMAS
from flowcast.session import create_session_builder
from tests import made_up

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        create_session_builder()
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Temporarily override the Spark session config using `with settings({...}):`."""

    @contextmanager
    def override_conf(overrides):
        original_conf = {key: spark.conf.get(key, None) for key in overrides}
        try:
            for key, value in overrides.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_conf


def get_test_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir():
    """Path to the smallest test dataset."""
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def learning_dir():
    """Path to a test dataset with enough history for a model to learn the commuting pattern."""
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    """Path to the largest test dataset."""
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir():
    """Path to a dataset variant with nulls, duplicate rows and duplicate keys. Skips if missing."""
    if not os.path.isdir(get_test_data_dir("odd")):
        pytest.skip("TEST_DATA_DIR has no folder odd")
    return get_test_data_dir("odd")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Path to small edge-case tables with nulls, duplicates and malformed strings."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in made_up.make_edge_case_tables().items():
        made_up.add_parquet_file(data_dir, name, rows)
    return str(data_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        made_up.add_parquet_file(data_dir, name, [])
    return str(data_dir)


@pytest.fixture(scope="session")
def awkward_model(spark, awkward_dir, tmp_path_factory):
    """Path to a model trained on the edge-case tables."""
    path = str(tmp_path_factory.mktemp("model"))
    return save_compact_model(materialize_history(spark, awkward_dir), path)
