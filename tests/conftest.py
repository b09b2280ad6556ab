import os

import pytest

from tests.builders import write_inputs
from tests.odd_rows import generate_edge_case_tables
from tillhouse.plans.catalog import GOLD_TABLES, SILVER_TABLES
from tillhouse.plans.warehouse import Warehouse
from tillhouse.session import build_session
from tillhouse.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        # Historical DST transitions in this time zone skip midnight. Results must not be affected.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def configure(spark):
    """Override Spark session config for one test and restore it on teardown."""
    original_conf = {}

    def set_conf(settings: dict) -> None:
        for name, value in settings.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


def _build_published_warehouse(spark, data_dir: str) -> Warehouse:
    warehouse = Warehouse(spark, data_dir)
    warehouse.publish_all(SILVER_TABLES)
    warehouse.publish_all(GOLD_TABLES)
    return warehouse


@pytest.fixture(scope="session")
def sample_warehouse(spark, sample_dir):
    """Silver and Gold tables for the sample data, published once. Treat as read-only."""
    return _build_published_warehouse(spark, sample_dir)


@pytest.fixture(scope="session")
def odd_warehouse(spark, odd_dir):
    """Silver and Gold tables for the edge-case data, published once. Treat as read-only."""
    return _build_published_warehouse(spark, odd_dir)


@pytest.fixture(scope="session")
def modelled(sample_warehouse):
    """The sample warehouse with the output tables of all five models published."""
    sample_warehouse.publish_models()
    return sample_warehouse


@pytest.fixture(params=["modelled", "odd_run"])
def any_modelled(request):
    """Parametrize a test over the warehouses that have model tables."""
    return request.getfixturevalue(request.param)
