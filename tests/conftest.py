import os
from pathlib import Path

import pytest

from barlake.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with a DST-observing time zone and Arrow batches shorter than a series."""
    session = build_session(
        "barlake tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "257",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture
def explain(capsys):
    def get_query_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_query_plan


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    tables = {name: [] for name in made_up.SCHEMAS}
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), tables)
