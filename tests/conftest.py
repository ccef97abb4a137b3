import os
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from hopweave.session import build_session
from hopweave.sources.scratch import ScratchTable
from tests.graphs import RELATIONS, make_edges_df


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        # Tests run thousands of tiny jobs, which finish before full JIT compilation or concurrent GC pays off.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xmn400m -XX:MetaspaceSize=400m"
        ),
        "spark.shuffle.sort.bypassMergeThreshold": "1",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def edges(spark):
    """Return all sample relations in one DataFrame, with every edge duplicated."""
    edges_df = make_edges_df(spark, RELATIONS)
    return edges_df.union(edges_df)


@pytest.fixture
def scratch_rows(monkeypatch):
    """Record the row count of each scratch table written after this fixture is set up."""
    row_counts = []
    original_init = ScratchTable.__init__

    def init_and_count(table, *args, **kwargs):
        original_init(table, *args, **kwargs)
        row_counts.append(
            sum(
                pq.read_metadata(urlparse(file).path).num_rows
                for file in table.rows.inputFiles()
            )
        )

    monkeypatch.setattr(ScratchTable, "__init__", init_and_count)
    return row_counts
