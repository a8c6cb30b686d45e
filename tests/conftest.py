import os
import uuid
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import DataFrame, SparkSession

from lakeshift.frames import create_local_dataframe
from lakeshift.lake.lakehouse import Lake
from lakeshift.session import get_session

settings.register_profile(
    "spark",
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = get_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    session.sparkContext.setSystemProperty(
        "derby.stream.error.file", str(base_dir / "derby.log")
    )
    session.sparkContext.setSystemProperty("derby.system.durability", "test")
    return session


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Return a sample data directory: the standard tables or, if available, a copy with nulls and duplicates."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01/",
            pytrace=False,
        )
    dataset_dir = Path(os.environ["TEST_DATA_DIR"]) / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("There is no copy of the tables with odd rows")
    return str(dataset_dir)


@pytest.fixture(scope="session")
def frame(spark: SparkSession) -> Callable[[str, Iterable[Sequence]], DataFrame]:
    return lambda schema, rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lake:
    """Return an empty lake at a path that could be misread as a glob pattern or as percent-encoded."""
    return Lake(spark, tmp_path / "lake [50%25] é")
