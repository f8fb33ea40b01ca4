import os

import pytest

from secondsale.features.queries import train_feature_table
from secondsale.session import build_session
from secondsale.sources.folder import Folder
from tests.building import write_dirty_marketplace


def sample_folder(name: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "secondsale-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "output"))


@pytest.fixture(scope="session")
def small_market() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_market() -> str:
    """A sample dataset with about 3,000 labelled pairs, enough for model evaluation."""
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_market(tmp_path_factory) -> str:
    return write_dirty_marketplace(tmp_path_factory.mktemp("odd_market"))


@pytest.fixture(scope="session")
def medium_features(spark, medium_market, tmp_path_factory):
    return train_feature_table(
        spark, medium_market, str(tmp_path_factory.mktemp("medium_features"))
    )
