import os
from collections.abc import Callable, Iterator, Mapping

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests import odd_tables
from wordspan import schemas
from wordspan.scaling.joins import BROADCAST_BYTES_CONF
from wordspan.scaling.workspace import CHECKPOINT_DIR_CONF
from wordspan.session import build_session

TEST_SETTINGS = {
    # Retry a failed task once, since a cluster would also retry it.
    "spark.master": "local[*, 2]",
    "spark.default.parallelism": "3",
    "spark.sql.shuffle.partitions": "3",
    "spark.ui.showConsoleProgress": "false",
    # Thousands of tiny jobs run faster without large memory pages and verbose query plans.
    "spark.buffer.pageSize": "1m",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    # Skipping _SUCCESS marker files also speeds them up.
    "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    # Keep tiny inputs spread across several partitions so that partition boundaries are tested.
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    # Use a large, fractional-hour UTC offset to expose results that depend on the time zone.
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    checkpoint_conf = {CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared"))}
    session = build_session("wordspan-tests", TEST_SETTINGS | checkpoint_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return _get_sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.rows())


@pytest.fixture
def use_settings(spark) -> Iterator[Callable[[Mapping[str, str]], None]]:
    """Override Spark session settings for the duration of the test."""
    original_conf = spark.conf.getAll
    overridden_keys = set()

    def apply_settings(settings: Mapping[str, str]) -> None:
        overridden_keys.update(settings)
        for key, value in settings.items():
            spark.conf.set(key, value)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)
    apply_settings(
        {key: original_conf[key] for key in overridden_keys & original_conf.keys()}
    )


@pytest.fixture
def without_broadcasts(use_settings) -> None:
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    use_settings(
        {BROADCAST_BYTES_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


@pytest.fixture
def checkpointed(spark, monkeypatch) -> list[DataFrame]:
    """Record the DataFrames that are checkpointed during the test."""
    checkpointed_dfs = []
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint

    def record_checkpoint(df: DataFrame) -> DataFrame:
        checkpointed_dfs.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(df_class, "checkpoint", record_checkpoint)
    return checkpointed_dfs


@pytest.fixture(scope="session")
def documents_of(spark) -> Callable[[Mapping[str, str | None]], DataFrame]:
    return lambda bodies: spark.createDataFrame(
        odd_tables.to_arrow_table(list(bodies.items()), schemas.DOCUMENTS_SCHEMA)
    )


@pytest.fixture(scope="session")
def queries_of(spark) -> Callable[..., DataFrame]:
    """Return a factory for query DataFrames, with ``query_id`` starting at 1."""
    schema = "query_id bigint, query_text string"
    return lambda *texts: spark.createDataFrame(
        odd_tables.to_arrow_table(list(enumerate(texts, 1)), schema)
    )
