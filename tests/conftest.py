import os

import pytest

from porchlight.session import build_session
from porchlight.sources.campaign import Campaign
from porchlight.sources.tables import Tables
from tests.awkward import generate_edge_case_rows
from tests.rows import write_tables

FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "porchlight-tests",
        {
            "spark.master": "local[4, 2]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            # On tiny inputs, compiling code costs more than running it.
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            # Disable coalescing so that tiny inputs span multiple partitions, as large ones do.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # DST and a half-hour UTC offset expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="session")
def larger_sample(spark, data_root):
    return Tables(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    return Tables(
        spark,
        write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows(seed=1)
        ),
    )


@pytest.fixture
def make_tables(spark, tmp_path_factory):
    return lambda **rows: Tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), **rows)
    )


@pytest.fixture
def campaign(spark, tmp_path):
    return Campaign(spark, "winback", str(tmp_path / "campaign"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)
