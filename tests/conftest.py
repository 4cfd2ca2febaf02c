import pytest

from freshjoin.session import session_builder
from freshjoin.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        session_builder("freshjoin-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.driver.memory", "4g")
        # Thousands of tiny jobs gain nothing from the JVM's optimizing compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC",
        )
        .config("spark.driver.defaultJavaOptions", "-XX:ReservedCodeCacheSize=512m")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def shuffling_spark(spark):
    """A session with automatic broadcast joins disabled, to exercise the code paths used at scale.
    Its time zone observes DST and has a half-hour UTC offset."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))
