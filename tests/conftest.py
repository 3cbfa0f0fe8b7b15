import pytest
from hypothesis import HealthCheck, settings

from clickledger.plans.sequences import MIN_SLICE_ROWS_SETTING
from clickledger.session import build_session
from tests.support import configured

# Property tests share the machine with a busy JVM, so timing checks are unreliable.
settings.register_profile(
    "beside spark", deadline=None, suppress_health_check=[HealthCheck.too_slow]
)
settings.load_profile("beside spark")


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def slicing_spark(spark):
    """Yield the session configured to split every skewed key (over an eighth of the rows), even on tiny inputs."""
    with configured(spark, {MIN_SLICE_ROWS_SETTING: 1}):
        yield spark
