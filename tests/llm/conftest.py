import pytest


@pytest.fixture
def many_blocks(spark):
    """Disable AQE partition coalescing so that small inputs span multiple partitions, as large ones do."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)
