import pytest

from tillhouse.llm.frames import BROADCAST_CONFIG_KEY


@pytest.fixture
def at_scale(scattered):
    """Return a session that mimics a large corpus: no annotation broadcasts, tiny Arrow batches."""
    scattered.conf.set(BROADCAST_CONFIG_KEY, "-1")
    scattered.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    scattered.conf.set("spark.sql.shuffle.partitions", "3")
    return scattered
