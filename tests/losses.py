"""Simulate executor loss by removing shuffle output and cached blocks."""

import threading
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

# Failures back off exponentially and eventually stop, so jobs finish even on a slow machine.
FAILURE_INTERVALS_SECONDS = [0.3 * 1.15**attempt for attempt in range(15)]


@contextmanager
def losing_executors(spark):
    jsc = spark.sparkContext._jsc
    stop_event = threading.Event()

    def inject_failures():
        for interval in FAILURE_INTERVALS_SECONDS:
            if stop_event.wait(interval):
                return
            spark_env = jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in list(jsc.getPersistentRDDs()):
                spark_env.blockManager().removeRdd(rdd_id)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
