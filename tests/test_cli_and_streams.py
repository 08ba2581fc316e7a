import os
import time
from stratum.plans import weather_jobs as J
from stratum.streaming import weather as W


def test_long_running_medallion_processes_then_stops(spark, small, scratch):
    stream = W.to_envelope(W.read_table_stream(spark, f"{small}/weather_messages.parquet", J.MESSAGES_SCHEMA))
    queries = W.start_medallion(spark, stream, scratch, every="1 second")
    try:
        deadline = time.time() + 120
        bronze = os.path.join(scratch, "bronze", "weather")
        for q in queries.values():
            q.processAllAvailable()
        for q in queries.values():
            q.processAllAvailable()
        while time.time() < deadline and spark.read.parquet(bronze).count() < J.messages(spark, small).count():
            time.sleep(1)
        assert spark.read.parquet(bronze).count() == J.messages(spark, small).count()
        assert all(q.isActive for q in queries.values())
    finally:
        for q in queries.values():
            q.stop()
