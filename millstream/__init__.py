"""millstream: keyed time-series telemetry on Spark.

Publishes JSON datasets as keyed messages, lands message topics as typed
append-only Parquet tables with Structured Streaming, and reports each
product's largest production changes next to the sensor readings nearest to
them in time.  Every step is a DataFrame -> DataFrame function, so Catalyst
plans the whole job and nothing passes through the Spark driver.
"""

from millstream.schemas import METRICS, WORKORDER, TopicSpec, DEFAULT_TOPICS

__all__ = ["METRICS", "WORKORDER", "TopicSpec", "DEFAULT_TOPICS"]
