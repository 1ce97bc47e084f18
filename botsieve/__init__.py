"""botsieve: bot detection over web-request clickstreams, built on Spark.

The library cleans and parses request logs and broker records, counts each
client's requests in event-time and arrival-batch windows, maintains an
expiring blocklist (the registry) and labels every request as automated or
not. Every operator is a ``DataFrame -> DataFrame`` function, so the same code
serves table backfills and Structured Streaming micro-batches.
"""

from botsieve.config import DetectionParams

__all__ = ["DetectionParams"]
