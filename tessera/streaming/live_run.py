"""The log job on a live source: run for a given time, then stop with complete results.

One streaming query reads the source, so everything the job writes covers the same lines,
also when the source can be read only once.  Each batch writes its parsed records and, from
these, its own counts.  Counts of all batches add up, so late lines count whenever they
come.  A batch that is tried again after a failure replaces what it wrote.

Under the output folder:

- ``records``: every parsed record once, by batch;
- ``partial_gets``, ``partial_gifs``: the counts of each batch;
- ``successful_gets_by_host``, ``gif_request_counts``: the totals, written at the end.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tessera.plans import weblogs
from tessera.session import path_exists
from tessera.streaming.log_monitor import BATCH_COLUMN

SECONDS = 100.0
# How long a source must show nothing new after the end before the run counts as drained.
QUIET_SECONDS = 1.0

GETS = T.StructType().add("hostname", "string").add("request_count", "long")
GIFS = T.StructType().add("window_start", "timestamp").add("window_end", "timestamp").add("gif_count", "long")
COUNTS = {"partial_gets": (weblogs.successful_gets, GETS), "partial_gifs": (weblogs.gif_request_counts, GIFS)}


def start(lines: DataFrame, out: str, trigger: str = "1 second") -> StreamingQuery:
    """Start the job on a stream of ``value, timestamp`` lines; it runs until it is stopped."""

    def write(batch: DataFrame, batch_id: int) -> None:
        own = f"{BATCH_COLUMN}={batch_id}"
        parsed = weblogs.parse(batch)
        parsed.write.mode("overwrite").parquet(f"{out}/records/{own}")
        stored = batch.sparkSession.read.schema(parsed.schema).parquet(f"{out}/records/{own}")
        for name, (count, _) in COUNTS.items():
            count(stored).write.mode("overwrite").parquet(f"{out}/{name}/{own}")

    return (lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(write)
            .trigger(processingTime=trigger).start())


def drain(query: StreamingQuery) -> None:
    """Wait until everything that had arrived by now is processed, however much still arrives.

    That is so once a batch that began after now is over, or the source has nothing new.
    """
    now, quiet_since = dt.datetime.now(dt.timezone.utc), None
    while query.isActive:
        last, status = query.lastProgress, query.status
        if last and last["numInputRows"] and dt.datetime.fromisoformat(last["timestamp"]) > now:
            return
        if status["isDataAvailable"] or status["isTriggerActive"]:
            quiet_since = None
        elif time.monotonic() - (quiet_since := quiet_since or time.monotonic()) > QUIET_SECONDS:
            return
        time.sleep(0.05)


def totals(spark: SparkSession, out: str, name: str) -> DataFrame:
    """The counts of all batches so far; ``name`` is ``partial_gets`` or ``partial_gifs``."""
    schema = COUNTS[name][1]
    *key, count = schema.names
    return spark.read.schema(schema).parquet(f"{out}/{name}").groupBy(*key).agg(F.sum(count).alias(count))


def run(lines: DataFrame, out: str, seconds: float = SECONDS, trigger: str = "1 second") -> DataFrame:
    """Run the job for ``seconds``, process what has arrived by then, stop, and write the totals.

    Returns the final GIF requests per window.  If any part of the job fails, the run ends
    with that failure, as soon as it happens.
    """
    spark = lines.sparkSession
    query = start(lines, out, trigger)
    try:
        if not query.awaitTermination(seconds):
            drain(query)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    results = {"successful_gets_by_host": "partial_gets", "gif_request_counts": "partial_gifs"}
    for name, partial in results.items():
        # Without a line there is no batch, and nothing to add up.
        found = totals(spark, out, partial) if path_exists(spark, f"{out}/{partial}") else \
            spark.createDataFrame([], COUNTS[partial][1])
        found.write.parquet(f"{out}/{name}")
    return spark.read.schema(GIFS).parquet(f"{out}/gif_request_counts")

