"""Stream plumbing: file sources, idempotent sinks, running and reporting."""

from __future__ import annotations

import json
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.session import STATE_STORE_CONF, apply_conf
from eventlens.sources.tables import FEED_SCHEMAS, ORDER_COLS

# ``max_files`` for a stored feed: all its files are there at once, so the first
# micro-batch takes them all. One by one they would come in the order of their
# modification times, which need not be the stored one, and rows would be left out as late.
WHOLE_FEED = None


def ship_processors() -> None:
    """Send the stateful processors to Python workers by value.

    The processor modules import only numpy, pandas and pyspark, so workers
    can run them even where this package is not installed.
    """
    from pyspark import cloudpickle

    from eventlens.streaming import buckets, processors, sliding

    for module in (sliding, processors, buckets):
        cloudpickle.register_pickle_by_value(module)


def configure(spark: SparkSession) -> None:
    """UTC, adaptive execution, and the RocksDB state store that
    ``transformWithStateInPandas`` needs (set before a query first starts)."""
    apply_conf(spark)
    for key, value in STATE_STORE_CONF.items():
        spark.conf.set(key, value)
    ship_processors()


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """A file stream reads folders: a single file becomes its folder plus a name filter."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile():
        return hadoop_path.getParent().toString(), hadoop_path.getName()
    return path, None


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) if missing, on whatever storage it names.

    A stream reading another stream's sink folder needs the folder to exist
    when it starts, even before the upstream query commits its first batch.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def read_stream(
    spark: SparkSession, path: str, feed: str, *, max_files_per_trigger: int | None = 1, stored_order: bool = True
) -> DataFrame:
    """A feed folder (or single file) as a stream, files taken in order of arrival.

    ``src_file`` and ``src_row`` carry stored order, as in batch reads.
    """
    folder, name_filter = stream_location(spark, path)
    reader = spark.readStream.schema(FEED_SCHEMAS[feed]).option("latestFirst", "false")
    if name_filter:
        reader = reader.option("pathGlobFilter", name_filter)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.parquet(folder)
    if stored_order:
        df = df.select(
            "*",
            F.col("_metadata.file_path").alias(ORDER_COLS[0]),
            F.col("_metadata.row_index").alias(ORDER_COLS[1]),
        )
    return df


def behind(seconds: int) -> str:
    """Watermark delay that keeps events up to ``seconds`` behind the latest one.

    Spark drops events at the watermark too, so it has to stay a millisecond
    further back.
    """
    return f"{seconds * 1000 + 1} milliseconds"


def batch_folder_writer(path: str, *, transform=None):
    """``foreachBatch`` function writing batch ``n`` to ``path/batch_id=n``.

    The folder of a batch is overwritten, so a batch replayed after a
    failure replaces its own earlier output instead of adding to it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run(
    writer, checkpoint: str, *, available_now: bool = True, name: str | None = None,
    count_late: Callable[[StreamingQuery], int] | None = None,
) -> int | None:
    """Start a configured ``DataStreamWriter`` with its checkpoint.

    With ``available_now``, wait for its end and return how many rows it left out
    as late, by ``count_late`` or else by Spark's own figure.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    return (count_late or dropped_by_watermark)(query) if available_now else None


def dropped_by_watermark(query: StreamingQuery) -> int:
    """Wait for the end of ``query``; the rows its stateful operators left out as late, over all its batches.

    Spark keeps the progress of the last 100 batches only, so it is read every
    second while the query runs.
    """
    late: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            dropped = sum(int(op.get("numRowsDroppedByWatermark", 0) or 0) for op in progress.get("stateOperators", []) or [])
            if dropped:
                late[progress["batchId"]] = dropped
    return sum(late.values())


def late_rows_by_hour(query: StreamingQuery, metric: str) -> int:
    """Wait for the end of ``query``; the rows that came after the watermark had closed their hour.

    ``metric`` observes each batch's rows by the end of their hour (see ``rows_by_hour``).
    """
    late: dict[int, int] = {}
    ended = False
    while not ended:
        ended = query.awaitTermination(1)
        for progress in query.recentProgress:
            seen = progress["observedMetrics"].get(metric)
            mark = progress["eventTime"].get("watermark")
            if seen is not None and mark is not None:
                closed = datetime.fromisoformat(mark).timestamp()
                late[progress["batchId"]] = sum(int(hour["y"]) for hour in seen["hours"] or [] if hour["x"] <= closed)
    return sum(late.values())


# Different hours that the rows of one micro-batch may fall in.
HOURS_IN_BATCH = 100_000


def rows_by_hour(epoch_s: Column) -> Column:
    """How many rows end in which hour, exact for up to ``HOURS_IN_BATCH`` hours."""
    ends = epoch_s - F.pmod(epoch_s, F.lit(3600)) + 3600
    return F.histogram_numeric(ends.cast("double"), F.lit(HOURS_IN_BATCH)).alias("hours")


def write_report(spark: SparkSession, path: str, values: dict) -> None:
    """Append one JSON report line (per run) to ``path``."""
    spark.createDataFrame([(json.dumps(values, sort_keys=True),)], "report STRING").write.mode("append").text(path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All batch folders of a ``batch_folder_writer`` table (empty when none yet)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as err:  # no batch written yet
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_sink(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The committed rows of a file-sink table (empty when none yet)."""
    return read_batches(spark, path, schema)
