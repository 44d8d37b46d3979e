"""Stream sources over landed table files and sinks for running results.

A landed table is read with Spark's file stream source: every new file under
the table's location becomes part of a micro-batch, and the checkpoint
records which files were consumed, so a restarted query neither rereads nor
skips a file.  Running results that are rewritten whole on every trigger
(complete output mode) go to a ``SnapshotSink``: each micro-batch writes a
new folder, and readers take the latest one whose write committed.  A
batch replayed after a failure writes another folder for the same id, which is
equal, so nothing is counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from cartwise.errors import LateRowsError
from cartwise.sources.lake import latest_committed

_LATE_ROWS = "dropped bigint"


def stream_location(path: str) -> str:
    """``path`` as a pattern the file stream source accepts.

    The source lists a folder; a table stored as one file is matched with a
    glob that names exactly that file (its last character as a class).
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def read_table_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet files of one table; ``max_files_per_trigger`` bounds a micro-batch."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_location(path))


def run_available(writer: DataStreamWriter, checkpoint: str, may_drop: bool = True) -> None:
    """Process everything available now, in as many micro-batches as it takes, then stop.

    Unless ``may_drop``, rows that came too late for a watermark raise an
    error instead of vanishing.  The checkpoint has moved past them by then, so
    their number is kept beside it and every later run raises the error again.
    """
    late = f"{checkpoint.rstrip('/')}-late-rows"
    if not may_drop:
        _raise_late_rows(late)
    conf, kept = SparkSession.active().conf, "spark.sql.streaming.numRecentProgressUpdates"
    before = conf.get(kept)
    # Spark forgets all but the last progress updates; dropped rows of every batch count here.
    conf.set(kept, 2**31 - 1)
    try:
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        query.awaitTermination()
    finally:
        conf.set(kept, before)
    dropped = sum(op.numRowsDroppedByWatermark for p in query.recentProgress for op in p.stateOperators)
    if dropped and not may_drop:
        SparkSession.active().createDataFrame([(dropped,)], _LATE_ROWS).write.mode("errorifexists").json(late)
        _raise_late_rows(late)


def _raise_late_rows(path: str) -> None:
    """Raise an error if a run noted dropped rows at ``path``."""
    try:
        dropped = SparkSession.active().read.schema(_LATE_ROWS).json(path).agg(F.sum("dropped")).first()[0]
    except AnalysisException:
        return
    raise LateRowsError(f"{dropped} rows landed later than the watermark allows; start again with a new output folder and a longer lateness")


class SnapshotSink:
    """``foreachBatch`` target that keeps every micro-batch's complete result.

    Each batch writes a new folder named by its batch id; the latest folder
    whose write committed is the current result.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/snapshots/{batch_id:012d}-{uuid.uuid4().hex[:8]}")

    def latest(self, schema: T.StructType | str) -> DataFrame:
        """The result of the latest committed micro-batch (empty before the first)."""
        path = latest_committed(self.spark, f"{self.root}/snapshots")
        if path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)
