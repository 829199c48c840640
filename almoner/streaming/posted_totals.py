"""Running totals of eligible posted giving per post date, as gift records arrive.

Gift rows are read as a file stream; batches are a static table that the
stream joins to.  The totals are a stateful streaming aggregation whose
state lives in the checkpoint, so a restarted query resumes where the last
committed micro-batch ended: no gift is dropped or counted twice.  Each
micro-batch writes the complete current totals to the target folder, which
makes the sink idempotent when a batch is replayed after a failure.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.config import DEFAULT, Config
from almoner.operators.common import merged
from almoner.operators.gifts import eligible_gifts, posted_sessions
from almoner.sources.loader import conform, table_path


# Compressed input of one micro-batch: its fixed cost is spread over many files.
BYTES_PER_TRIGGER = 1 << 30


def table_stream(spark: SparkSession, location: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``location`` as a conformed file stream.

    A table stored as a folder of files is streamed file by file as files
    arrive in it; a table stored as a single file is streamed from its parent
    folder, filtered to that file name.  A micro-batch takes files up to
    ``BYTES_PER_TRIGGER``, or up to ``max_files_per_trigger`` where that is given.
    """
    path = table_path(location, name)
    static = spark.read.parquet(path)
    file_name = path.rsplit("/", 1)[-1]
    files = static.inputFiles()
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", BYTES_PER_TRIGGER)
    reader = spark.readStream.schema(static.schema).option(*limit)
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + file_name):
        raw = reader.option("pathGlobFilter", file_name).parquet(location)
    else:
        raw = reader.parquet(path)
    return conform(raw, name)


def posted_daily_totals(gifts: DataFrame, sessions: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Eligible posted gifts and their amount per post date (works on a stream or a table)."""
    posted = eligible_gifts(gifts, cfg).join(merged(posted_sessions(sessions, cfg)), "session_no", "inner")
    return posted.groupBy("av_post_dt").agg(
        F.count(F.lit(1)).alias("gifts"), F.sum("gift_amt").cast("decimal(28,2)").alias("amount")
    )


def run_posted_daily_totals(
    spark: SparkSession,
    location: str,
    sessions: DataFrame,
    checkpoint: str,
    target: str,
    cfg: Config = DEFAULT,
) -> DataFrame:
    """Process every gift row available now, keep the totals in ``target`` and return them."""
    totals = posted_daily_totals(table_stream(spark, location, "gift_details"), sessions, cfg)

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    query = (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        # No micro-batch ran: nothing has arrived yet.
        return spark.createDataFrame([], totals.schema)
