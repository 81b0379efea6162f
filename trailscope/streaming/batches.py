"""An exactly-once, append-only sink for ``foreachBatch`` outputs.

Each micro-batch writes its rows into its own folder,
``data/batch_id=<id>/attempt=<attempt>``, and then appends one row (batch id,
attempt, figures) to a ``_batches`` log in a single Spark job. A batch that is
replayed after a restart finds its id in the log and writes nothing again; a
batch that stopped before logging left a folder that no reader takes. Readers
scan the data folder once (the batch id and attempt come from the folder
names) and keep the rows of each batch's first logged attempt with a
semi-join against the log, so nothing per batch is gathered on the driver.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DATA = "data"
LOG = "_batches"
LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("figures", T.MapType(T.StringType(), T.LongType())),
    ]
)


def _missing(err: Exception) -> bool:
    return "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err)


def read_log(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The batch log of a sink, or ``None`` before its first batch."""
    try:
        return spark.read.schema(LOG_SCHEMA).parquet(f"{out_dir}/{LOG}")
    except AnalysisException as err:  # no batch logged yet
        if _missing(err):
            return None
        raise


def committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """(batch_id, attempt) of each batch's first logged attempt."""
    log = read_log(spark, out_dir)
    if log is None:
        return None
    return log.groupBy("batch_id").agg(F.min_by("attempt", "logged_at").alias("attempt"))


def is_logged(spark: SparkSession, out_dir: str, batch_id: int) -> bool:
    log = read_log(spark, out_dir)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def largest_figures(spark: SparkSession, out_dir: str, names: list[str]) -> dict[str, int | None]:
    """The largest value of each named figure over all logged batches (one row reaches the driver)."""
    log = read_log(spark, out_dir)
    if log is None:
        return {n: None for n in names}
    row = log.agg(*[F.max(F.col("figures")[n]).alias(n) for n in names]).first()
    return {n: row[n] for n in names}


def new_attempt() -> str:
    """An attempt name that partition discovery always reads as a string."""
    return "a" + uuid.uuid4().hex


def batch_path(out_dir: str, batch_id: int, attempt: str) -> str:
    return f"{out_dir}/{DATA}/batch_id={int(batch_id)}/attempt={attempt}"


def log_batch(spark: SparkSession, out_dir: str, batch_id: int, attempt: str, figures: dict | None = None) -> None:
    """Make a written batch visible: one log row, written by one job."""
    now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    numbers = [F.lit(x) for k, v in (figures or {}).items() if v is not None for x in (k, int(v))]
    values = [F.lit(int(batch_id)), F.lit(attempt), F.lit(f"{now}"), F.create_map(*numbers)]
    row = [v.cast(f.dataType).alias(f.name) for v, f in zip(values, LOG_SCHEMA)]
    spark.range(0, 1, 1, 1).select(*row).write.mode("append").parquet(f"{out_dir}/{LOG}")


def append_batch(df: DataFrame, out_dir: str, batch_id: int) -> None:
    """Write one micro-batch's rows once, whatever the number of replays."""
    spark = df.sparkSession
    if is_logged(spark, out_dir, batch_id):
        return
    attempt = new_attempt()
    df.write.mode("errorifexists").parquet(batch_path(out_dir, batch_id, attempt))
    log_batch(spark, out_dir, batch_id, attempt)


def read_batches(
    spark: SparkSession, out_dir: str, schema: T.StructType | str, log_dir: str | None = None
) -> DataFrame:
    """All rows of the sink's committed batches (empty before the first batch).

    ``log_dir`` names another sink folder whose log decides what is committed,
    for several tables written by one batch and made visible by one log row.
    """
    done = committed(spark, log_dir or out_dir)
    empty = spark.createDataFrame([], schema)
    if done is None:
        return empty
    try:
        data = spark.read.schema(empty.schema).option("basePath", f"{out_dir}/{DATA}").parquet(f"{out_dir}/{DATA}")
    except AnalysisException as err:  # logged batches exist only after their data
        if _missing(err):
            return empty
        raise
    return data.join(done, ["batch_id", "attempt"], "left_semi").select(*empty.columns)
