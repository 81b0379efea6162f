"""Reading a dataset folder on disk (local, HDFS, object store) into raw-tree tables.

Layout under ``dataset_dir``::

    labeled_ids.txt                      one user id per line
    Data/<user>/labels.txt               optional labels of a user
    Data/<user>/Trajectory/<file>.plt    trajectory files

Files are read whole with Spark's text source (``wholetext``), one row per
file with its path from the ``_metadata`` column, so the listing and the
reading are spread over the cluster like any other file scan. Paths are kept
relative to the dataset folder (``Data/<user>/...``), as the parsing jobs
expect.

Every folder under ``Data`` is a user, also one without any file. Spark's file
sources list files only, so these folders are listed through Hadoop's file
system, which serves every storage that Spark reads.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailscope.schema import LABELED_ID_LINE, RAW_FILE, USER_DIR
from trailscope.sources.store import RawTree

RELATIVE_PATH = "(Data/[^/]+/.*)$"


def _whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(path, text) rows of every file matching ``pattern``; empty when none match."""
    try:
        df = spark.read.text(pattern, wholetext=True)
    except AnalysisException as err:  # no file matches the pattern
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return spark.createDataFrame([], RAW_FILE)
        raise
    path = F.url_decode(F.col("_metadata.file_path"))
    return df.select(F.regexp_extract(path, RELATIVE_PATH, 1).alias("path"), F.col("value").alias("text"))


def user_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names of all folders in ``data_dir``, in a column ``name``; empty when it does not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(data_dir)
    files = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = files.listStatus(path) if files.exists(path) else []
    return spark.createDataFrame([(f.getPath().getName(),) for f in found if f.isDirectory()], USER_DIR)


def read_tree(spark: SparkSession, dataset_dir: str) -> RawTree:
    """The four raw-tree tables of a dataset folder."""
    root = dataset_dir.rstrip("/")
    trajectories = _whole_files(spark, f"{root}/Data/*/Trajectory/*")
    labels = _whole_files(spark, f"{root}/Data/*/labels.txt")
    try:
        id_lines = spark.read.text(f"{root}/labeled_ids.txt").select(
            F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("text")
        )
    except AnalysisException as err:  # no labelled-id list
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            id_lines = spark.createDataFrame([], LABELED_ID_LINE)
        else:
            raise
    return RawTree(user_folders(spark, f"{root}/Data"), id_lines, labels, trajectories)
