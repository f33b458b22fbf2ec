"""Intermediate results that survive executor loss.

They are written to the shared folder configured by ``spark.checkpoint.dir``.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from hazeflow.session import is_single_machine
from hazeflow.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Only a single-machine session may leave it unset."""
    sc = spark.sparkContext
    path = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_single_machine(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        path = tempfile.mkdtemp(prefix="hazeflow-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def new_temp_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique path under the shared folder."""
    return Folder(spark, get_shared_folder(spark)).fresh_subfolder(prefix)


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Write ``rows`` as Parquet to the shared folder and read them back.

    This truncates the lineage and gives the planner accurate size statistics, so it broadcasts the
    result only if it is below the broadcast threshold and shuffles it otherwise.
    """
    path = new_temp_folder(rows.sparkSession, "stash").path
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to reliable storage, which Spark's cleaner can reclaim when unused."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` while several outputs are written; lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
