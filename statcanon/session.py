"""Spark session settings the jobs are tuned for, and intermediate tables.

The jobs only use the DataFrame API, so any session works; these settings are
the ones that matter at scale:

* AQE re-plans joins from runtime sizes: per-file and per-dataset tables are
  broadcast only when their measured size is under the broadcast threshold,
  otherwise the join stays a shuffle join.  Skewed shuffle partitions (one
  study holding a third of all rows) are split by the skew-join rule.
* ``windowGroupLimitThreshold`` lets ``row_number() <= k`` filters run a
  partial top-k on the map side before the shuffle, so head samples of a huge
  file never move the whole file.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.windowGroupLimitThreshold": "100000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "statcanon",
                  extra_conf: dict[str, str] | None = None, driver_memory: str = "8g") -> SparkSession:
    """A session with the recommended settings, for local runs and tests (local mode: the driver is the executor)."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = driver_memory
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share for intermediate tables: the session's checkpoint folder.

    Only a local session may leave ``spark.checkpoint.dir`` unset and gets a temporary folder; on a cluster a folder
    of the driver's machine would be out of the executors' reach, so that raises.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not (context.master == "local" or context.master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and the executors share")
        context.setCheckpointDir(configured or tempfile.mkdtemp(prefix="statcanon-"))
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written as a Parquet table in the shared folder and read back.

    The rows are computed once and survive lost executors; later plans read only the columns they need, and Spark
    knows the table's size, so it broadcasts it in a join only when it is under the broadcast threshold.
    """
    path = f"{shared_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
