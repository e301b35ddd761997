"""Where jobs keep their intermediate and output tables.

Output tables have a lasting place, the same in every session and apart for each
data folder: below the setting ``spark.marketlens.output.dir``, or else in the
warehouse. Jobs cut long lineages under the folder the cluster names
in ``spark.checkpoint.dir``, so that a lost executor never loses more than a
stage. The setting is read from the session. Only a local-mode session without
one gets a fresh temporary folder; on a cluster an unset folder is an error,
because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import atexit
import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# The folder that this run makes below the checkpoint folder, by application.
_OWN_FOLDERS: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up only where it is unset in local mode."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketlens-ckpt-"))
    return sc.getCheckpointDir()


def output_table(spark: SparkSession, data_dir: str, job: str, table: str) -> str:
    """Where a job writes a table that lasts; a later run on the same data replaces it."""
    root = spark.conf.get("spark.marketlens.output.dir", None)
    root = root or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/marketlens"
    source = data_dir.rstrip("/")
    name = re.sub(r"[^A-Za-z0-9.]+", "_", source.rsplit("/", 1)[-1])
    digest = hashlib.sha256(source.encode()).hexdigest()[:10]
    return "/".join([root.rstrip("/"), f"{name}-{digest}", job, table])


def fresh_workspace(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the shared checkpoint folder, gone when the program ends."""
    application = spark.sparkContext.applicationId
    if application not in _OWN_FOLDERS:
        own = f"{checkpoint_root(spark).rstrip('/')}/marketlens-{uuid.uuid4().hex}"
        _OWN_FOLDERS[application] = own
        atexit.register(_remove_own_folder, spark, own)
    return "/".join([_OWN_FOLDERS[application], *parts, uuid.uuid4().hex])


def _remove_own_folder(spark: SparkSession, own: str) -> None:
    context = spark.sparkContext
    if context._jsc is not None and not context._jsc.sc().isStopped():
        path = context._jvm.org.apache.hadoop.fs.Path(own)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def is_complete(spark: SparkSession, table: str) -> bool:
    """Whether a table has been written to its end."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/_SUCCESS")
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Materialise a reused intermediate as a Parquet table in the shared checkpoint folder.

    The written table survives the loss of the executors that computed it,
    unlike a cache, is computed once (an RDD checkpoint would compute it twice
    without a cache), keeps later plans short, and gives later scans column
    pruning and row counts.
    """
    spark = df.sparkSession
    path = fresh_workspace(spark, "lineage", name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
