"""Readers for the input tables and locations for the tables jobs write.

Input tables live in one folder as ``<name>.parquet`` (a file or a folder of
part files). Jobs that store results write under a storage root on shared
storage: the session setting ``agentlens.storage`` when given, else
``<spark.checkpoint.dir>/agentlens``, else the session's warehouse folder.
Nothing is written to a folder the session does not name.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from agentlens.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    # A JSON object may repeat a key; its last value counts.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_if_present(spark: SparkSession, path: str) -> DataFrame | None:
    """A stored table, None if nothing has been stored yet. Any other failure is raised, so state is never taken for lost."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder in the file system that Spark resolves it to."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(target).isDirectory()


def storage_root(spark: SparkSession) -> str:
    """Shared folder under which jobs store tables, state and checkpoints.

    In order: the session setting ``agentlens.storage``, then
    ``<spark.checkpoint.dir>/agentlens``, then the session's warehouse folder.
    """
    explicit = spark.conf.get("agentlens.storage", None)
    if explicit:
        return explicit.rstrip("/")
    checkpoint = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if checkpoint:
        return checkpoint.rstrip("/") + "/agentlens"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/agentlens"


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed and stored, so that what follows neither repeats its steps nor loses them with an executor.

    Files go to the session's checkpoint folder, by default the setting
    ``spark.checkpoint.dir``. On a cluster that must be shared storage.
    """
    spark = df.sparkSession
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(folder or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")
    # With new columns: what the optimizer concludes about the old ones would pile up in a loop.
    return df.select(F.inline(F.array(F.struct("*")))).checkpoint()


def dataset_tag(data_dir: str) -> str:
    """Short stable name for an input folder, so outputs of two inputs never mix."""
    return hashlib.sha1((data_dir.rstrip("/") if "://" in data_dir else os.path.abspath(data_dir)).encode("utf-8")).hexdigest()[:12]


def output_path(spark: SparkSession, data_dir: str, table: str) -> str:
    """Where a job over ``data_dir`` stores ``table``."""
    return f"{storage_root(spark)}/{dataset_tag(data_dir)}/{table}"
