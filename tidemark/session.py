"""Session helpers: a shared working folder and the writer settings the warehouse relies on."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables.

    Taken from the session (``spark.checkpoint.dir`` or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh temporary folder, so that tests run anywhere.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        base = tempfile.mkdtemp(prefix="tidemark-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tidemark/{purpose}-{uuid.uuid4().hex[:12]}"


def prepare_writes(spark: SparkSession) -> None:
    """Parquet instants as INT64 microseconds, so row groups carry min/max statistics."""
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")


def compile_long_methods(spark: SparkSession) -> None:
    """Let the JVM compile the code of wide expressions.

    Spark joins the expressions of a stage into one method, and the JVM only interprets methods of more than 8000 bytes.
    With this limit, Spark splits them into shorter methods instead.
    """
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
