"""Materialize intermediate results in shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tradeloom.sources.filesystem import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave it unset, and then gets a folder that goes when Python ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tradeloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the checkpoint directory."""
    return output_dir or f"{get_checkpoint_dir(spark)}/tradeloom-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame as Parquet under the checkpoint directory and reads it back.

    Unlike a checkpoint, a scratch table is compressed, supports column pruning and gives the optimizer size
    statistics. The tables are deleted when the context exits, so any result needed afterwards must be materialized.
    """
    with Location(spark, get_checkpoint_dir(spark)).temporary_folder() as scratch_dir:

        def write_scratch_table(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir.path}/{uuid.uuid4().hex}"
            with _shuffle_cleanup_enabled(spark):
                df.write.parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(path)

        yield write_scratch_table


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    was_enabled = spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "true"
    if not was_enabled:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        if not was_enabled:
            spark.conf.unset(SHUFFLE_CLEANUP_SETTING)
