"""Scratch storage for intermediate results, accessible to all executors."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from civicline.files import VersionedFolder
from civicline.session import is_local, setting

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_checkpoint_dir_lock = threading.Lock()


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new folder under the checkpoint directory, deleted on application exit."""
    return VersionedFolder(spark, _get_checkpoint_dir(spark)).temporary_child(
        "civicline"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch storage and read them back.

    This truncates lineage in a way that survives executor loss. It also helps the next join: the
    planner has actual size statistics when deciding whether to broadcast, and AQE can split skewed
    partitions on the other side, which it cannot do when joining directly to an aggregation.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_large(rows: DataFrame) -> DataFrame:
    """Materialize a large DataFrame with zstd compression and immediate shuffle file cleanup."""
    return _materialize_to_parquet(create_scratch_folder(rows.sparkSession), rows)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function like `materialize_large` whose output is deleted when the context exits.

    This limits a multi-step job's disk usage to its largest step rather than the sum of all steps.
    """
    with VersionedFolder(spark, _get_checkpoint_dir(spark)).working_child(
        "civicline"
    ) as folder:
        yield partial(_materialize_to_parquet, folder)


def _materialize_to_parquet(folder: str, rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}"
    with setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="civicline-"))
        return sc.getCheckpointDir()
