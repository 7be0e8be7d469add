"""Checkpoint intermediate results to a directory shared by all executors.

Nothing is stored on executors, so a job resumes from its last checkpoint after an executor is lost. Checkpoints
are retained because a job's result may still read them; expire them with the rest of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tapmart.sources.files import hadoop_path

_intermediate_checkpoints: ContextVar[list[str]] = ContextVar("passing_steps")


def shared_root(spark: SparkSession) -> str:
    """The cluster's ``spark.checkpoint.dir``. Only a local session without one gets a temporary folder."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{shared_root(spark)}/tapmart/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet and read them back so that they are computed only once.

    This truncates the lineage and gives the planner accurate size statistics. Joins then broadcast the
    result if it is below ``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffle it and split
    skewed partitions. Every lookup table in this library is joined this way.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    _intermediate_checkpoints.get([]).append(path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints that ``materialize`` creates within the block and delete them on exit."""
    checkpoint_dirs: list[str] = []
    token = _intermediate_checkpoints.set(checkpoint_dirs)
    try:
        yield
    finally:
        _intermediate_checkpoints.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            fs, path = hadoop_path(spark, checkpoint_dir)
            fs.delete(path, True)


def iterate_until_converged(
    state: DataFrame,
    step: Callable[[DataFrame], DataFrame],
    find_unconverged: Callable[[DataFrame], DataFrame],
    steps_per_write: int,
) -> DataFrame:
    """Apply ``step`` until ``find_unconverged`` returns no rows, checkpointing every ``steps_per_write`` steps."""
    while True:
        for _ in range(steps_per_write):
            state = step(state)
        state = materialize(state)
        if find_unconverged(state).isEmpty():
            return state
