"""Where jobs write their tables, and how they reuse what they computed.

Every job writes under the shared folder the session names in
`spark.checkpoint.dir`, so outputs and lineage cuts survive the loss of an
executor. Nothing is written to a machine-local folder and nothing that this
module did not create is ever removed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

_MEMO: dict[tuple, DataFrame] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured for the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/lineage")


def new_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job."""
    return f"{shared_root(spark)}/tidemark/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a reused intermediate with a reliable checkpoint.

    Small tables get few partitions: all that read them later start a task for each.
    """
    ensure_checkpoint_dir(df.sparkSession)
    conf, merging = df.sparkSession.conf, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before = conf.get(merging)
    conf.set(merging, "true")
    try:
        cached = df.persist()
    finally:
        conf.set(merging, before)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def memoized(spark: SparkSession, key: tuple, build: Callable[[], DataFrame]) -> DataFrame:
    """Build a table once per application and reuse its checkpointed copy."""
    full_key = (spark.sparkContext.applicationId,) + key
    hit = _MEMO.get(full_key)
    if hit is None:
        hit = materialize(build())
        _MEMO[full_key] = hit
    return hit


def forget(part: object = None) -> None:
    """Drop the memo of reused tables, or of those whose key has `part`, so the next job rebuilds them.

    Spark removes their checkpoint files once nothing refers to them, where `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    for key in [k for k in _MEMO if part is None or part in k]:
        del _MEMO[key]
