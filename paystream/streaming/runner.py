"""Starting, draining and watching streaming queries, and where they keep state.

Job output and checkpoints live under the folder the session names in
``spark.checkpoint.dir``, which on a cluster must be shared storage. A local
session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import SparkSession
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

AVAILABLE_NOW = {"availableNow": True}


def parallelism(spark: SparkSession, default: int = 8) -> int:
    """The session's default parallelism, or ``default`` where the session does not expose it."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a SparkContext handle
        return int(spark.conf.get("spark.default.parallelism", str(default)))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``; only a local-mode session without it is
    given a new folder (and the setting), as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # sessions without a SparkContext handle
            root = None
    if root:
        return root.rstrip("/")
    if not spark.conf.get("spark.master", "local").startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for checkpoints and job output")
    root = tempfile.mkdtemp(prefix="paystream-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run used, for one run of ``job``."""
    return f"{checkpoint_root(spark)}/{job}-{time.strftime('%Y%m%d%H%M%S')}-{uuid.uuid4().hex[:8]}"


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Start a query with its own checkpoint; default trigger drains what is available."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or AVAILABLE_NOW))
    if name:
        w = w.queryName(name)
    return w.start()


def await_all(queries: list[StreamingQuery], poll_seconds: float = 0.5) -> None:
    """Wait until every query ends; stop the rest and raise on the first failure."""
    pending = list(queries)
    while pending:
        for q in list(pending):
            try:
                q.awaitTermination(poll_seconds)
                err = q.exception()
            except StreamingQueryException as failure:
                err = failure
            if err is not None:
                for other in queries:
                    if other.isActive:
                        other.stop()
                raise RuntimeError(f"streaming query {q.name or q.id} failed: {err}")
            if not q.isActive:
                pending.remove(q)


def drain(query: StreamingQuery) -> None:
    await_all([query])
