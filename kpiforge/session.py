"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import contextlib
import contextvars
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small
# aggregates, skew-join splitting, partition coalescing), UTC wall clock and
# Arrow transfer for the few pandas steps.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "kpiforge", master: str | None = None,
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when it is unset (a local test session) is a private folder created and
    registered, so that ``DataFrame.checkpoint`` works everywhere.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir is not set: on a cluster it must name a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="kpiforge-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their result tables unless told otherwise.

    ``kpiforge.output.dir`` wins; otherwise a folder below the checkpoint root.
    """
    configured = spark.conf.get("kpiforge.output.dir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark) + "/kpiforge-output"


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the output root."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"


# The stage folder of the job run in progress in this context (see stage_scope).
_STAGE_DIR: contextvars.ContextVar[str | None] = contextvars.ContextVar("kpiforge_stage_dir", default=None)


# Staged tables written outside a stage_scope, until release_stages removes them.
_RELEASABLE: list[str] = []


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def release_stages(spark: SparkSession) -> None:
    """Remove the intermediates that this process has staged for lazy results. Call it once those results are read."""
    while _RELEASABLE:
        _delete(spark, _RELEASABLE.pop())


def materialize(df, name: str = "stage"):
    """Write ``df`` as a parquet table in the shared output folder and continue from the written copy.

    Used where a job reads an intermediate several times (sizes, split points,
    then the join itself): upstream shuffles run once, the lineage is cut, a
    lost executor does not force them to run again, and later reads prune
    columns and push filters into the scan. Inside :func:`stage_scope` the copy
    is removed when the scope ends; else it stays until :func:`release_stages`.
    """
    spark = df.sparkSession
    scope = _STAGE_DIR.get()
    path = f"{scope}/{name}-{uuid.uuid4().hex}" if scope else run_folder(spark, f"_stages/{name}")
    if not scope:
        _RELEASABLE.append(path)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextlib.contextmanager
def stage_scope(spark: SparkSession, job: str):
    """Stage intermediates of one job run in a fresh folder and delete that folder when the run ends.

    Only for jobs whose results are written tables: DataFrames returned from
    inside the scope must not read staged copies after it closes.
    """
    folder = run_folder(spark, f"_stages/{job}")
    token = _STAGE_DIR.set(folder)
    try:
        yield folder
    finally:
        _STAGE_DIR.reset(token)
        _delete(spark, folder)


def run_parallel(*tasks):
    """Run independent write tasks (functions of no arguments) as concurrent Spark jobs; return their results."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        futures = [pool.submit(contextvars.copy_context().run, t) for t in tasks]
        return [f.result() for f in futures]
