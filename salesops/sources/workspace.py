"""Where jobs keep what they write: exports, report tables, stream progress.

Jobs only ever add files: every run writes into a new folder and is
published by appending to a run log (see ``Run``).

Everything goes under the shared folder that the cluster names in
``spark.checkpoint.dir``, so that every executor and a restarted driver see
the same files.  A session without that setting is only accepted in local
mode, where a fresh folder is made and registered as the checkpoint folder.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_ROOT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder from ``spark.checkpoint.dir``."""
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="salesops-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def dataset_tag(data_dir: str) -> str:
    """A short, stable folder name for one input folder."""
    stem = re.sub(r"[^A-Za-z0-9_.-]+", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:10]
    return f"{stem}-{digest}"


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The stable output folder of ``job`` run over ``data_dir``."""
    return f"{shared_root(spark)}/salesops/{job}/{dataset_tag(data_dir)}"


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/salesops/{job}/run-{uuid.uuid4().hex}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a new folder of ``job`` and read back: later steps neither repeat nor lose it."""
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Run:
    """One run of a job: a new folder under the job's root, never reused.

    Jobs never delete or overwrite earlier output.  Each run writes its tables
    into its own folder and, once every table is complete, appends one row to
    the root's run log; readers take the latest logged run.  A run stopped
    half-way is therefore never visible, and earlier runs stay for audit
    until a retention policy outside the jobs removes them.
    """

    root: str
    run_id: str

    @property
    def path(self) -> str:
        return f"{self.root}/runs/run={self.run_id}"

    def table(self, name: str) -> str:
        return f"{self.path}/{name}"


_RUN_LOG_SCHEMA = "run_id string, finished_at timestamp_ntz"


def new_run_id() -> str:
    """A unique run id that sorts by start time."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


def start_run(spark: SparkSession, job: str, data_dir: str, root: str | None = None) -> Run:
    """A fresh run of ``job`` over ``data_dir`` (under ``root`` when given)."""
    return Run(root=(root or job_dir(spark, job, data_dir)).rstrip("/"), run_id=new_run_id())


def finish_run(spark: SparkSession, run: Run) -> None:
    """Publish ``run``: append it to the root's run log, after all its tables exist."""
    entry = spark.createDataFrame(
        [(run.run_id, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))], _RUN_LOG_SCHEMA
    )
    entry.coalesce(1).write.mode("append").parquet(f"{run.root}/log")


def latest_run(spark: SparkSession, root: str) -> Run | None:
    """The latest published run under ``root``, or None."""
    try:
        log = spark.read.schema(_RUN_LOG_SCHEMA).parquet(f"{root.rstrip('/')}/log")
        latest = log.agg(F.max("run_id").alias("r")).first()["r"]
    except AnalysisException:
        return None
    return None if latest is None else Run(root=root.rstrip("/"), run_id=latest)
