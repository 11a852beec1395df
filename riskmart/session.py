"""Spark session helpers and the shared work folder.

Jobs that write (archives, silver, warehouse loads, checkpoints, stream
progress) keep their files under the folder the cluster names in
``spark.checkpoint.dir``. Only a local-mode session without that setting gets
a private temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import io
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Most rows of a side that may be broadcast; a row of these sides holds little more than numbers.
BROADCAST_ROWS = 1_000_000
#: Rows that one task sorts or compares.
ROWS_AT_ONCE = 500_000

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove this application's reliable checkpoints once nothing references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app_name: str = "riskmart",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    work_root(spark)
    ship_package(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job output.

    Reads ``spark.checkpoint.dir`` from the session. When it is unset, a
    local-mode session gets a private temporary folder; a cluster session
    must name one, because a machine-local folder would not survive the loss
    of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            root = current.rsplit("/", 1)[0]
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running riskmart jobs")
        root = tempfile.mkdtemp(prefix="riskmart-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the work root for one run of a job."""
    return f"{work_root(spark)}/riskmart/{purpose}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs no more than its own tasks,
    and later steps read only the columns that they need.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a written table of narrow rows for broadcast if its counted rows allow it.

    Beyond the bound, Spark picks the join, which shuffles both sides.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def tasks_for(stored: DataFrame, rows_at_once: int) -> int:
    """Tasks over which to deal the rows of a stored table, so that each one's memory is the same at any number of rows."""
    return max(stored.sparkSession.sparkContext.defaultParallelism, -(-stored.count() // rows_at_once))


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (Arrow-batched steps run there).

    Zips the installed package once per application into the work root and
    adds it with ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    from riskmart.sources import fs

    package = Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path in sorted(package.rglob("*")):
            if path.suffix in (".py", ".sql"):
                archive.write(path, str(Path(package.name) / path.relative_to(package)))
    target = f"{work_root(spark)}/riskmart/pyfiles-{uuid.uuid4().hex[:12]}/riskmart.zip"
    fs.write_bytes(spark, target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
