"""Where intermediate and published tables go.

Intermediate tables live under the folder the cluster names in
`spark.checkpoint.dir` (shared, fault tolerant storage), so a lost executor
never loses a materialised stage.  Published outputs are written to a fresh
staging folder and then renamed into place, so readers see whole results or
nothing.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Set while an intermediate table is written: shuffle files go when the write ends, and
#: Python workers get a few megabytes at a time instead of ten thousand rows of any length, and the rows
#: of a frequent join key are dealt over several tasks even if that takes another shuffle.  Generated methods of
#: more than 8,000 bytes are split, as the JVM would interpret and never compile them.
WRITE_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
}


def shared_work_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running the audit"
        )
    return folder.rstrip("/")


def new_token() -> str:
    """Sortable unique name part: UTC time then random hex."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write `df` as Parquet in the shared folder and read it back.

    This cuts the lineage at an expensive stage boundary: every later pass
    reads columnar files (with pruning and pushdown) instead of re-running
    the joins, and a lost executor costs a re-read, not a recomputation.
    Shuffle files of the write are freed as soon as it ends.
    """
    spark = df.sparkSession
    path = f"{shared_work_folder(spark)}/{name}-{new_token()}"
    before = {name: spark.conf.get(name, None) for name in WRITE_SETTINGS}
    for name, value in WRITE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
    return spark.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.getFileStatus(jpath).isDirectory())


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder (atomic on HDFS and local file systems)."""
    fs, src = _hadoop_fs(spark, source)
    _, dst = _hadoop_fs(spark, target)
    parent = dst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(src, dst):
        raise RuntimeError(f"could not rename {source} to {target}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under `folder` (empty if it does not exist)."""
    fs, jpath = _hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(jpath))


def publish_tables(tables: dict[str, DataFrame], out_dir: str, version: str | None = None) -> str:
    """Write every table into one staging folder, then rename it to a new version.

    Returns the published folder `<out_dir>/v=<version>`.  A run that stops
    part-way leaves only its own staging folder, which readers never look at,
    so no partial or duplicated output is ever published.
    """
    if not tables:
        raise ValueError("nothing to publish")
    spark = next(iter(tables.values())).sparkSession
    version = version or new_token()
    staging = f"{out_dir}/_staging/{version}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    target = f"{out_dir}/v={version}"
    rename(spark, staging, target)
    return target


def latest_version(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest published version under `out_dir`, if any."""
    versions = [n for n in list_names(spark, out_dir) if n.startswith("v=")]
    return f"{out_dir}/{versions[-1]}" if versions else None
