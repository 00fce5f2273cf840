"""Where jobs keep the tables they write.

Zones, sinks and streaming checkpoints live under the shared folder the
cluster names in ``spark.checkpoint.dir``.  Only a local-mode session without
that setting gets a fresh private folder, as tests and laptops need.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for written tables, setting one only in local mode."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF_KEY, None) or spark.conf.get(_CONF_KEY, None) or sc.getCheckpointDir()
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder every executor can reach")
    root = tempfile.mkdtemp(prefix="rookery-")
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, source: str, *parts: str) -> str:
    """A stable folder for outputs derived from ``source`` (a data folder or table path).

    The same source always maps to the same folder, so a rerun overwrites what
    the previous run wrote instead of adding to it.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(source)
    qualified = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toString()
    tag = hashlib.sha1(qualified.encode("utf-8")).hexdigest()[:12]
    return "/".join([shared_root(spark), "rookery", tag, *parts])


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def code_version() -> str:
    """Digest of this library's source, so derived tables from older code are never reused."""
    root = os.path.dirname(os.path.abspath(__file__))
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode("utf-8"))
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


def _source_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """Size, modification time and name of every file under ``paths`` (listed, not read)."""
    jvm = spark._jvm
    conf = spark._jsc.hadoopConfiguration()
    digest = hashlib.sha1(code_version().encode("utf-8"))
    for path in paths:
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(conf)
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            status = files.next()
            entries.append(f"{status.getPath().toString()}|{status.getLen()}|{status.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode("utf-8"))
    return digest.hexdigest()[:16]


def written_aside(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """``rows`` written to a new folder under the shared one and read back, which cuts their lineage."""
    path = f"{shared_root(spark)}/rookery/steps/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hpath)


def derived_table(spark: SparkSession, sources: list[str], name: str, build) -> DataFrame:
    """A table derived from ``sources``, written once and reused while they are unchanged.

    ``build()`` returns the DataFrame to write.  The table lives under the
    shared folder in a subfolder named by a fingerprint of the source files
    (names, sizes, modification times) and of this library's code, so changed
    inputs or code give a new table and an old one is never reused wrongly.
    Several later queries then scan the derived table with column pruning
    instead of re-reading and re-parsing the raw input, and the lineage is
    cut there.  Nothing is deleted: if another job is writing the same table,
    this call falls back to the unwritten ``build()`` result.
    """
    path = job_folder(spark, sources[0], "derived", name, _source_fingerprint(spark, sources))
    if not _exists(spark, f"{path}/_SUCCESS"):
        df = build()
        try:
            df.write.mode("errorifexists").parquet(path)
        except Exception:
            if not _exists(spark, f"{path}/_SUCCESS"):
                return df
        return spark.read.schema(df.schema).parquet(path)
    return spark.read.parquet(path)
