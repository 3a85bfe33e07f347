"""Session-level helpers: table loading, storage root and checkpoint location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session setting that names the root folder of the landed zones and tables.
ROOT_CONF = "spark.deckhand.root"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One Parquet table `<tables_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """Root of the raw, catalog, curated and serving zones.

    An explicit argument wins; else the session setting `spark.deckhand.root`;
    else a folder inside the session's warehouse directory, which a cluster
    places on shared storage.
    """
    if root:
        return root.rstrip("/")
    conf = spark.conf.get(ROOT_CONF, None)
    if conf:
        return conf.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/deckhand"


def ensure_checkpoint_dir(spark: SparkSession, root: str | None = None) -> str:
    """The session's reliable checkpoint folder, set under the storage root only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None)
    target = conf or storage_root(spark, root) + "/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame in the reliable checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def delete_own_path(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (a failed staging write)."""
    fs, p = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory()]


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file (a marker) through the Hadoop file system, replacing it."""
    fs, p = _hadoop_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 file, or None when it does not exist."""
    fs, p = _hadoop_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


_SHIPPED: set = set()


def ship_package(spark: SparkSession, package_dir: str) -> None:
    """Send a Python package to the executors once per session (like `--py-files`).

    Jobs whose tasks run Python (pandas UDFs, the page source) import the
    package on the executors; a cluster with the package installed does not
    need this, a plain `spark-submit` of the sources does. The archive is
    built in memory and stored under the storage root, named by its content,
    so every executor fetches the same file and reruns reuse it.
    """
    import hashlib
    import io
    import os
    import zipfile

    key = (id(spark.sparkContext), os.path.abspath(package_dir))
    if key in _SHIPPED:
        return
    base = os.path.dirname(os.path.abspath(package_dir))
    name = os.path.basename(os.path.abspath(package_dir))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in sorted(os.walk(os.path.join(base, name))):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    info = zipfile.ZipInfo(os.path.relpath(full, base), date_time=(1980, 1, 1, 0, 0, 0))
                    with open(full, "rb") as fh:
                        z.writestr(info, fh.read())
    data = buf.getvalue()
    target = f"{storage_root(spark)}/_pyfiles/{name}-{hashlib.sha1(data).hexdigest()[:16]}.zip"
    if not path_exists(spark, target):
        fs, p = _hadoop_path(spark, target)
        out = fs.create(p, True)
        try:
            out.write(bytearray(data))
        finally:
            out.close()
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def ship_deckhand(spark: SparkSession) -> None:
    """Ship this library to the executors of a session."""
    import os

    ship_package(spark, os.path.dirname(os.path.abspath(__file__)))
