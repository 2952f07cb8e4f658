"""Small file-system helpers over the Hadoop file system of the session.

They work on any store Spark can write to (local disk, HDFS, object stores), through
the same Hadoop ``FileSystem`` that Spark's readers and writers use.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds a data file at any depth; markers and hidden files are none."""
    fs, p = _fs_path(spark, path)
    found = fs.listFiles(p, True)
    while found.hasNext():
        if not str(found.next().getPath().getName()).startswith((".", "_")):
            return True
    return False


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created in the same run (never a given input)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Give a folder that this process wrote its final name, in one step where the store can."""
    fs, p = _fs_path(spark, path)
    if not fs.rename(p, _fs_path(spark, new_path)[1]):
        raise OSError(f"could not rename {path} to {new_path}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small control file (a mark or a stored schema) with ``text``.

    The new content goes to a hidden sibling first and is then renamed over the old
    file in one overwriting rename, so a reader sees either the old or the new record,
    never a partial or missing one.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    fs, p = _fs_path(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), "." + p.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(p.toUri(), conf)
    context.rename(tmp, p, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small control file, or None when it does not exist."""
    jvm = spark.sparkContext._jvm
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
