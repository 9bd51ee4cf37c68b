"""Writing changed tables as new snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gymlytics.session import scratch_path


def _qualified(df: DataFrame, path: str) -> str:
    """The path with scheme and authority, as the file system names it."""
    sc = df.sparkSession.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(sc._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString().rstrip("/")


def _reads_from(df: DataFrame, target: str) -> bool:
    """Whether df reads files at or below target. Asks once per folder, not once per file."""
    files = df.inputFiles()
    name = target.rpartition("/")[2]
    places = {f.rpartition("/")[0] for f in files} | {f for f in files if f.endswith(f"/{name}")}
    return any(f"{_qualified(df, place)}/".startswith(f"{target}/") for place in places)


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write a table as a new Parquet snapshot at `path`.

    Parquet folders cannot be updated in place, and overwriting the folder a DataFrame is
    still reading from would delete its input mid-job, so a path among the DataFrame's own
    input files is refused. An existing snapshot at another path is replaced as a whole.
    """
    target = _qualified(df, path)
    if _reads_from(df, target):
        raise ValueError(f"refusing to overwrite {path}: the table is read from there")
    df.write.mode("overwrite").parquet(target)
    return target


def stored(df: DataFrame, name: str) -> DataFrame:
    """df written once to a new place below the checkpoint folder and read from there.

    All later uses share the rows, and Spark knows their size, so it broadcasts small tables.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
