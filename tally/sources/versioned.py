"""Tables replaced as a whole, one complete version folder at a time.

A table folder holds versions ``v000001``, ``v000002``, ...; the current
version is the newest whose write finished (Spark's ``_SUCCESS`` marker).
A new version is written beside the old one and becomes current only once
complete, so readers never see a half-written table, the old version can
be read while the new one is computed from it, and a job that stops
mid-write leaves the previous version current and is simply rerun.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tally.sources import fs


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in fs.child_dirs(spark, root):
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(spark, f"{root}/{name}/_SUCCESS"):
                out.append(int(name[1:]))
    return sorted(out)


def current_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version, or None for an empty table."""
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v{version:06d}"


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """The table's newest complete version."""
    version = current_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(version_path(root, version))


def write_next(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version and return its path.

    A leftover incomplete folder of that number, from a stopped run, is
    replaced; complete versions are never touched.
    """
    spark = df.sparkSession
    version = (current_version(spark, root) or 0) + 1
    path = version_path(root, version)
    df.write.mode("overwrite").parquet(path)
    return path
