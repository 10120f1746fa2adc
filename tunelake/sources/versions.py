"""Tables that are replaced as a whole without ever being half written.

Each version of such a table is a new folder of Parquet files. A version counts
once its row is in ``published``, a small table beside the versions, which gains
one row in one file per version. A job that stops earlier leaves the version
before it in place, and a merge may read the table it replaces. One job at a
time writes a table. Older versions stay readable until the table's owner
deletes their folders.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PUBLISHED = T.StructType([T.StructField("version", T.LongType()), T.StructField("folder", T.StringType())])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``; one that was never written has no rows."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _latest(spark: SparkSession, path: str) -> tuple[int, str | None]:
    published = read_or_empty(spark, f"{path}/published", _PUBLISHED)
    row = published.agg(F.max(F.struct("version", "folder")).alias("last")).first()
    return (row["last"]["version"], row["last"]["folder"]) if row["last"] else (0, None)


def publish_version(df: DataFrame, path: str) -> None:
    """Write ``df`` as the new version of the table at ``path``."""
    spark = df.sparkSession
    version, folder = _latest(spark, path)[0] + 1, f"version-{uuid.uuid4().hex}"
    df.write.parquet(f"{path}/{folder}")
    spark.range(1).coalesce(1).select(F.lit(version).cast("long").alias("version"), F.lit(folder).alias("folder")).write.mode(
        "append"
    ).parquet(f"{path}/published")


def read_version(spark: SparkSession, path: str) -> DataFrame:
    """The latest published version of the table at ``path``."""
    folder = _latest(spark, path)[1]
    if folder is None:
        raise FileNotFoundError(f"no version of {path} was published")
    return spark.read.parquet(f"{path}/{folder}")
