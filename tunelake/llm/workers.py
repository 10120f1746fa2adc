"""Session setup shared by the operators that run Python on the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession

from tunelake.sources.scratch import checkpoint_root

_PACKAGE_PARENT = str(Path(__file__).resolve().parents[2])


def prepare(spark: SparkSession) -> str:
    """Let Python workers import this package from where the driver found it, and return the shared checkpoint folder.

    A cluster on which the package is installed, or that gets it through
    ``--py-files``, ignores a folder it does not have.
    """
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if _PACKAGE_PARENT not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, _PACKAGE_PARENT])
    return checkpoint_root(spark)
