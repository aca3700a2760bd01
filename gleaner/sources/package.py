"""Makes this package importable on executors that do not have it installed."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send the package's code to the executors, once per application.

    Functions that run in Python workers are loaded there by name. Nothing is
    done where the package runs from an archive, as with ``--py-files``.
    """
    application, root = spark.sparkContext.applicationId, Path(__file__).parents[1]
    if application in _shipped or not root.is_dir():
        return
    target = Path(tempfile.mkdtemp(prefix="gleaner-package-")) / root.name
    spark.sparkContext.addPyFile(shutil.make_archive(str(target), "zip", root.parent, root.name))
    _shipped.add(application)
