"""Make this package importable in Python workers of a local session."""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

import switchboard


def ship(spark: SparkSession) -> None:
    """Hand the package's source to Python workers when Spark runs inside this process's machine.

    Workers of a local session don't inherit changes of ``sys.path``. On a
    cluster the package is installed or passed with ``--py-files``.
    """
    context = spark.sparkContext
    if context.master.partition("[")[0] != "local" or any("switchboard" in x for x in context._python_includes):
        return
    root = os.path.dirname(switchboard.__file__)
    path = os.path.join(tempfile.mkdtemp(prefix="switchboard-"), "switchboard.zip")
    with zipfile.ZipFile(path, "w") as out:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    file = os.path.join(folder, name)
                    out.write(file, os.path.join("switchboard", os.path.relpath(file, root)))
    context.addPyFile(path)
