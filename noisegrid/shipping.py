"""Make the package importable by Python workers on every executor.

Steps that run Python on executors (workbook decoding and encoding) pickle
references to functions of this package.  Before such a step, the package is
zipped once per session and handed to ``SparkContext.addPyFile``, which puts
it on every worker's path, on a cluster as well as locally.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(tempfile.mkdtemp(prefix="noisegrid-pkg-"), "noisegrid.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, names in os.walk(root):
            for n in names:
                if n.endswith((".py", ".sql")):
                    full = os.path.join(folder, n)
                    z.write(full, os.path.join("noisegrid", os.path.relpath(full, root)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(app)
