"""Making the package available to Python workers.

Grouped model fits run Python code from this package on executors.  When
the package is not installed on the cluster's machines, :func:`ship_package`
zips the installed sources once per application and hands them to
``SparkContext.addPyFile``, which distributes them to every executor.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _shipped:
        return
    import aircast

    pkg_dir = os.path.dirname(os.path.abspath(aircast.__file__))
    parent = os.path.dirname(pkg_dir)
    # The archive is only read by SparkContext.addPyFile, which copies it to
    # the executors through Spark's own file distribution.
    out_dir = tempfile.mkdtemp(prefix="aircast-pkg-")
    archive = os.path.join(out_dir, "aircast.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    sc.addPyFile(archive)
    _shipped.add(app)
