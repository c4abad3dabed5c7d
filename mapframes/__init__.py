"""mapframes: query large map-feature releases with Spark DataFrames.

A release is Parquet partitioned by ``theme=/type=`` with WKB geometry.
mapframes opens it as ordinary lazy DataFrames, restricts it by bounding
box or exact intersection, joins it with other spatial tables, measures
areas, extents and validity over whole tables, and writes extracts that
reopen like the original.
"""

from __future__ import annotations

import os
import tempfile
import zipfile

__version__ = "0.1.0"

_SHIPPED: set = set()


def ship(spark) -> None:
    """Make this package importable in the session's Python workers.

    Zips the package once per Spark context and adds it with
    ``SparkContext.addPyFile``, Spark's own way to distribute Python code.
    """
    sc = spark.sparkContext
    key = id(sc._jsc)
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="mapframes-pyfiles-")
    archive = os.path.join(out_dir, "mapframes.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    rel = os.path.relpath(full, os.path.dirname(pkg_dir))
                    zf.write(full, rel)
    sc.addPyFile(archive)
    _SHIPPED.add(key)
