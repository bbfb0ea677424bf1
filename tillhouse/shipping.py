"""Distribute this package to executors that do not have it installed."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from tillhouse.session import new_scratch_path
from tillhouse.sources import paths

_PACKAGE_DIR = Path(__file__).parent
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the zipped package to executors via the shared directory, once per SparkContext."""
    sc = spark.sparkContext
    with _lock:
        if sc in _shipped_contexts or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(_PACKAGE_DIR.parent)), module.read_bytes()
                )
        zip_path = f"{new_scratch_path(spark, 'tillhouse')}.zip"
        sc.addPyFile(paths.write_bytes(spark, zip_path, buffer.getvalue()))
        _shipped_contexts.add(sc)
