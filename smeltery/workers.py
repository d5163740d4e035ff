"""Make this library importable in the Python workers on Spark executors."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path
from weakref import WeakSet

from pyspark import SparkContext
from pyspark.sql import SparkSession

from smeltery.sources.scratch import create_scratch_folder
from smeltery.sources.storage import Storage

_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute the package's modules to the executors, once per application.

    The archive is written to shared scratch storage so executors that start later can fetch it.
    If the package was itself imported from an archive, ``--py-files`` has already distributed it.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if package_dir.is_dir() and spark.sparkContext not in _shipped_contexts:
            spark.sparkContext.addPyFile(_write_archive(spark, package_dir))
            _shipped_contexts.add(spark.sparkContext)


def _write_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module_path in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    folder = create_scratch_folder(spark, "code")
    storage = Storage(spark, folder)
    archive_path = storage.absolute(f"{folder}/{package_dir.name}-modules.zip")
    storage.create_file(archive_path, buffer.getvalue())
    return archive_path
