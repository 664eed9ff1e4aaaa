"""Distribute this package to the executors, for jobs whose tasks import its modules."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from duecourse.storage.scratch import PROCESS_FOLDER, scratch_root

PACKAGE = Path(__file__).resolve().parents[1]

_shipped_applications: set[str] = set()
_ship_lock = threading.Lock()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(PACKAGE.rglob("*.py")):
            archive.writestr(
                str(module.relative_to(PACKAGE.parent)), module.read_bytes()
            )
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add the package to every Python worker's path, so that it only needs to be installed on the driver.

    Does nothing if the package was imported from an archive, since it was already submitted with the job.
    """
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId not in _shipped_applications and PACKAGE.is_dir():
            # Store the zip outside the process folder so it survives cleanup: executors added later still need it.
            zip_path = scratch_root(spark) / f"{PROCESS_FOLDER}-{sc.applicationId}.zip"
            zip_path.write_bytes(_zip_package())
            sc.addPyFile(zip_path.qualified().uri)
            _shipped_applications.add(sc.applicationId)
