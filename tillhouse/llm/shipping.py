"""Distribute this package so that Python workers on every executor can import it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tillhouse.session import new_scratch_path
from tillhouse.sources.filesystem import Folder

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Zip the package and ship it to current and future executors, once per application.

    This is a no-op if the package was imported from an archive, since ``--py-files`` has already distributed it.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent.parent
    with _lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        folder = Folder(spark, new_scratch_path(spark, "code"))
        zip_name = f"tillhouse-{uuid.uuid4().hex}.zip"
        folder.write(zip_name, buffer.getvalue())
        sc.addPyFile(f"{folder.location}/{zip_name}")
        _shipped_app_ids.add(sc.applicationId)
