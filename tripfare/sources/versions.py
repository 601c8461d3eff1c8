"""Stored outputs that grow or are replaced one whole version at a time.

A writer puts each version in a folder of its own and publishes it last, by
creating one small file, which either exists or doesn't.  Readers see published
versions only, so they never meet a half-written one, and a failed or repeated
write leaves what is stored as it was.  Earlier versions stay on disk: a running
query may still read them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tripfare.session import file_system


def _numbers(spark: SparkSession, folder: str) -> list[int]:
    fs, path = file_system(spark, folder)
    if not fs.exists(path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(path))
    return sorted(int(name) for name in names if name.isdigit())


def _create(spark: SparkSession, folder: str, number: int) -> bool:
    """Create the file ``number``; False when another writer was first."""
    fs, path = file_system(spark, f"{folder}/{number}")
    return bool(fs.createNewFile(path))


def published(spark: SparkSession, root: str) -> list[str]:
    """Folders of all published versions below ``root``, oldest first."""
    return [f"{root}/versions/{n}" for n in _numbers(spark, f"{root}/published")]


def publish(spark: SparkSession, root: str, write: Callable[[str], bool | None]) -> str:
    """Let ``write`` fill a new version's folder, then publish it; returns the folder.

    When ``write`` returns False, the version stays unpublished.
    """
    number = max(_numbers(spark, f"{root}/claimed"), default=0) + 1
    while not _create(spark, f"{root}/claimed", number):
        number += 1
    path = f"{root}/versions/{number}"
    if write(path) is not False:
        _create(spark, f"{root}/published", number)
    return path
