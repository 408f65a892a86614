"""Atomic table replacement that writes the data only once and works on any file system.

Each table alternates between two folders. New data is written to the inactive folder and published by creating an empty
marker there with the next version number. Readers use the active folder until that marker exists. In-flight reads can
still finish after the switch, because the previous folder is retained until the next replacement.
"""

from typing import NamedTuple

from pyspark.sql import SparkSession

from ordermill import filesystem

_VERSION_MARKER_PREFIX = "_version_"


class Version(NamedTuple):
    number: int
    folder: str


def get_current_version(spark: SparkSession, path: str) -> Version:
    """Return the latest published version, or version 0 at ``path`` if the table has never been replaced."""
    markers = (
        marker.rpartition(f"/{_VERSION_MARKER_PREFIX}")
        for marker in filesystem.glob(
            spark, _get_versions_root(path), f"*/{_VERSION_MARKER_PREFIX}*"
        )
    )
    return max(
        (Version(int(number), folder) for folder, _, number in markers),
        default=Version(0, path),
    )


def next_version(spark: SparkSession, path: str) -> Version:
    """Return the next version to write. Overwrite its folder, which may hold an older version or a failed write."""
    number = get_current_version(spark, path).number + 1
    return Version(
        number, f"{_get_versions_root(path)}/{'odd' if number % 2 else 'even'}"
    )


def publish(spark: SparkSession, version: Version) -> None:
    filesystem.touch(
        spark, f"{version.folder}/{_VERSION_MARKER_PREFIX}{version.number}"
    )


def was_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` holds the current version or a previously published one."""
    return bool(filesystem.glob(spark, folder, f"{_VERSION_MARKER_PREFIX}*"))


def _get_versions_root(path: str) -> str:
    return f"{path.removesuffix('.parquet')}.versions"
