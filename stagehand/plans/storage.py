"""Named storage levels for persisting a source or step."""

from __future__ import annotations

from pyspark import StorageLevel

# The level names a job may give; DEFAULT is MEMORY_AND_DISK_DESER.
STORAGE_LEVELS = {
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "DISK_ONLY_2": StorageLevel.DISK_ONLY_2,
    "DISK_ONLY_3": StorageLevel.DISK_ONLY_3,
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_ONLY_2": StorageLevel.MEMORY_ONLY_2,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_2": StorageLevel.MEMORY_AND_DISK_2,
    "OFF_HEAP": StorageLevel.OFF_HEAP,
    "MEMORY_AND_DISK_DESER": StorageLevel.MEMORY_AND_DISK_DESER,
    "DEFAULT": StorageLevel.MEMORY_AND_DISK_DESER,
}


def storage_level(name: str) -> StorageLevel:
    """The storage level of a name; an unknown name is an error."""
    try:
        return STORAGE_LEVELS[name]
    except KeyError:
        raise ValueError(f"unknown storage level {name!r}; expected one of {sorted(STORAGE_LEVELS)}") from None
