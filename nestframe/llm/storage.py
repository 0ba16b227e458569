"""Files that tasks write and read themselves, in folders that all executors reach."""

from __future__ import annotations

from pyarrow import fs

#: How pyarrow names the stores that Spark knows under other schemes.
SCHEMES = {"s3a://": "s3://", "s3n://": "s3://", "dbfs:/": "file:///dbfs/"}


def store_uri(folder: str) -> str:
    """The URI under which pyarrow opens a folder that Spark writes to."""
    for scheme, name in SCHEMES.items():
        if folder.startswith(scheme):
            return name + folder.removeprefix(scheme).lstrip("/")
    if folder.startswith("file:/") and not folder.startswith("file://"):
        return folder.replace("file:/", "file:///", 1)
    return folder


def shared_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and the folder's path there."""
    return fs.FileSystem.from_uri(store_uri(folder))
