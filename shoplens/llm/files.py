"""Files that Spark tasks write and read themselves, in the shared folder."""

from __future__ import annotations

from pyarrow import fs


def file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder as Spark names it, and the folder's path in it.

    ``s3a:`` and ``s3n:`` are Spark's names for what the file library calls ``s3:``. ``hdfs:`` needs the
    native HDFS client library on every worker.
    """
    if folder.startswith("file:"):
        return fs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    scheme, found, rest = folder.partition("://")
    if not found:
        return fs.LocalFileSystem(), folder
    return fs.FileSystem.from_uri(("s3" if scheme in ("s3a", "s3n") else scheme) + "://" + rest)
