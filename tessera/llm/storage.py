"""Files that tasks write to the shared folder themselves, so that a lost executor takes none with it."""

from __future__ import annotations

import uuid
from urllib.parse import unquote, urlparse

from pyarrow import fs
from pyspark.sql import SparkSession

from tessera.session import shared_folder


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder below the shared one that no other run uses."""
    return f"{shared_folder(spark).rstrip('/')}/tessera/{name}-{uuid.uuid4().hex}"


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``folder`` (a path, or a URI such as file: or s3:) and its path there; it exists afterwards."""
    system, path = fs.FileSystem.from_uri(folder) if ":" in folder else (fs.LocalFileSystem(), folder)
    system.create_dir(path, recursive=True)
    return system, path


def write_file(folder: str, name: str, write) -> None:
    """Let ``write`` fill a file under a name of its own first, so that repeated attempts of a task don't meet."""
    system, path = open_folder(folder)
    own = f"{path}/.{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        write(out)
    system.move(own, f"{path}/{name}")


def local_path(folder: str) -> str:
    """``folder`` as a path that can be memory-mapped."""
    parts = urlparse(folder)
    if parts.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted shared folder, not {folder}")
    return unquote(parts.path)
