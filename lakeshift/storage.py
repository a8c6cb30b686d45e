"""Lightweight file system helpers that work on both the driver and the executors.

Paths use Spark's URI format, without percent-encoding: ``file:///mnt/lake``,
``hdfs://host/lake``, ``s3a://bucket/lake``, ``gs://bucket/lake`` or ``abfss://container@host/lake``.
"""

import os
import posixpath
import re
import uuid
from collections.abc import Iterable

from pyarrow import NativeFile
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyarrow.parquet import read_metadata
from pyspark.sql import SparkSession

_URI_PATTERN = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(//[^/]*)?(/.*)?", re.DOTALL)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# Object stores, where folders are only key prefixes.
_OBJECT_STORES = ("s3", "gcs")
_file_system_cache: dict[str, tuple[FileSystem, str]] = {}
_default_fs_cache: dict[str, str] = {}


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Qualify a path with the session's default file system, unless it already has a scheme."""
    path = os.fspath(path)
    if _URI_PATTERN.fullmatch(path):
        return path.rstrip("/")
    app_id = spark.sparkContext.applicationId
    if app_id not in _default_fs_cache:
        _default_fs_cache[app_id] = spark.sql("SET fs.defaultFS").first()["value"]
    default_fs = _default_fs_cache[app_id]
    if default_fs.startswith("file:"):
        return "file://" + os.path.abspath(path)
    if not path.startswith("/"):
        raise ValueError(f"Use an absolute path on {default_fs}, not {path!r}")
    return default_fs.rstrip("/") + path.rstrip("/")


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a qualified URI to its Arrow file system and the path within it."""
    match = _URI_PATTERN.fullmatch(uri)
    if not match:
        raise ValueError(f"{uri!r} names no file system; qualify it first")
    scheme, authority, path = match.groups(default="")
    if scheme == "file":
        return LocalFileSystem(), path
    base_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{authority or '//'}/"
    if base_uri not in _file_system_cache:
        _file_system_cache[base_uri] = FileSystem.from_uri(base_uri)
    file_system, root = _file_system_cache[base_uri]
    return file_system, root.rstrip("/") + path


def normalize_relative_path(path: str) -> str:
    """Normalize a caller-supplied relative path to ``/``-separated segments, rejecting path traversal (``..``)."""
    segments = [
        segment
        for segment in path.replace("\\", "/").split("/")
        if segment not in ("", ".")
    ]
    if ".." in segments:
        raise ValueError(f"{path!r} leaves its root folder")
    return "/".join(segments)


def is_within(path: str, folder: str) -> bool:
    return path == folder or path.startswith(f"{folder}/")


def escape_glob(uri: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", uri)


def info(uri: str) -> FileInfo:
    file_system, path = resolve_file_system(uri)
    return file_system.get_file_info(path)


def exists(uri: str) -> bool:
    return info(uri).type != FileType.NotFound


def is_folder(uri: str) -> bool:
    return info(uri).type == FileType.Directory


def count_files(folder: str, relative_paths: Iterable[str]) -> int:
    """Count how many of the given files exist."""
    file_system, path = resolve_file_system(folder)
    return sum(
        entry.is_file
        for entry in file_system.get_file_info(
            [f"{path}/{name}" for name in relative_paths]
        )
    )


def list_children(folder: str, recursive: bool = False) -> list[FileInfo]:
    """List a folder's files and subfolders. Return an empty list if the path is missing or is not a folder."""
    file_system, path = resolve_file_system(folder)
    try:
        entries = file_system.get_file_info(
            FileSelector(path, allow_not_found=True, recursive=recursive)
        )
    except NotADirectoryError:
        return []
    return [
        entry for entry in entries if entry.type in (FileType.File, FileType.Directory)
    ]


def list_child_names(folder: str) -> list[str]:
    return sorted(entry.base_name for entry in list_children(folder))


def list_files_recursive(folder: str) -> list[str]:
    """Return the sorted relative paths of all files under a folder, recursively."""
    prefix_length = len(resolve_file_system(folder)[1]) + 1
    return sorted(
        entry.path[prefix_length:]
        for entry in list_children(folder, recursive=True)
        if entry.is_file
    )


def list_parquet_files(folder: str) -> list[str]:
    """Return the sorted relative paths of the Parquet files that a completed Spark job wrote to a folder."""
    return [
        name
        for name in list_files_recursive(folder)
        if name.endswith(".parquet") and not name.startswith("_temporary/")
    ]


def parquet_row_count(uri: str) -> int:
    """Read a Parquet file's row count from its footer."""
    file_system, path = resolve_file_system(uri)
    return read_metadata(path, filesystem=file_system).num_rows


def make_folder(uri: str) -> None:
    file_system, path = resolve_file_system(uri)
    file_system.create_dir(path, recursive=True)


def open_input(uri: str) -> NativeFile:
    file_system, path = resolve_file_system(uri)
    # Arrow would otherwise decompress and compress files based on their extension.
    return file_system.open_input_stream(path, compression=None)


def open_seekable(uri: str) -> NativeFile:
    file_system, path = resolve_file_system(uri)
    return file_system.open_input_file(path)


def open_output(uri: str) -> NativeFile:
    file_system, path = _resolve_and_create_parent(uri)
    return file_system.open_output_stream(path, compression=None)


def read_bytes(uri: str) -> bytes:
    with open_input(uri) as stream:
        return stream.read()


def renames_folders(uri: str) -> bool:
    """Return whether the file system can rename a folder in a single operation. Object stores cannot."""
    return resolve_file_system(uri)[0].type_name not in _OBJECT_STORES


def move(source: str, target: str) -> None:
    """Move a file or folder within one file system. Moving a folder requires ``renames_folders`` to be true."""
    file_system, target_path = _resolve_and_create_parent(target)
    file_system.move(resolve_file_system(source)[1], target_path)


def create_text(uri: str, text: str) -> None:
    """Atomically create a small text file, or raise ``FileExistsError`` if it already exists.

    On local and mounted disks, exactly one of several concurrent calls succeeds. Other file systems only get an
    existence check before the write, since Arrow has no conditional write.
    """
    if exists(uri):
        raise FileExistsError(uri)
    temp_uri = f"{posixpath.dirname(uri)}/.{uuid.uuid4().hex}.draft"
    with open_output(temp_uri) as stream:
        stream.write(text.encode("utf-8"))
    file_system, temp_path = resolve_file_system(temp_uri)
    if not isinstance(file_system, LocalFileSystem):
        move(temp_uri, uri)
        return
    try:
        # Unlike a rename, a hard link fails if the target already exists.
        os.link(temp_path, resolve_file_system(uri)[1])
    finally:
        file_system.delete_file(temp_path)


def _resolve_and_create_parent(uri: str) -> tuple[FileSystem, str]:
    file_system, path = resolve_file_system(uri)
    if file_system.type_name not in _OBJECT_STORES:
        file_system.create_dir(posixpath.dirname(path), recursive=True)
    return file_system, path
