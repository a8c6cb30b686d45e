"""Column expressions for ``/``-separated paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_slashes(path: Column) -> Column:
    return F.translate(path, "\\", "/")


def percent_decode(path: Column) -> Column:
    """Decode ``%XX`` escapes once as UTF-8. Unlike URL query decoding, this preserves ``+`` and any other ``%``."""
    escaped_path = F.replace(
        F.regexp_replace(path, "%(?![0-9A-Fa-f]{2})", "%25"), F.lit("+"), F.lit("%2B")
    )
    return F.when(path.contains("%"), F.url_decode(escaped_path)).otherwise(path)


def file_name(path: Column) -> Column:
    """Return the segment after the last ``/``, or the whole path if there is no separator."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the path before the last ``/``, or an empty string if there is no separator."""
    return F.left(path, F.length(path) - F.length(file_name(path)) - 1)


def relative_to(path: Column, folder: Column) -> Column:
    """Return the path relative to ``folder``. Assumes the path starts with ``folder/``."""
    return F.substr(path, F.length(folder) + 2)


def ancestor_folders(path: Column) -> Column:
    """Return all ancestor folders of a path: ``a/b/c`` gives ``a`` and ``a/b``."""
    segments = F.split(path, "/")
    folders = F.slice(segments, 1, F.size(segments) - 1)
    return F.transform(
        folders,
        lambda _, index: F.call_function(
            "substring_index", path, F.lit("/"), index + 1
        ),
    )


def path_depth(path: Column) -> Column:
    """Return the number of path segments."""
    return F.size(F.split(path, "/"))


def is_hidden(path: Column) -> Column:
    """Check whether any segment starts with ``_`` or ``.``, as logs, marker files and temporary files do."""
    return path.rlike(r"(\A|/)[_.]")


def is_safe_relative_path(path: Column) -> Column:
    """Check that no segment is empty, ``.`` or ``..``, to prevent path traversal outside the root."""
    return ~path.rlike(r"(\A|/)\.{0,2}(/|\z)")
