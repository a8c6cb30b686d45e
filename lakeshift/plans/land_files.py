"""Ingest raw files into a lake's files area and export them, preserving relative paths and exact contents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshift import storage
from lakeshift.functions.paths import relative_to
from lakeshift.functions.text import starts_with_any
from lakeshift.lake.lakehouse import Lake
from lakeshift.lake.table import LakeTable
from lakeshift.lake.upsert import upsert
from lakeshift.sources.file_tree import copy_files, list_files_at_path, list_files


def get_ingestion_manifest(lake: Lake) -> LakeTable:
    """Return the manifest table of completed ingestions, with ``target_path``, ``size_bytes`` and ``sha256``."""
    return lake.folder("Manifests").table("landed_files")


def ingest_files(lake: Lake, source: str, lake_path: str) -> DataFrame:
    """Ingest a folder recursively under ``lake_path``, or a single file as ``lake_path``.

    Files with the same path are overwritten and other files are kept. The report's ``outcome`` is ``created``,
    ``unchanged`` or ``replaced``, relative to the last completed ingestion. An interrupted ingestion can
    therefore be rerun, and produces the same report as an uninterrupted one.
    """
    source = storage.qualify_path(lake.spark, source)
    lake_path = _validate_files_path(lake_path)
    files = list_files_at_path(lake.spark, source)
    target_path = F.concat_ws("/", F.lit(lake_path), "rel_path")
    if storage.is_folder(source):
        storage.make_folder(lake.path(lake_path))
    ingested = _copy_to_lake(lake, files.withColumn("target_path", target_path)).select(
        "target_path", "size_bytes", "sha256"
    )

    manifest = get_ingestion_manifest(lake)
    previous = manifest.read() if manifest.exists() else ingested.limit(0)
    upsert(manifest, ingested, ["target_path"])
    outcome = (
        F.when(F.col("earlier").isNull(), "created")
        .when(F.col("earlier") == F.col("sha256"), "unchanged")
        .otherwise("replaced")
    )
    joined = ingested.join(
        previous.select("target_path", F.col("sha256").alias("earlier")),
        "target_path",
        "left",
    )
    return joined.select(*ingested.columns, outcome.alias("outcome"))


def ingest_repositories(
    lake: Lake,
    checkouts_path: str,
    lake_path: str,
    folder: str | None = None,
    without: Sequence[str] = (),
) -> DataFrame:
    """Ingest one ``folder``, or the whole tree, from each repository checked out under ``checkouts_path``.

    Files are written to ``<lake_path>/<repository>/<path relative to folder>``. Their ``status`` is ``loaded``, or
    ``rejected`` if they are not UTF-8 text; rejected files are not ingested. ``without`` lists subfolders to
    exclude, such as ``.git``.
    """
    folder = storage.normalize_relative_path(folder or "")
    repository = F.substring_index("rel_path", "/", 1)
    subpath = relative_to(
        F.col("rel_path"), F.concat_ws("/", repository, F.lit(folder or None))
    )
    files = list_files(lake.spark, checkouts_path, folder).filter(
        F.col("rel_path").contains("/")
    )
    files = files.filter(
        ~starts_with_any(
            subpath, [f"{storage.normalize_relative_path(name)}/" for name in without]
        )
    )
    target_path = F.concat_ws(
        "/", F.lit(_validate_files_path(lake_path)), repository, subpath
    )
    copy_results = _copy_to_lake(
        lake,
        files.withColumns({"repository": repository, "target_path": target_path}),
        text_only=True,
    )
    status = F.when(F.col("sha256").isNull(), "rejected").otherwise("loaded")
    return copy_results.select(
        "repository", "target_path", "size_bytes", "sha256", status.alias("status")
    )


def export_files(
    lake: Lake, lake_path: str, destination: str, where: Column | None = None
) -> DataFrame:
    """Copy a lake folder or a single file to ``destination``, and report each file's relative ``export_path``.

    ``where`` filters on a file's ``path`` in the lake, its ``size_bytes`` or its ``modified_at``.
    """
    destination = storage.qualify_path(lake.spark, destination)
    if storage.is_within(destination, lake.root):
        raise ValueError("An export must be written outside the lake")
    lake_path = storage.normalize_relative_path(lake_path)
    export_path = F.coalesce("rel_path", F.lit(lake_path.rpartition("/")[2]))
    files = list_files_at_path(lake.spark, lake.path(lake_path)).withColumns(
        {
            "path": F.concat_ws("/", F.lit(lake_path or None), "rel_path"),
            "export_path": export_path,
            "target": F.concat(F.lit(f"{destination}/"), export_path),
        }
    )
    storage.make_folder(destination)
    selected = files if where is None else files.filter(where)
    return copy_files(selected, destination).select(
        "export_path", "size_bytes", "sha256"
    )


def _validate_files_path(lake_path: str) -> str:
    path = storage.normalize_relative_path(lake_path)
    if not storage.is_within(path, "Files"):
        raise ValueError(f"Raw files belong below Files/, not at {lake_path!r}")
    return path


def _copy_to_lake(lake: Lake, files: DataFrame, text_only: bool = False) -> DataFrame:
    return copy_files(
        files.withColumn("target", F.concat(F.lit(f"{lake.root}/"), "target_path")),
        lake.root,
        text_only,
    )
