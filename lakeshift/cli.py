"""Run the jobs from a shell or a scheduler: ``python -m lakeshift COMMAND LAKE ...``.

Every command prints a report. The exit code is 1 if the report contains a failure, or 2 if
the command could not run.
"""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import timedelta
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeshift import storage
from lakeshift.catalog.relations import SYSTEMS
from lakeshift.errors import LakeshiftError
from lakeshift.functions.names import NAME_CASES
from lakeshift.lake.lakehouse import Lake, TableFolder, build_name_filter
from lakeshift.lake.sql import TableRef, query_tables, write_query_result
from lakeshift.lake.upsert import upsert
from lakeshift.operators.profile import summarize, summarize_exact
from lakeshift.plans.backup import back_up_tables, restore_tables
from lakeshift.plans.checked_load import ingest_csv, count_lines_per_file
from lakeshift.plans.copy_tables import copy_tables, export_tables
from lakeshift.plans.database_to_lake import load_database
from lakeshift.plans.file_to_database import publish_file
from lakeshift.plans.lake_to_database import publish_lake
from lakeshift.plans.land_files import export_files, ingest_files
from lakeshift.plans.maintenance import maintain_tables
from lakeshift.session import get_session
from lakeshift.sources.connections import Connection
from lakeshift.sources.dialects import SERVER_DIALECTS
from lakeshift.sources.jdbc_sink import DEFAULT_CHUNK_SIZE
from lakeshift.sources.parquet import read_parquet

Options = argparse.Namespace


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        lake = Lake(spark or get_session(), options.lake)
        if options.run not in _LAKE_CREATING_COMMANDS and not storage.is_folder(
            lake.root
        ):
            raise FileNotFoundError(f"There is no lake at {lake.root}")
        report = options.run(lake, options)
    except (LakeshiftError, AnalysisException, ValueError, FileNotFoundError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")
    report.show(options.show, truncate=False)
    return int(
        options.run in _FAILURE_REPORTING_COMMANDS
        and not report.filter(F.col("status") == "failed").isEmpty()
    )


def _load(lake: Lake, options: Options) -> DataFrame:
    """Load the tables and views of a database into the lake."""
    return load_database(
        lake,
        options.system,
        options.connection,
        options.into,
        database_name=options.database,
        relation_type=options.type,
        name_patterns=options.names,
        as_text=options.as_text,
        name_case=options.name_case,
        row_limit=options.row_limit,
    )


def _publish(lake: Lake, options: Options) -> DataFrame:
    """Write the lake's tables to a database."""
    return publish_lake(
        lake,
        options.system,
        options.connection,
        options.mode,
        as_text=options.as_text,
        chunk_size=options.chunk_size,
        schema=options.schema,
        where=_build_table_filter(options),
    )


def _publish_file(lake: Lake, options: Options) -> DataFrame:
    """Write the tables of a DuckDB file directly to a database."""
    write_options = {
        "as_text": options.as_text,
        "chunk_size": options.chunk_size,
        "schema": options.schema,
    }
    return publish_file(
        lake.spark,
        options.file,
        options.system,
        options.connection,
        options.mode,
        **write_options,
    )


def _back_up(lake: Lake, options: Options) -> DataFrame:
    """Back up lake tables, including their full version history."""
    return back_up_tables(lake, options.destination, _build_table_filter(options))


def _restore_backup(lake: Lake, options: Options) -> DataFrame:
    """Restore tables and their history from a backup into the lake."""
    return restore_tables(options.backup, lake, _build_table_filter(options))


def _copy(lake: Lake, options: Options) -> DataFrame:
    """Copy a folder of tables into the lake."""
    source = TableFolder(lake.spark, options.source)
    return copy_tables(
        source,
        lake,
        {name: name for name in source.table_names(_build_table_filter(options))},
    )


def _export(lake: Lake, options: Options) -> DataFrame:
    """Export tables as plain Parquet or CSV folders."""
    return export_tables(
        lake, options.destination, _build_table_filter(options), options.format
    )


def _land_files(lake: Lake, options: Options) -> DataFrame:
    """Ingest a file or a folder tree into the lake's files area."""
    return ingest_files(lake, options.source, options.lake_path)


def _export_files(lake: Lake, options: Options) -> DataFrame:
    """Export a file or a folder tree from the lake."""
    return export_files(
        lake, options.lake_path, options.destination, F.expr(options.where)
    )


def _ingest_csv(lake: Lake, options: Options) -> DataFrame:
    """Overwrite a table with records from CSV files, writing invalid lines to TABLE_quarantine."""
    tables = lake.table(options.table), lake.table(f"{options.table}_quarantine")
    ingest_csv(options.source, StructType.fromDDL(options.schema), *tables)
    return count_lines_per_file(*tables).orderBy(F.desc("rejected_lines"))


def _upsert(lake: Lake, options: Options) -> DataFrame:
    """Upsert change records from Parquet files into a table by key."""
    upsert(
        lake.table(options.table),
        read_parquet(lake.spark, options.changes),
        options.keys,
        options.order_by,
    )
    return lake.table(options.table).history(1)


def _sql(lake: Lake, options: Options) -> DataFrame:
    """Run a SQL query over tables and show or save the result."""
    if not options.into:
        return query_tables(lake, options.query, dict(options.tables))
    write_query_result(
        lake, options.into, options.query, dict(options.tables), options.mode
    )
    return lake.table(options.into).history(1)


def _tables(lake: Lake, options: Options) -> DataFrame:
    """List the lake's tables."""
    return lake.tables().filter(_build_table_filter(options))


def _history(lake: Lake, options: Options) -> DataFrame:
    """Show a table's latest commits."""
    return lake.source(options.table).history(options.show)


def _restore(lake: Lake, options: Options) -> DataFrame:
    """Restore a table to an earlier version."""
    lake.table(options.table).restore(options.version)
    return lake.table(options.table).history(1)


def _profile(lake: Lake, options: Options) -> DataFrame:
    """Profile every column of a table."""
    df = lake.source(options.table).read(options.version)
    return summarize_exact(df) if options.exact else summarize(df)


def _maintain(lake: Lake, options: Options) -> DataFrame:
    """Compact tables, and count and list expired files. Files from earlier runs are not deleted."""
    maintenance = maintain_tables(
        lake, _build_table_filter(options), timedelta(hours=options.retention_hours)
    )
    if options.expired_list:
        maintenance.expired.filter(~F.col("deleted")).select("path").write.text(
            options.expired_list
        )
    return maintenance.report


_LAKE_CREATING_COMMANDS = (
    _load,
    _copy,
    _restore_backup,
    _land_files,
    _ingest_csv,
    _upsert,
)
_FAILURE_REPORTING_COMMANDS = (
    _load,
    _publish,
    _publish_file,
    _back_up,
    _restore_backup,
    _copy,
    _export,
    _maintain,
)


def _build_table_filter(options: Options) -> Column:
    return build_name_filter(options.only, options.contains, options.starts_with)


def _parse_connection(text: str) -> Connection:
    return json.loads(Path(text).read_text()) if text.endswith(".json") else text


def _parse_table_ref(text: str) -> tuple[str, TableRef]:
    alias, _, table = text.rpartition("=")
    name, _, version = table.partition("@")
    return alias or name, (name, int(version)) if version else name


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="lakeshift", description="Move, inspect and maintain lakehouse tables."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str,
        handler: Callable[[Lake, Options], DataFrame],
        *positionals: str,
        table_filters: bool = False,
    ) -> Callable[..., argparse.Action]:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        if handler is _publish_file:
            subparser.set_defaults(lake=f"file://{Path.cwd()}")
        else:
            subparser.add_argument("lake", help="the lake's root folder")
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--show", type=int, default=100, metavar="ROWS", help="report rows to print"
        )
        if table_filters:
            subparser.add_argument("--only", nargs="+", default=[], metavar="TABLE")
            subparser.add_argument(
                "--contains", nargs="+", default=[], metavar="KEYWORD"
            )
            subparser.add_argument(
                "--starts-with", nargs="+", default=[], metavar="KEYWORD"
            )
        return subparser.add_argument

    connection_help = (
        "a JDBC URL, a .json file of connection settings, or a DuckDB file"
    )

    add_argument = add_command("load", _load)
    add_argument("system", choices=SYSTEMS)
    add_argument("connection", type=_parse_connection, help=connection_help)
    add_argument("--into", default="Tables", metavar="LAKE_PATH")
    add_argument("--database")
    add_argument("--type", help="table or view")
    add_argument("--names", nargs="+", default=[], metavar="PATTERN")
    add_argument("--as-text", action="store_true")
    add_argument(
        "--name-case", choices=NAME_CASES, help="clean the column names into this case"
    )
    add_argument("--row-limit", type=int)

    for add_argument in (
        add_command("publish", _publish, table_filters=True),
        add_command("publish-file", _publish_file, "file"),
    ):
        add_argument("system", choices=SERVER_DIALECTS)
        add_argument("connection", type=_parse_connection, help=connection_help)
        add_argument("--mode", choices=["overwrite", "append"], default="overwrite")
        add_argument("--as-text", action="store_true")
        add_argument("--chunk-size", type=int, default=DEFAULT_CHUNK_SIZE)
        add_argument("--schema", help="by default the connection's own")

    add_command("back-up", _back_up, "destination", table_filters=True)

    add_command("restore-backup", _restore_backup, "backup", table_filters=True)

    add_command("copy", _copy, "source", table_filters=True)

    add_argument = add_command("export", _export, "destination", table_filters=True)
    add_argument("--format", choices=["parquet", "csv"], default="parquet")

    add_command("land-files", _land_files, "source", "lake_path")

    add_argument = add_command(
        "export-files", _export_files, "lake_path", "destination"
    )
    add_argument(
        "--where",
        default="true",
        help="a SQL condition over path, size_bytes and modified_at",
    )

    add_argument = add_command("ingest-csv", _ingest_csv, "source", "table")
    add_argument("--schema", required=True, help="like 'year string, students int'")

    add_argument = add_command("upsert", _upsert, "table", "changes")
    add_argument("--keys", nargs="+", required=True)
    add_argument("--order-by", nargs="+", default=[])

    add_argument = add_command("sql", _sql, "query")
    add_argument(
        "--tables",
        nargs="+",
        default=[],
        type=_parse_table_ref,
        metavar="[ALIAS=]TABLE[@VERSION]",
    )
    add_argument("--into", metavar="TABLE")
    add_argument("--mode", choices=["create", "overwrite", "append"], default="create")

    add_command("tables", _tables, table_filters=True)

    add_command("history", _history, "table")

    add_argument = add_command("restore", _restore, "table")
    add_argument("version", type=int)

    add_argument = add_command("profile", _profile, "table")
    add_argument("--version", type=int)
    add_argument("--exact", action="store_true")

    add_argument = add_command("maintain", _maintain, table_filters=True)
    add_argument("--retention-hours", type=float, default=168)
    add_argument(
        "--expired-list",
        metavar="FOLDER",
        help="a new folder for the paths of the expired files",
    )
    return parser
