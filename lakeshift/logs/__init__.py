"""Read-only jobs that analyze existing log-based (Delta) tables in bulk.

The jobs take three DataFrames, each of which can span any number of lakes and tables:

* transaction log lines: ``lake_id, table_name, commit_version, line_no, action_json``
* a storage listing: ``lake_id, item_path, is_directory, size_bytes, modified_at``
* data file rows: ``lake_id, table_name, file_path`` and the data columns
"""
