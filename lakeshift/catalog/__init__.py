"""Jobs that analyze database catalogs to decide what to load and how to name the targets.

The input DataFrames can cover any number of servers:

* relations: ``relation_id, server_id, db_system, table_catalog, table_schema, table_name, table_type,
  view_definition``
* columns: ``server_id, table_catalog, table_schema, table_name, column_name, ordinal_position, data_type``
"""
