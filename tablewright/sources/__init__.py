"""Sources and sinks: delimited text, table files, catalog and JDBC snapshots."""
