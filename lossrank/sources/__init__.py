"""Sources and sinks: Parquet tables, CSV exports, branch files and CSV worklists."""
