"""Sources and sinks: landed Parquet tables, CSV extracts and the table catalog."""
