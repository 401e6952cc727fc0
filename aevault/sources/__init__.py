"""Sources and sinks: raw Parquet and CSV inputs, catalog tables, views and snapshots."""
