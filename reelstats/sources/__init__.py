"""Sources: Parquet tables, raw delivery lines, zip exports and snapshots."""
