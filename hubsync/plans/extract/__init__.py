"""Full snapshots of the learning system, as Parquet for the sync and as CSV for other tools."""
