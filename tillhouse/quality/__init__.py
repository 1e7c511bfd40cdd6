"""Read-only data quality reports on errors and anomalies in the source and history tables."""
