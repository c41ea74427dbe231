"""Sources and sinks: JSON files or landed payloads, JSON Lines export, Parquet storage of clean and result tables."""
