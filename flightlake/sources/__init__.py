"""Data sources: Parquet tables, landed files, topics and stream replays."""
