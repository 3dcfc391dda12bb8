"""Readers and writers for the paginated API, landed JSON pages and Parquet tables."""
