"""Readers and writers: Parquet tables, CSV files, GeoIP files, API pages."""
