"""Readers and writers for Parquet, CSV, shapefiles and incrementally loaded tables."""
