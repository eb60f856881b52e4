"""Readers: stored tables, directory listings, CSV objects and Parquet footers."""
