"""Predefined plans for the county dataset. Each takes ``(spark, data_dir)`` and returns a DataFrame."""
