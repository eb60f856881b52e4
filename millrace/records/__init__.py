"""Layouts, packing and gzip archives for fixed-width binary records."""
