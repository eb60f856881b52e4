"""Jobs that export a typed table and measure the storage size and data loss of each format."""
