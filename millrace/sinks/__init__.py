"""Writers: compressed tables, single objects and atomically committed batches."""
