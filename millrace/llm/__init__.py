"""Text corpus preparation for language model training: filtering, deduplication, mixing and export.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

- Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage return.
- Null text is treated as an empty string, and text is never truncated.
- Rows with a null ID are dropped, since results could not reference them.
- Rows are deduplicated by ID. If duplicates differ, the maximum row, ordered by the columns in use, is kept.
- Unused columns are never read, so their names cannot collide with an operator's internal columns.
- Empty input produces an empty result with the usual schema.

Intermediate tables are written to the shared checkpoint directory, so losing an executor reruns only its active tasks.
"""
