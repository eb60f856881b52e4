"""Expression builders for parsing cell values, CSV text and object keys.

The builders take and return Spark SQL strings. These can be stored in a catalog view, and they allow a table
with hundreds of columns to be planned in a single JVM call.
"""
