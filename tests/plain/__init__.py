"""Simple, unoptimized reference implementations of the queries. They do not use Spark or share code with the library."""
