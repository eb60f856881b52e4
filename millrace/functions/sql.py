"""Quoting and escaping for Spark SQL literals and identifiers."""

from collections.abc import Collection, Iterable


def literal(value: str | None) -> str:
    """Quote a value as a string literal. ``${`` is also escaped to prevent Spark variable substitution."""
    if value is None:
        return "NULL"
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for use in ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def is_one_of(expr: str, values: Collection[str]) -> str:
    """Build a predicate that checks whether ``expr`` is in ``values``, which may be empty."""
    return f"({expr} IN ({literals(values)}))" if values else "false"


def identifier(*parts: str) -> str:
    """Quote an identifier so that any header is safe to use. Multiple parts form a qualified name."""
    return ".".join(map(_quoted_name, parts))


def matches(expr: str, pattern: str) -> str:
    """Build a predicate that checks whether ``expr`` fully matches a regular expression."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({expr} RLIKE {literal(anchored)})"


def _quoted_name(name: str) -> str:
    quoted = "`" + name.replace("`", "``") + "`"
    # Spark substitutes variables even inside backticks, so an unescaped header could expand ${env:ANYTHING}.
    return f"IDENTIFIER({literal(quoted)})" if "${" in name else quoted
