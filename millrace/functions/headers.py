"""Derive column names from CSV headers. Names are compared in Unicode lowercase because Spark is case-insensitive."""

from collections.abc import Sequence
from itertools import count
from string import ascii_lowercase, ascii_uppercase


def unique_names(header: Sequence[str]) -> list[str]:
    """Return a unique column name for each field: ``a,a,,A`` becomes ``a``, ``a.1``, ``Unnamed: 2``, ``A.2``.

    Explicit names take precedence over those generated for empty fields, and a suffixed name never collides
    with another field's name.
    """
    names = [field or f"Unnamed: {i}" for i, field in enumerate(header)]
    reserved = {name.lower() for name in names}
    last_suffix: dict[str, int] = {}
    for i in sorted(range(len(names)), key=lambda i: not header[i]):
        lower_name = names[i].lower()
        if lower_name in last_suffix:
            suffix = next(
                k
                for k in count(last_suffix[lower_name] + 1)
                if f"{lower_name}.{k}" not in reserved
            )
            names[i] += f".{suffix}"
            last_suffix[lower_name] = suffix
        else:
            last_suffix[lower_name] = 0
    return names


def normalized_name_set(header: str) -> str:
    """Build an expression for a header's distinct non-empty names, trimmed, lowercased and sorted."""
    return f"array_sort(array_remove(array_distinct(transform({header}, _name -> lower(trim(_name)))), ''))"


def normalize_name(field: str) -> str:
    """Build an expression that trims the field and lowercases its ASCII letters."""
    return f"translate(trim({field}), '{ascii_uppercase}', '{ascii_lowercase}')"
