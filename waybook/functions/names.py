"""Helpers for quoting and generating SQL identifiers."""

import uuid


def quoted(identifier: str) -> str:
    """Quote a single identifier for safe use in SQL, escaping any embedded backticks."""
    return "`" + identifier.replace("`", "``") + "`"


def quote_qualified_name(name: str) -> str:
    """Quote each part of a dot-separated name, such as "sales.listing"."""
    return ".".join(quoted(part) for part in name.split("."))


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex}"
