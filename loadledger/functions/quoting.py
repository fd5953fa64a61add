"""Quoting for SQL identifiers and literals where bound parameters aren't supported. Names may come from data."""


def quote_name(name: str) -> str:
    """Quote a one-, two- or three-part name as a SQL identifier."""
    return ".".join(quote_part(part) for part in name.split("."))


def quote_part(part: str) -> str:
    """Quote a single SQL identifier, treating any dots as part of the name."""
    return "`" + part.replace("`", "``") + "`"


def quote_value(value: object) -> str:
    """Quote a value as a SQL string literal, or return NULL for None."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
