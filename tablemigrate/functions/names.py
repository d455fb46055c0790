"""Quoting of identifiers and literals for the DDL the jobs issue.

Names, paths and comments come from catalogs and users, so every one that is
spliced into SQL goes through these helpers.
"""

from __future__ import annotations


def quote_ident(part: str) -> str:
    """Back-quote one identifier part, doubling embedded back-quotes."""
    return "`" + part.replace("`", "``") + "`"


def quote_name(name: str | tuple[str, ...] | list[str]) -> str:
    """Quote a multipart name given as ``a.b.c`` text or as a sequence of parts."""
    parts = split_name(name) if isinstance(name, str) else list(name)
    return ".".join(quote_ident(p) for p in parts)


def split_name(name: str) -> list[str]:
    """Split ``a.b.c`` into parts, honouring back-quoted parts that contain dots."""
    parts: list[str] = []
    current: list[str] = []
    quoted = False
    i = 0
    while i < len(name):
        ch = name[i]
        if ch == "`":
            if quoted and i + 1 < len(name) and name[i + 1] == "`":
                current.append("`")
                i += 2
                continue
            quoted = not quoted
        elif ch == "." and not quoted:
            parts.append("".join(current))
            current = []
        else:
            current.append(ch)
        i += 1
    parts.append("".join(current))
    return parts


def sql_string(value: str) -> str:
    """A single-quoted SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
