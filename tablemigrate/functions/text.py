"""Column expressions over SQL text: qualifier rewriting and literal handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of SQL text: a single-quoted literal (possibly unterminated) or a run without quotes.
SQL_RUNS = r"'[^']*'?|[^']+"

# Characters that may not directly precede a catalog identifier being rewritten.
_NOT_BEFORE = r"(?<![.\p{L}\p{N}_`])"


def _java_quote(text: str) -> str:
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"


def _replacement(text: str) -> str:
    return text.replace("\\", "\\\\").replace("$", "\\$")


def rewrite_catalog_qualifiers(text: Column, source_catalog: str, target_catalog: str) -> Column:
    """Replace the catalog qualifier ``source_catalog.`` by ``target_catalog.``.

    Only identifiers outside single-quoted literals are touched.  The match is
    case-insensitive, keeps back-quoting, and requires that the identifier is
    directly followed by '.' and not preceded by '.', a letter, a digit, '_' or
    a back-quote, so names that merely end in the catalog name are left alone.
    """
    name = _java_quote(source_catalog)
    quoted = "(?i)" + _NOT_BEFORE + "`" + name + "`\\."
    bare = "(?i)" + _NOT_BEFORE + name + "\\."
    quoted_to = _replacement("`" + target_catalog + "`.")
    bare_to = _replacement(target_catalog + ".")

    def rewrite(run: Column) -> Column:
        return F.when(run.startswith("'"), run).otherwise(
            F.regexp_replace(F.regexp_replace(run, quoted, quoted_to), bare, bare_to)
        )

    runs = F.regexp_extract_all(text, F.lit(SQL_RUNS), 0)
    return F.when(text.isNotNull(), F.array_join(F.transform(runs, rewrite), ""))


def blank_literals(text: Column) -> Column:
    """Replace the content of single-quoted literals with nothing, keeping the quotes."""
    return F.regexp_replace(text, r"'[^']*'?", "''")


def trim_ws(text: Column) -> Column:
    """Trim all leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")
