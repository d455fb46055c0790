"""Straightforward single-machine implementations used as test oracles.

They read the same Parquet files with DuckDB and implement each contract with
plain Python loops and string scanning, independent of the Spark jobs.
"""

from __future__ import annotations

import re

from tests.oracle import duckdb_rows


def rows(sql, data_dir):
    cols, rs = duckdb_rows(sql, data_dir)
    return [dict(zip(cols, r)) for r in rs]


def _balanced(text, start):
    """Content between the '(' at ``start`` and its matching ')', skipping quoted text."""
    depth, i, quote = 0, start, None
    while i < len(text):
        ch = text[i]
        if quote:
            if ch == "\\" and quote == "'":
                i += 2
                continue
            if ch == quote:
                quote = None
        elif ch in "'`":
            quote = ch
        elif ch in "(<[":
            depth += 1
        elif ch in ")>]":
            depth -= 1
            if depth == 0:
                return text[start + 1 : i], i
        i += 1
    return None, None


def _join_lines(s):
    return " ".join(x.strip() for x in s.split("\n") if x.strip())


def ddl_clauses(ddl):
    ddl = ddl.replace("\r\n", "\n")
    out = dict.fromkeys(
        ["full_table_name", "table_schema", "using", "options", "partition_by", "cluster_by",
         "table_properties", "comment", "location"], "")
    lines = ddl.split("\n")
    m = re.match(r"\s*CREATE\s+(?:OR\s+REPLACE\s+)?(?:TABLE|VIEW)\s+((?:`[^`]*`|[^\s(`])+)", ddl)
    if m:
        out["full_table_name"] = m.group(1).replace("`", "")
    # column list: from the first '(' on the first line to the ')' ending the line before USING/AS
    stop = next((k for k, l in enumerate(lines) if k > 0 and re.match(r"(USING|AS)(\s|$)", l)), None)
    first = lines[0]
    if stop is not None and "(" in first:
        before = "\n".join(lines[:stop])
        open_at = first.index("(")
        if before.rstrip(" \t").endswith(")"):
            out["table_schema"] = _join_lines(before.rstrip(" \t")[open_at + 1 : -1])
    pos = 0
    for line in lines:
        for key, kw in (("options", "OPTIONS"), ("partition_by", "PARTITIONED BY"),
                        ("cluster_by", "CLUSTER BY"), ("table_properties", "TBLPROPERTIES")):
            if line.startswith(kw) and not out[key]:
                start = ddl.index("(", pos + len(kw))
                content, _ = _balanced(ddl, start)
                out[key] = _join_lines(content or "")
        if line.startswith("USING ") and not out["using"]:
            out["using"] = line.split()[1]
        for key, kw in (("comment", "COMMENT"), ("location", "LOCATION")):
            if re.match(kw + r"[ \t]+'", line) and not out[key]:
                j = ddl.index("'", pos) + 1
                buf = []
                while ddl[j] != "'":
                    if ddl[j] == "\\":
                        buf.append(ddl[j : j + 2])
                        j += 2
                        continue
                    buf.append(ddl[j])
                    j += 1
                val = "".join(buf)
                out[key] = val.replace("\\'", "'") if key == "comment" else val
        pos += len(line) + 1
    return out


def function_records(lines):
    """Parse labelled function description lines (list of (line_no, text)) into a record."""
    labels = ("Class", "Function", "Type", "Language", "Deterministic", "Comment", "Input", "Returns", "Body")
    rec = {k: None for k in labels}
    lists = {}
    body = None
    current = None
    for _, text in sorted(set(lines)):
        m = re.match(r"^(" + "|".join(labels) + r"):(.*)$", text, re.S)
        if m:
            label, value = m.group(1), m.group(2).strip()
            current = None
            if label in ("Input", "Returns"):
                if label not in lists:
                    lists[label] = [value] if value not in ("", "()") else []
                    current = label
            elif label == "Body":
                if body is None:
                    body = [value]
                    current = "Body"
            elif rec[label] is None and value:
                rec[label] = value
        elif text.startswith(" ") and current:
            if current == "Body":
                body.append(re.sub(r"^ {1,15}", "", text))
            else:
                v = text.strip()
                if v and v != "()":
                    lists[current].append(v)
        else:
            current = None
    det = (rec["Deterministic"] or "").lower()
    return {
        "name": rec["Function"], "function_class": rec["Class"], "function_type": rec["Type"],
        "language": rec["Language"], "deterministic": True if det == "true" else False if det == "false" else None,
        "comment": rec["Comment"], "body": "\n".join(body) if body is not None else None,
        "input_parameters": lists.get("Input"), "returns": lists.get("Returns"),
    }


def strip_literals(text):
    return re.sub(r"'[^']*'?", "''", text)


def references(view_text, schema):
    names = set()
    pat = r"(?i)\b(?:FROM|JOIN)\s+((?:`[^`]+`|[A-Za-z_]\w*)(?:\s*\.\s*(?:`[^`]+`|[A-Za-z_]\w*)){0,2})"
    for m in re.finditer(pat, strip_literals(view_text)):
        parts = [p.strip() for p in m.group(1).replace("`", "").split(".")]
        if len(parts) == 1:
            parts = ["legacy", schema] + parts
        elif len(parts) == 2:
            parts = ["legacy"] + parts
        names.add(".".join(parts).lower())
    return names


def rewrite_qualifiers(text, src="legacy", dst="main"):
    out = []
    for run in re.findall(r"'[^']*'?|[^']+", text):
        if run.startswith("'"):
            out.append(run)
            continue
        res = []
        i = 0
        while i < len(run):
            for cand, rep in (("`" + src + "`.", "`" + dst + "`."), (src + ".", dst + ".")):
                seg = run[i : i + len(cand)]
                prev = run[i - 1] if i > 0 else ""
                if seg.lower() == cand.lower() and not (prev == "." or prev == "_" or prev == "`" or prev.isalnum()):
                    res.append(rep)
                    i += len(cand)
                    break
            else:
                res.append(run[i])
                i += 1
        out.append("".join(res))
    return "".join(out)
