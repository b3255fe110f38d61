"""A plain-Python reading of delivered extract lines, used to check the Spark parser.

It follows the same rules with a character-by-character state machine instead of regular
expressions, and runs in the test process over a small table only.
"""

from __future__ import annotations

import re
from collections import defaultdict

from harmonia.sources.schemas import SOURCE_SCHEMAS, type_name

NULL_TOKENS = {"", "NA", "NULL", "nan"}


def split_record(rec: str):
    """Unquoted fields of a record, or None when its quotes do not pair up."""
    fields, i, n = [], 0, len(rec)
    while True:
        if i < n and rec[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if rec[j] == '"':
                    if j + 1 < n and rec[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(rec[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if rec[j] != ",":
                return None
            i = j + 1
        else:
            j = i
            while j < n and rec[j] not in ',"':
                j += 1
            if j < n and rec[j] == '"':
                return None
            fields.append(rec[i:j])
            if j == n:
                return fields
            i = j + 1


def convert(v, dtype):
    """(ok, value) of a field for a declared type."""
    if v in NULL_TOKENS:
        return True, None
    if dtype == "int":
        if re.fullmatch(r"-?[0-9]+", v) and -(2**31) <= int(v) < 2**31:
            return True, int(v)
        return False, None
    if dtype == "double":
        if re.fullmatch(r"-?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)", v):
            return True, float(v)
        return False, None
    return True, v


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def read_extracts(lines):
    """(accepted rows per source, rejected rows) from (file_name, source, landed_at, line_no, line)."""
    deliveries = defaultdict(dict)
    sources = {}
    for file_name, source, landed_at, line_no, line in lines:
        deliveries[(file_name, landed_at)][line_no] = line
        sources[(file_name, landed_at)] = source
    first = {}
    for file_name, landed_at in deliveries:
        if file_name not in first or landed_at < first[file_name]:
            first[file_name] = landed_at
    accepted = {s: [] for s in SOURCE_SCHEMAS}
    rejected = []
    for file_name, landed_at in first.items():
        source = sources[(file_name, landed_at)]
        body = deliveries[(file_name, landed_at)]
        if 1 not in body or source not in SOURCE_SCHEMAS:
            continue
        schema = SOURCE_SCHEMAS[source]
        header = split_record(strip_cr(body[1]))
        named = [h for h in header or [] if h != ""]
        header_ok = header is not None and sorted(named) == sorted(schema.names)
        for line_no in sorted(body):
            if line_no == 1:
                continue
            raw = body[line_no]
            rec = strip_cr(raw)
            if rec == "":
                continue
            fields = split_record(rec)
            reason, values = None, None
            if not header_ok:
                reason = "header"
            elif fields is None:
                reason = "quote"
            elif len(fields) != len(header):
                reason = "field_count"
            else:
                values = []
                for f in schema.fields:
                    ok, v = convert(fields[header.index(f.name)], type_name(f.dataType))
                    if not ok:
                        reason = "value"
                    values.append(v)
            if reason is None:
                accepted[source].append((*values, file_name, line_no, landed_at))
            else:
                rejected.append((file_name, line_no, source, reason, raw))
    return accepted, rejected
