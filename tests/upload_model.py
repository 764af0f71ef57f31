"""A plain-Python model of reading, cleaning and loading uploaded files.

It works row by row on collected lines, so it only suits small test tables;
the tests compare the Spark jobs with it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal

from contrail.functions.text import MISSING_TOKENS
from contrail.schemas import KINDS

WHOLE = re.compile(r"[+-]?[0-9]+(\.0*)?")
INTEGER = re.compile(r"[+-]?[0-9]+")
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def _body(line):
    return line[:-1] if line.endswith("\r") else line


def _unquote(text):
    if text.startswith('"'):
        text = text[1:]
    if text.endswith('"'):
        text = text[:-1]
    return text


def _split(text):
    return [f.lstrip(" ") for f in text.split("\t")]


def parse(files):
    """files: {upload_id: [(line_no, line)]} -> {upload_id: dict(dialect, header, data, readable)}."""
    out = {}
    for uid, lines in files.items():
        lines = sorted(lines)
        quoted = lines[0][1].startswith('"')
        prep = (lambda t: _split(_unquote(t))) if quoted else _split
        filled = [(no, _body(line)) for no, line in lines if _body(line) != ""]
        if not filled:
            out[uid] = dict(dialect="quoted" if quoted else "plain", header=None, data=[], readable=False)
            continue
        header = prep(filled[0][1])
        data = [(no, prep(b)) for no, b in filled[1:]]
        out[uid] = dict(dialect="quoted" if quoted else "plain", header=header, data=data,
                        readable=all(len(f) <= len(header) for _, f in data))
    return out


def field_rows(parsed, dialect=None):
    rows = []
    for uid, f in parsed.items():
        if not f["readable"] or (dialect and f["dialect"] != dialect):
            continue
        for no, fields in f["data"]:
            for i, name in enumerate(f["header"]):
                rows.append((uid, no, i + 1, name, fields[i] if i < len(fields) else None))
    return rows


def missing(v):
    return None if v is None or v in MISSING_TOKENS else v


def clean(v):
    return None if v is None else v.replace('"', "").strip()


def whole(text, bits=64):
    if text is None or not WHOLE.fullmatch(text):
        return None
    value = int(INTEGER.match(text).group())
    return value if -(1 << (bits - 1)) <= value < (1 << (bits - 1)) else None


def decimal4(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    value = Decimal(text).quantize(Decimal("0.0001"), rounding=ROUND_HALF_EVEN)
    return value if abs(value) < Decimal("1000000") else None


def _convert(field, raw, cleaned):
    if field.kind == "string":
        return raw
    text = raw if cleaned else (raw.strip() if raw is not None else None)
    if field.kind == "decimal":
        return decimal4(text)
    return whole(text, 64 if field.kind == "bigint" else 32)


def load(uploads, files, kind, user_id, where=None):
    """Stored rows of one kind: [(id, user_id, *columns)] and rejects."""
    spec = KINDS[kind]
    parsed = parse(files)
    stored, rejects = [], []
    order = sorted((u["uploaded_at"], uid) for uid, u in uploads.items() if u["kind"] == kind)
    for _, uid in order:
        f = parsed.get(uid)
        if f is None or not f["readable"]:
            continue
        names = [clean(n) for n in f["header"]] if spec.cleaned else f["header"]
        if not all(fl.header in names for fl in spec.fields):
            continue
        rows = []
        for no, fields in f["data"]:
            vals = [missing(fields[i] if i < len(fields) else None) for i in range(len(names))]
            if spec.cleaned:
                vals = [clean(v) for v in vals]
            rows.append((no, dict(zip(reversed(names), reversed(vals)))))
        if where and spec.cleaned:
            if where[0] not in names:
                continue
            rows = [(no, r) for no, r in rows if r.get(where[0]) == where[1]]
        for no, r in rows:
            out, bad = [], False
            for fl in spec.fields:
                v = _convert(fl, r[fl.header], spec.cleaned)
                if fl.numeric and v is None:
                    bad = True
                out.append("nan" if fl.kind == "string" and v is None else v)
            if bad:
                rejects.append((uid, no))
                if spec.bad_rows == "stop":
                    break
                continue
            stored.append(out)
    return [(i + 1, user_id, *row) for i, row in enumerate(stored)], rejects


def infer_types(parsed):
    cols = defaultdict(list)
    for uid, _, _, name, value in field_rows(parsed, "plain"):
        cols[(uid, name)].append(value)
    out = []
    for (uid, name), values in cols.items():
        absent = [v is None or v in MISSING_TOKENS for v in values]
        values = [v and v.strip(" \t\n\x0b\f\r") for v in values]  # white space around a number doesn't matter
        if all(not a and INTEGER.fullmatch(v) for a, v in zip(absent, values)):
            t = "bigint"
        elif all(a or DECIMAL.fullmatch(v) for a, v in zip(absent, values)) and any(
                a or not INTEGER.fullmatch(v) for a, v in zip(absent, values)):
            t = "double"
        else:
            t = "string"
        out.append((uid, name, t))
    return out
