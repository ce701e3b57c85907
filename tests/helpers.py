"""Plain-Python definitions the Spark jobs are checked against."""

from __future__ import annotations

import datetime as dt
import math
import re
import xml.etree.ElementTree as ET
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from procurelens.sources.invoices import INVOICE_ELEMENTS
from procurelens.sources.po_csv import PO_FIELDS

NUMBER = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
INT64 = 2 ** 63


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return str(v)
    if isinstance(v, list):
        return tuple(v)
    return v


def canon(rows):
    return sorted((tuple(norm(x) for x in r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


def parse_xml(doc: str):
    """Rows of the direct <row> children, or None when the document is not well-formed."""
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return None
    out = []
    for row in root:
        if row.tag != "row":
            continue
        vals = []
        for elem, _ in INVOICE_ELEMENTS:
            child = row.find(elem)
            vals.append(None if child is None else "".join(child.itertext()))
        out.append(vals)
    return out


def _decimal(text):
    if text is None or not NUMBER.match(text):
        return None
    try:
        return Decimal(text)
    except InvalidOperation:
        return None


def type_id(text):
    d = _decimal(text)
    if d is None:
        return None
    v = int(d.quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return v if -INT64 <= v < INT64 else None


def type_money(text, scale=4):
    d = _decimal(text)
    if d is None:
        return None
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return q if abs(q) < Decimal(10) ** 14 else None


def type_date(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2})$", text)
    if m:
        y, mo, d = map(int, m.groups())
    else:
        m = re.match(r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", text)
        if not m:
            return None
        mo, d, y = map(int, m.groups())
    try:
        return dt.date(y, mo, d)
    except ValueError:
        return None


def type_flag(text):
    if text is None or not NUMBER.match(text):
        return None
    return float(text) == 1.0


def type_timestamp(text):
    if text is None:
        return None
    m = re.match(r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]+))?$", text)
    if not m:
        return None
    frac = (m.group(8) or "")[:6].ljust(6, "0")
    try:
        return dt.datetime(*map(int, m.groups()[:6]), int(frac))
    except ValueError:
        return None


def type_invoice(raw, money_scale=4):
    t = [None if v is None or v.strip() == "" else v.strip() for v in raw]
    ids = {0, 1, 2, 3, 4, 13}
    out = []
    for i, v in enumerate(t):
        if i in ids:
            out.append(type_id(v))
        elif i == 5:
            out.append(v)
        elif i in (6, 11):
            out.append(type_date(v))
        elif i in (7, 8, 9, 10):
            q = type_money(v, money_scale)
            out.append(None if q is None else q.quantize(Decimal("0.0001")))
        elif i == 12:
            out.append(type_flag(v))
        else:
            out.append(type_timestamp(v))
    return out


def split_record(record: str):
    fields, cur, quoted = [], [], False
    for ch in record:
        if ch == '"':
            quoted = not quoted
        if ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    if quoted:
        return [record]
    return fields


def clean(field: str):
    t = field.strip(" ")
    if len(t) >= 2 and t.startswith('"') and t.endswith('"'):
        t = t[1:-1].replace('""', '"')
    t = t.strip(" ")
    return None if t in ("", "\\N", "NULL") else t


def parse_po(rows):
    """(accepted typed lines, rejects) from (file_name, record_no, record) tuples."""
    by_file = {}
    for f, n, r in rows:
        by_file.setdefault(f, []).append((n, r))
    lines, rejects = [], []
    for f, recs in by_file.items():
        recs.sort()
        header = [clean(x) or "" for x in split_record(recs[0][1])] if recs and recs[0][0] == 1 else None
        pos = {}
        if header is not None:
            low = [h.lower() for h in header]
            for h, c, _ in PO_FIELDS:
                pos[c] = low.index(h.lower()) if h.lower() in low else None
        for n, r in recs:
            if n == 1:
                continue
            if r.strip(" ") == "":
                continue
            fields = split_record(r)
            if header is None or len(fields) != len(header):
                rejects.append((f, n, r, "field_count"))
                continue
            vals, bad = {}, False
            for _, c, t in PO_FIELDS:
                v = clean(fields[pos[c]]) if pos[c] is not None else None
                typed = v
                if v is not None:
                    if t in ("bigint", "int"):
                        ok = re.match(r"^[+-]?[0-9]+$", v) and abs(int(v)) < (INT64 if t == "bigint" else 2 ** 31)
                        typed = int(v) if ok else None
                    elif t.startswith("decimal"):
                        ok = re.match(r"^[+-]?([0-9]+(\.[0-9]{0,4})?|\.[0-9]{1,4})$", v)
                        typed = Decimal(v).quantize(Decimal("0.0001")) if ok else None
                    elif t == "date":
                        typed = type_date(v) if re.match(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", v) else None
                        ok = typed is not None
                    elif t == "timestamp_ntz":
                        typed = type_timestamp(v)
                        ok = typed is not None
                    elif t == "boolean":
                        typed, ok = type_flag(v), True
                    else:
                        ok = True
                    bad = bad or not ok
                vals[c] = typed
            if bad:
                rejects.append((f, n, r, "bad_value"))
                continue
            q = vals["received_outers"] or 0
            p = vals["expected_unit_price_per_outer"] or Decimal(0)
            amount = (Decimal(q) * p).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            lines.append([vals[c] for _, c, _ in PO_FIELDS] + [amount, f])
    return lines, rejects
