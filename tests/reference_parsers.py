"""Plain-Python readings of the embedded formats, used as brute-force references in tests."""

import csv
import datetime
import io
import json
import re
import xml.etree.ElementTree as ET


def _to_json(text):
    """Rewrite a single/double-quoted JSON-like text as strict JSON, or None if it cannot be."""
    out, i, n = [], 0, len(text)
    while i < n:
        ch = text[i]
        if ch in "'\"":
            quote, j, buf = ch, i + 1, []
            while j < n and text[j] != quote:
                if text[j] == "\\":
                    if j + 1 >= n:
                        return None
                    esc = text[j + 1]
                    if esc == quote or esc in "\\/":
                        buf.append(esc)
                    elif esc in "bfnrt":
                        buf.append(json.loads(f'"\\{esc}"'))
                    elif esc == "u":
                        buf.append(chr(int(text[j + 2:j + 6], 16)))
                        j += 4
                    else:
                        return None
                    j += 2
                    continue
                buf.append(text[j])
                j += 1
            if j >= n:
                return None
            out.append(json.dumps("".join(buf)))
            i = j + 1
        else:
            out.append(ch)
            i += 1
    return "".join(out)


def list_names(text):
    """Names of an embedded list by the catalog's rules, or None when it does not parse."""
    if text is None or text.strip() == "":
        return None
    strict = _to_json(text)
    if strict is None:
        return None
    try:
        value = json.loads(strict)
    except ValueError:
        return None
    if isinstance(value, dict):
        value = [value]
    if not isinstance(value, list) or not all(isinstance(v, dict) for v in value):
        return None
    names = []
    for v in value:
        name = v.get("name")
        names.append(None if name is None else (name if isinstance(name, str) else json.dumps(name)))
    return names


_INT_RANGES = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}


def typed_value(text, kind):
    """A CSV field converted to its column type by the typed reader's rules (None if it does not parse)."""
    if text is None or text == "":
        return None
    if kind == "string":
        return text
    if kind == "boolean":
        low = text.lower()
        return True if low == "true" else False if low == "false" else None
    if kind in _INT_RANGES:
        if not re.fullmatch(r"[+-]?[0-9]+", text):
            return None
        v = int(text)
        lo, hi = _INT_RANGES[kind]
        return v if lo <= v <= hi else None
    if kind == "float":
        if text == "NaN":
            return float("nan")
        if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
            return None
        return float(text)
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
            return None
        try:
            return datetime.date.fromisoformat(text)
        except ValueError:
            return None
    raise ValueError(kind)


def csv_fields(record):
    rows = list(csv.reader(io.StringIO(record, newline=""), delimiter=",", quotechar='"', doublequote=True))
    return rows[0] if len(rows) == 1 else [f for r in rows for f in r]


def xml_doc(doc):
    """(title, url, abstract) of one document, or all None when it is not a well-formed <doc>."""
    try:
        root = ET.fromstring(doc)
    except ET.ParseError:
        return (None, None, None)
    if root.tag != "doc":
        return (None, None, None)

    def text(tag):
        el = root.find(tag)
        if el is None:
            return None
        return (el.text or "").strip()

    return (text("title"), text("url"), text("abstract"))
