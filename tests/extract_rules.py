"""A plain-Python reading of the extract rules, used to check the Spark jobs row by row.

It works file by file on collected lines, which is fine for test-sized tables
and independent of the Spark implementation.
"""

from __future__ import annotations

import datetime as dt
import re

from remessa import schema as S

INTEGER = re.compile(r"[+-]?[0-9]+(\.0*)?")
AMOUNT = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})")


def split_line(text: str) -> list[str]:
    """Fields separated by |; a field wrapped in quotes may hold | and doubled quotes."""
    fields, i, n = [], 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if closed and (j == n or text[j] == "|"):
                fields.append("".join(buf))
                if j == n:
                    return fields
                i = j + 1
                continue
        k = text.find("|", i)
        if k < 0:
            fields.append(text[i:])
            return fields
        fields.append(text[i:k])
        i = k + 1


def strip_cr(line: str) -> str:
    return line[:-1] if line.endswith("\r") else line


def to_int(t):
    if not INTEGER.fullmatch(t):
        return None
    v = int(t.split(".")[0])
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def to_amount(t):
    return float(t) if AMOUNT.fullmatch(t) else None


def to_date(t):
    m = DATE.fullmatch(t)
    if not m:
        return None
    try:
        return dt.datetime(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def parse_file(lines: list[tuple[int, str]]):
    """Lines of one file as (line_no, line). Returns (header_missing, rows).

    Each row is (line_no, line, texts, typed, fatal, problem).
    """
    lines = sorted(lines)
    header = None
    for no, line in lines:
        if no == 1:
            names = split_line(strip_cr(line))
            width = len(names)
            if names and names[-1] == "":
                names = names[:-1]
            header = (names, width)
    names, width = header if header else ([], 0)
    missing = [h for h in S.EXTRACT_HEADER if h not in names]
    rows = []
    for no, line in lines:
        text = strip_cr(line)
        if no <= 1 or text == "":
            continue
        fields = split_line(text)
        texts = {}
        for h, c in S.HEADER_TO_COLUMN.items():
            v = fields[names.index(h)] if h in names and names.index(h) < len(fields) else None
            texts[c] = None if v is None or v in S.NULL_TOKENS else v
        typed, fatal = {}, None
        if len(fields) > width:
            fatal = "more fields than the header"
        for c in S.INTEGER_COLUMNS:
            typed[c] = None if texts[c] is None else to_int(texts[c])
            if fatal is None and texts[c] is not None and typed[c] is None:
                fatal = f"{c} is not a whole number"
        for c in S.AMOUNT_COLUMNS:
            typed[c] = None if texts[c] is None else to_amount(texts[c])
            if fatal is None and texts[c] is not None and typed[c] is None:
                fatal = f"{c} is not a number"
        code = texts[S.STATUS_CODE_COLUMN]
        typed[S.STATUS_CODE_COLUMN] = code
        if fatal is None and code is not None and len(code) > S.STATUS_CODE_MAX_CHARS:
            fatal = f"{S.STATUS_CODE_COLUMN} over {S.STATUS_CODE_MAX_CHARS} characters"
        d = texts[S.DATE_COLUMN]
        typed[S.DATE_COLUMN] = None if d is None else to_date(d)
        problem = fatal
        if problem is None and d is not None and typed[S.DATE_COLUMN] is None:
            problem = f"{S.DATE_COLUMN} is not a year-month-day date"
        rows.append((no, line, texts, typed, fatal, problem))
    return missing, rows


def parse_all(line_rows):
    """All files from (file_id, line_no, line) tuples: {file_id: (missing, rows)}."""
    by_file: dict[int, list] = {}
    for fid, no, line in line_rows:
        by_file.setdefault(fid, []).append((no, line))
    return {fid: parse_file(ls) for fid, ls in by_file.items()}


def file_reason(missing, rows):
    if missing:
        return f"missing column {missing[0]}"
    for no, _, _, _, fatal, _ in sorted(rows, key=lambda r: r[0]):
        if fatal:
            return fatal
    return None
