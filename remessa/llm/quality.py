"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from remessa.llm.words import words

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 10
# Percentage of words that may lie in 5-word windows found twice or more.
MAX_REPEATED_WORDS = 20
# Per n-gram length, the share of word characters that may lie in repeated n-grams.
MAX_NGRAM_CHARS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
# Words that may lie in repeated n-grams whatever their share: a heading of twelve given twice.
HEADING_WORDS = 24
# Share of the bytes in lines that may repeat an earlier line.
MAX_LINE_BYTES = 0.20

RESULT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
          "base_failed:boolean,kept:boolean,dup_line_share:double,"
          "dup_ngram_char_share:array<double>>")
# Odd, so that no bit of a word's hash is lost when hashes roll on.
ROLL = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(found: list[str], lengths: tuple[int, ...]) -> list[np.ndarray]:
    """Per n-gram length, a mask of the words inside n-grams that occur twice or more."""
    n = len(found)
    single = np.fromiter(map(hash, found), np.int64, n).view(np.uint64)
    masks, rolled, repeats = [], single, True
    for size in range(2, max(lengths) + 1):
        if n >= size and repeats:
            # The hash of n words from the hash of the first n - 1 and the word after them.
            rolled = rolled[:n - size + 1] * ROLL + single[size - 1:]
        if size not in lengths:
            continue
        mask = np.zeros(n, bool)
        if n >= size and repeats:
            ordered = np.sort(rolled)
            twice = ordered[1:][ordered[1:] == ordered[:-1]]
            repeats = len(twice) > 0  # without repeated n-grams there are no longer ones either
            if repeats:
                twice = np.unique(twice)
                at = np.minimum(np.searchsorted(twice, rolled), len(twice) - 1)
                starts = np.flatnonzero(twice[at] == rolled)
                edges = np.zeros(n + 1, np.int64)
                edges[starts] += 1
                np.add.at(edges, starts + size, -1)
                mask = np.cumsum(edges)[:n] > 0
        masks.append(mask)
    return masks


def judge(text: bytes | None) -> tuple:
    """Measures and verdict of one UTF-8 text, in the order of RESULT."""
    found = words(text)
    n = len(found)
    chars = np.fromiter(map(len, found), np.int64, n)
    total = int(chars.sum())
    symbols = sum(text.count(s.encode()) for s in SYMBOLS) if text else 0
    seen: set[bytes] = set()
    n_dup = line_bytes = dup_bytes = 0
    for line in text.split(b"\n") if text else ():
        if line and not line.isspace():
            size = len(line)
            line_bytes += size
            if line in seen:
                n_dup += 1
                dup_bytes += size
            else:
                seen.add(line)
    sizes = tuple(MAX_NGRAM_CHARS)
    masks = repeated_words(found, sizes)
    n_repeat = int(masks[0].sum())
    shares = [float(chars[m].sum() / total) if total else 0.0 for m in masks]
    dup_lines = dup_bytes / line_bytes if line_bytes else 0.0
    failed = n < MIN_WORDS or 100 * n_repeat > MAX_REPEATED_WORDS * n
    kept = (not failed and dup_lines <= MAX_LINE_BYTES
            and all(s <= MAX_NGRAM_CHARS[k] or m.sum() <= HEADING_WORDS for k, s, m in zip(sizes, shares, masks)))
    return n, total, symbols, n_dup, n_repeat, failed, kept, dup_lines, shares


def repetition_quality(text: str) -> Column:
    """Column: measures and verdict of a text column, as a structure of RESULT's fields.

    ``base_failed`` marks texts of fewer than MIN_WORDS words or with too many repeated
    words; ``kept`` also needs the shares of every n-gram length, and of repeated
    lines, within their limits, where one repeated heading is never too much. A missing or empty text has no words and fails.
    """
    @F.arrow_udf(RESULT)
    def of(texts: pa.Array) -> pa.Array:
        rows = [judge(t.as_buffer().to_pybytes() if t.is_valid else None) for t in texts]
        kinds = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.float64()] + [pa.list_(pa.float64())]
        names = [f.split(":")[0] for f in RESULT[len("struct<"):-1].replace("array<double>", "array").split(",")]
        columns = zip(*rows) if rows else [[] for _ in kinds]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)
    return of(F.col(text))
