"""Repetition measures against a plain reading of their definitions."""

from __future__ import annotations

import random
import re
from collections import Counter

from remessa.llm.quality import HEADING_WORDS, MAX_LINE_BYTES, MAX_NGRAM_CHARS, judge, repetition_quality
from tests.llm.conftest import ODD_TEXTS


def plain_measures(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(covered), failed)


def test_measures_match_their_definitions():
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["a", "bé", "c#", "d\n", "e\te", "\n"], k=rng.randrange(60))) for _ in range(800)]
    for text in texts + [t for t in ODD_TEXTS if not t or len(t) < 100_000]:
        assert judge(text.encode() if text is not None else None)[:6] == plain_measures(text), repr(text)


def test_shares_and_verdicts_match_a_plain_reading():
    rng = random.Random(8)
    kept = 0
    for _ in range(300):
        fresh = [f"w{rng.randrange(10**6)}" for _ in range(rng.randrange(20, 400))]
        passage = [f"p{i}" for i in range(rng.randrange(4, 30))]
        at = rng.randrange(len(fresh))
        found = [*passage, *fresh[:at], *passage, *fresh[at:]]
        measured = judge(" ".join(found).encode())
        fits = not measured[5] and measured[7] <= MAX_LINE_BYTES
        for size, share in zip(MAX_NGRAM_CHARS, measured[8]):
            windows = [tuple(found[i:i + size]) for i in range(len(found) - size + 1)]
            counts = Counter(windows)
            covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(size)}
            assert abs(share - sum(len(found[i]) for i in covered) / sum(map(len, found))) < 1e-12
            fits = fits and (share <= MAX_NGRAM_CHARS[size] or len(covered) <= HEADING_WORDS)
        assert measured[6] == fits
        kept += fits
    assert 0 < kept < 300


def test_repeats_count_by_share_in_long_texts_and_one_heading_never():
    fresh = [f"w{i}" for i in range(1000)]
    passages = [" ".join(f"p{k}x{i}" for i in range(10)) for k in range(8)]
    text = " ".join([*fresh[:500], *passages, *fresh[500:], *passages])
    assert judge(text.encode())[5:7] == (False, False)  # 160 of 1160 words, over 15% of characters
    heading = " ".join(f"h{i}" for i in range(11))
    assert judge(f"{heading}\n{' '.join(fresh[:100])}\n{heading}\n{' '.join(fresh[100:110])}".encode())[6]


def test_long_repeats_and_repeated_lines_fail():
    fresh = [f"w{i}" for i in range(100)]
    assert judge(" ".join(fresh).encode())[6]
    # 26 of 131 words lie in a passage given twice: below the limit on words, above that on characters.
    long_passage = " ".join(f"passage{i}" for i in range(13))
    text = " ".join([*fresh, *"abcde", long_passage, long_passage]).encode()
    assert judge(text)[5:7] == (False, False)
    line = "one line of words that comes again"
    assert not judge("\n".join([" ".join(fresh[:60]), *[line[:30]] * 8]).encode())[6]


def test_every_row_is_judged(odd_docs):
    rows = odd_docs.select("doc_id", repetition_quality("text").alias("q")).select("doc_id", "q.*").collect()
    assert len(rows) == odd_docs.count() and all(r["kept"] is not None for r in rows)
    assert odd_docs.limit(0).where(repetition_quality("text")["kept"]).count() == 0
