"""Personal data against plain patterns, and credentials found by agreeing labelers.

All addresses, numbers and credentials here are made up for the tests.
"""

from __future__ import annotations

import random
import re

from remessa.llm.pii import candidates, find_personal_data, passes_luhn, pattern_spans
from tests.llm.conftest import ODD_TEXTS


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    spans += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *m.span()))
    return spans + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                    if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_patterns_match_plain_expressions():
    rng = random.Random(9)
    parts = ["a@b.c", "a.b", "@", "@x", "1.2.3.4", "999.1.1.1", ".", "+1 (017) 555-7713", "4111 1111 1111 1111", "-", " ", "é", "7", "4242", "+", "a@b@c.de", "00", "("]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 9)))
        assert pattern_spans(text) == plain_spans(text), repr(text)


def test_candidates_lie_outside_pattern_spans():
    rng = random.Random(6)
    parts = ["Mr. John Smith", " 12 Maple Street", "token=", "a1b2c3d4e5f6g7h8@x.org", " 4111 1111 1111 1111", "key-4111111111111111-z", " ", ". "]
    alone = 0
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(1, 12)))
        taken = pattern_spans(text)
        found = candidates(text, taken)
        assert not any(a < end and start < b for start, end, *_ in found for _, a, b in taken), text
        free = {c[:2] for c in candidates(text, [])}
        alone += len(free) > len(found)
    assert alone


def test_credentials_are_found_and_plain_words_are_not(docs_of):
    rng = random.Random(4)
    secret = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    rows = [(i, f'Words before token = "{s}" and after.') for i, s in enumerate(secret)]
    rows += [(100 + i, f"An order number like shipment-{i}-of-2023-north came today.") for i in range(40)]
    got = {r["doc_id"]: r["secrets"] for r in find_personal_data(docs_of(rows)).collect()}
    for i, s in enumerate(secret):
        assert [(x["start"], x["end"]) for x in got[i]] == [(rows[i][1].index(s), rows[i][1].index(s) + 40)]
    assert not any(got[100 + i] for i in range(40))


def test_short_passwords_names_addresses_and_identity_numbers(docs_of):
    wanted = {'The file says password = "hunter2" here.': ("secret", "hunter2"),
              "export AWS_SECRET_ACCESS_KEY=abc/d3f-x now": ("secret", "abc/d3f-x"),
              "client_secret: 's3cr3t!'": ("secret", "s3cr3t!"),
              "We wrote to Mr. John Smith about it.": ("person", "Mr. John Smith"),
              "She lives at 12 Maple Street, Springfield, IL 62704 now.": ("address", "12 Maple Street, Springfield, IL 62704"),
              "His SSN is 123-45-6789 as stated.": ("identity", "123-45-6789")}
    plain = ["A shipment-17-of-2023-north came.", "We saw the Green River today.", "In 2022 World Cup games went on.", "password: required"]
    texts = [*wanted, *plain] * 5
    got = {r["doc_id"]: r for r in find_personal_data(docs_of(list(enumerate(texts)))).collect()}
    for i, text in enumerate(texts):
        spans = [(s["kind"], text[s["start"]:s["end"]]) for s in got[i]["secrets"] + got[i]["personal"]]
        assert spans == ([wanted[text]] if text in wanted else []), text


def test_odd_and_empty_tables(docs_of, odd_docs):
    rows = find_personal_data(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    by_key = {r["doc_id"]: r for r in rows}
    for i, text in enumerate(ODD_TEXTS):
        if text and len(text) < 1000:
            assert [tuple(s) for s in by_key[i]["patterns"]] == plain_spans(text)
    assert find_personal_data(docs_of([])).count() == 0
