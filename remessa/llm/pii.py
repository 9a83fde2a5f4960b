"""Personal data in texts: fixed patterns, and four kinds found by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers have patterns that
decide alone. Credentials (keys, tokens, passwords), personal names, postal addresses
and identity numbers have none, so several weak labelers vote on every string that may
be one: its form, a gazetteer, and the text around it. For each kind, expectation-maximisation estimates how reliable
each labeler is from their agreement over the whole corpus, and its labels train the
classifier that decides on each string.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
SECRET = "secret"
# Kinds that labelers and a classifier decide, in the order of their numbers.
LEARNED = (SECRET, "person", "address", "identity")

# What follows the local part of an address.
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

# Strings that may be credentials: long, with digits among other characters.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/=_-])(?=[A-Za-z+/=_-]*+[0-9])[A-Za-z0-9+/=_-]{16,}+")
NAME = (r"(?<![A-Za-z0-9])(?:token|secret|password|passwd|passphrase|pwd|api[_-]?key|access[_-]?key|private[_-]?key|"
        r"credentials?|auth|bearer)(?![A-Za-z0-9])")
NAMES = re.compile("(?i)" + NAME)
# Values of any length that are assigned to such a name.
NAMED_VALUE = re.compile("(?i)" + NAME + r"""[\w-]*+["']?\s*+(?:=>|:=|==?|:)\s*+(?:"([^"\n]++)"|'([^'\n]++)'|([^\s"'<>,;]++))""")
NOT_VALUES = re.compile(r"(?i)(?:none|null|nil|true|false|undefined|required|optional|string|str|x+|\*+|\.+)\Z|[$%]?[{(<]")
ASSIGNED = re.compile(r"[=:]\s*[\"']?\Z")
HEX = re.compile(r"[0-9A-Fa-f]+\Z")

WORD = r"[A-ZÀ-ÖØ-Þ][a-zß-öø-ÿ'’-]++"
TITLE = r"(?:Mr|Mrs|Ms|Miss|Dr|Prof|Sr|Sra|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\b\.?"
PERSON = re.compile(rf"(?<!\w)(?:{TITLE} )?+(?:(?<=[a-z.] ){WORD}|{WORD}(?= ))(?: (?:(?:[A-Z]\.|de|da|do|dos|del|van|von|der|la) )*{WORD})*(?!\w)")
TITLED = re.compile(TITLE + " ")
GIVEN_NAMES = frozenset("""James John Robert Michael William David Richard Joseph Thomas Charles Christopher Daniel Matthew
Anthony Mark Steven Paul Andrew Joshua Kevin Brian George Edward Peter Henry Jack Samuel Frank Alexander Patrick Simon Martin
Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Lisa Nancy Margaret Emily Emma Anna Anne Laura Julia
Alice Jane Helen Rachel Catherine Maria Sofia Olivia Sophie Hans Klaus Jürgen Wolfgang Stefan Andreas Ursula Sabine Petra Karl
Jean Pierre Michel Philippe Nicolas Marie Nathalie Isabelle Claire Camille Louis José Juan Carlos Luis Miguel Antonio Francisco
Manuel Pedro Javier Carmen Ana Lucía Isabel João Paulo Fernanda Mariana Rafael Lucas Beatriz Giovanni Marco Giulia Mohammed
Ahmed Ali Fatima Omar Wei Ming Yuki Hiroshi Priya Rahul Anil Olga Ivan Dmitri Natasha""".split())
NOT_PERSONS = frozenset("""The A An This That In On At Street Road Avenue University Institute College School Company Inc Corp Ltd
Bank Group City County State States United Kingdom North South East West New River Lake Mount Park House Court Party Church
January February March April May June July August September October November December Monday Tuesday Wednesday Thursday Friday
Saturday Sunday Version License Public General""".split())
PERSON_CUE = re.compile(r"(?i)(?:\bname(?:d| is)?|\bdear|\bcalled|\bsigned|\bregards|\bsincerely|\bcontact|\bauthor|\bpatient|\bi am|\bby)[:,]?\s+\Z")
PLACE_CUE = re.compile(r"(?i)\b(?:the|in|at|of|from|to)\s+\Z")

STREET = (r"(?:Street|St|Avenue|Ave|Road|Rd|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Ct|Square|Sq|Place|Pl|Way|Terrace|Close|"
          r"Highway|Hwy|Parkway|Crescent)\b")
ADDRESS = re.compile(rf"(?<![\w.,-])[0-9]{{1,5}}[A-Za-z]?,? (?:(?:rue|avenue|boulevard) (?:(?:de|du|des|la) )*)?{WORD}(?: {WORD})*"
                     r"(?:\.?,? (?:Apt|Suite|Unit)\.? [0-9A-Z]+)?(?:\.?, [A-ZÀ-Þ][\w'-]+(?: [A-ZÀ-Þ][\w'-]+)*(?:,? [A-Z]{2})?(?:,? [0-9]{4,5}(?:-[0-9]{3,4})?)?)?(?!\w)"
                     r"|(?<!\w)(?:[A-ZÄÖÜ][a-zäöüß]+(?:straße|strasse|weg|platz|allee|gasse)|"
                     rf"(?:Rua|Calle|Avenida|Via|Travessa|Plaza) (?:(?:de|da|do|del|la|las|los) )*{WORD}(?: {WORD})*),? [0-9]{{1,5}}(?!\w)")
STREET_WORD = re.compile(STREET + r"|straße|strasse|weg\b|platz|allee|gasse|\b(?:rue|avenue|boulevard|Rua|Calle|Avenida|Via|Travessa|Plaza)\b")
POSTCODE = re.compile(r"[ ,][0-9]{4,5}(?:-[0-9]{3,4})?\Z")
ADDRESS_CUE = re.compile(r"(?i)\b(?:address(?: is)?|lives? at|living at|resid(?:es|ing) at|ship(?:ped)? to|deliver(?:ed)? to|located at|at)[:,]?\s+\Z")

ID_NAME = (r"(?:\b(?:ssn|social security|passport|national id|identity card|id card|tax id|driver'?s licen[sc]e|cpf|rg|dni|nif|nie|"
           r"iban|national insurance|personalausweis)\b)")
ID_NAMES = re.compile("(?i)" + ID_NAME)
SHAPED_ID = re.compile(r"(?<![\w.-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}|[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?)(?![\w-])")
NAMED_ID = re.compile("(?i)" + ID_NAME + r"(?: (?:no|nr|number|code)\b\.?)?(?: is)?\s*[:=#]?\s*((?=[A-Z-]*[0-9])[A-Z0-9]+(?:[.-][A-Z0-9]+)*)")

# Characters before a candidate that count as its context.
CONTEXT = 40

SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"struct<spans:array<{SPAN}>,candidates:array<struct<start:int,end:int,votes:int,form:int,kind:int>>>"
LABELERS = 3
FORMS = 128


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Spans of [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(.[A-Za-z0-9-]+)+, leftmost first, in linear time."""
    done = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = EMAIL_DOMAIN.match(text, at) if start < at else None
        done = match.end() if match else at + 1
        if match:
            yield start, done
        at = text.find("@", done)


def passes_luhn(digits: str) -> bool:
    """The check sum of card numbers."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans (kind, start, end) of the fixed patterns, by kind, then by place, in characters."""
    spans = [("email", *span) for span in emails(text)]
    spans += [("ip", *m.span()) for m in IP.finditer(text)
              if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = m[0].replace(" ", "").replace("-", "")
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return spans


def _votes(*votes: int) -> int:
    return sum(v * 3 ** i for i, v in enumerate(votes))


def _bits(*bits: bool) -> int:
    return sum(bool(b) << i for i, b in enumerate(bits))


def credential(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes and form of a string that may be a credential."""
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    is_hex, is_long = len(value) >= 16 and HEX.match(value) is not None, len(value) >= 32
    mixed = value != value.lower() and value != value.upper()
    assigned, named = ASSIGNED.search(before) is not None, NAMES.search(before) is not None
    quoted = before[-1:] in ("'", '"') and text[end:end + 1] == before[-1:]
    plain = NOT_VALUES.match(value) is not None or (not quoted and (value.isalpha() or "(" in value))
    form_vote = 1 if is_hex or (mixed and is_long) else 0 if plain or (not (named and assigned) and ("-" in value or "/" in value)) else 2
    # A plain word after a colon is prose.
    context_vote = 0 if plain else 1 if assigned else 0 if before[-1:].isspace() and before.strip()[-1:].isalpha() else 2
    return _votes(form_vote, named, context_vote), _bits(is_hex, is_long, mixed, assigned, quoted, named, plain)


def person(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes and form of capitalised words that may be a personal name."""
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    words = value.split()
    titled, given, other = TITLED.match(value) is not None, words[0] in GIVEN_NAMES, not NOT_PERSONS.isdisjoint(words)
    cue, place = titled or PERSON_CUE.search(before) is not None, PLACE_CUE.search(before) is not None
    return _votes(0 if other else 1 if titled or given else 2, given or titled, 1 if cue else 0), _bits(given, titled, other, cue, place)


def address(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes and form of a number beside capitalised words that may be a postal address."""
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    street, code, cue = (p.search(t) is not None for p, t in ((STREET_WORD, value), (POSTCODE, value), (ADDRESS_CUE, before)))
    return _votes(1 if code or "," in value else 2 if street else 0, street, 1 if cue else 2 if street else 0), _bits(street, code, cue)


def identity(text: str, start: int, end: int) -> tuple[int, int]:
    """Votes and form of a string that may be an identity number."""
    value, before = text[start:end], text[max(0, start - CONTEXT):start]
    shaped, named = SHAPED_ID.fullmatch(value) is not None, ID_NAMES.search(before) is not None
    return _votes(1 if shaped else 2, named, 1 if named else 2), _bits(shaped, named)


def candidates(text: str, taken: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int, int]]:
    """Possible data of the LEARNED kinds (start, end, votes, form, kind) outside the spans already found.

    ``votes`` holds one base-3 digit per labeler: 0 against, 1 for, 2 no opinion. ``form``
    holds the classifier's features as bits. Those of one kind do not overlap.
    """
    named = [m.span(m.lastindex) for m in NAMED_VALUE.finditer(text)]
    strings = [m.span() for m in CANDIDATE.finditer(text) if any(c.isalpha() for c in m[0])]
    if named:  # a value without its name comes before a string that holds both
        strings = [(a, b) for a, b in strings if not (i := bisect_left(named, (b,))) or named[i - 1][1] <= a]
    people = [m.span() for m in PERSON.finditer(text) if " " in m[0]]
    ids = [m.span() for m in SHAPED_ID.finditer(text)] + [m.span(1) for m in NAMED_ID.finditer(text)]
    # Spans by start, each with the furthest end so far: what begins before a candidate's end
    # overlaps it if any of it ends after the candidate's start.
    starts = sorted(a for _, a, _ in taken)
    furthest = list(accumulate((b for _, _, b in sorted(taken, key=itemgetter(1))), max))
    found = []
    for kind, (judge, spans) in enumerate([(credential, named + strings), (person, people),
                                           (address, [m.span() for m in ADDRESS.finditer(text)]), (identity, ids)]):
        end_before = 0
        for start, end in sorted(set(spans), key=lambda s: (s[0], -s[1])):
            while end > start + 1 and text[end - 1] in ".!?)]}" and text[end:end + 1] not in ("'", '"'):
                end -= 1
            before = bisect_left(starts, end)
            if start < end_before or (before and furthest[before - 1] > start):
                continue
            found.append((start, end, *judge(text, start, end), kind))
            end_before = end
    return found


def find_spans(text: str) -> Column:
    """Column: pattern spans and credential candidates of a text column, as FOUND."""
    @F.arrow_udf(FOUND)
    def of(texts: pa.Array) -> pa.Array:
        rows = []
        for t in texts:
            value = t.as_py() or ""
            spans = pattern_spans(value)
            rows.append({"spans": [dict(zip(("kind", "start", "end"), s)) for s in spans],
                         "candidates": [dict(zip(("start", "end", "votes", "form", "kind"), c)) for c in candidates(value, spans)]})
        span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        candidate = pa.struct([(n, pa.int32()) for n in ("start", "end", "votes", "form", "kind")])
        return pa.array(rows, pa.struct([("spans", pa.list_(span)), ("candidates", pa.list_(candidate))]))
    return of(F.col(text))


def label_probabilities(votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """Per vote pattern, the probability that its candidates are of the kind.

    Expectation-maximisation over labelers taken as independent, each with its own
    reliability on either class; one weak pseudo-count keeps the estimates off 0 and 1.
    ``votes`` has a row per pattern and a column per labeler. It ends when nothing moves.
    """
    opinions = np.stack([votes == v for v in (0, 1, 2)], axis=2).astype(float)
    weight = counts / counts.sum()
    chance = (1 + (votes == 1).sum(1)) / (2 + (votes != 2).sum(1))  # majority vote to begin with
    for _ in range(rounds):
        prior = ((chance * counts).sum() + 1) / (counts.sum() + 2)
        tables = []
        for belief in (1 - chance, chance):
            seen = np.einsum("p,plv->lv", belief * weight, opinions) * counts.sum() + 0.1
            tables.append(seen / seen.sum(1, keepdims=True))
        score = np.einsum("plv,lv->p", opinions, np.log(tables[1]) - np.log(tables[0]))
        now = 1 / (1 + np.exp(-np.clip(score + np.log(prior / (1 - prior)), -50, 50)))
        if np.abs(now - chance).max() < 1e-9:
            break
        chance = now
    return chance


def train_classifier(forms: np.ndarray, chance: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Whether each of the FORMS feature patterns is of the kind.

    Logistic regression by Newton's method on patterns weighted by their counts, with
    the probabilities from the labelers as soft labels.
    """
    bits = (np.arange(FORMS)[:, None] >> np.arange(7)) & 1
    features = np.column_stack([np.ones(FORMS), bits])
    x, w = features[forms], np.zeros(features.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (counts * (chance - p)) - w
        step = np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + np.eye(len(w)), slope)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return features @ w > 0


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(key, patterns, secrets, personal)``, one per document, each an array of spans.

    Spans are (kind, start, end) in characters with an exclusive end; ``patterns`` come
    by kind in the order of KINDS, then by place, ``secrets`` by place, and ``personal``, which
    are names, addresses and identity numbers, by kind and place. A missing or empty text has none. The labelers' votes are counted over all documents; the counts
    of their at most 27 * 128 patterns a kind are all that the driver reads.
    """
    found = docs.select(F.col(key), find_spans(text).alias("found")).select(key, "found.*").checkpoint()
    patterns = (found.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.form").count()
                .orderBy("kind", "votes", "form").collect())
    accepted: list[int] = []  # kind * FORMS + form
    for kind in sorted({p["kind"] for p in patterns}):
        votes, forms, counts = (np.array(c) for c in zip(*[(p["votes"], p["form"], p["count"]) for p in patterns if p["kind"] == kind]))
        each = (votes[:, None] // 3 ** np.arange(LABELERS)) % 3
        # One made-up candidate that all labelers favour and one that all reject tell the classes apart.
        sure = np.repeat([[1], [0]], LABELERS, axis=1)
        chance = label_probabilities(np.vstack([each, sure]), np.append(counts, [1, 1]))[:-2]
        chosen = np.flatnonzero(train_classifier(forms, chance, counts))
        accepted += (kind * FORMS + chosen).tolist()
    kept = F.filter("candidates", lambda c: F.array_contains(F.lit(accepted).cast("array<int>"), c["kind"] * FORMS + c["form"]))
    spans = F.transform(kept, lambda c: F.struct(F.get(F.lit(list(LEARNED)), c["kind"]).alias("kind"), c["start"].alias("start"),
                                                 c["end"].alias("end")))
    return (found.select(key, F.col("spans").alias("patterns"), spans.alias("learned"))
            .select(key, "patterns", F.filter("learned", lambda s: s["kind"] == SECRET).alias("secrets"),
                    F.filter("learned", lambda s: s["kind"] != SECRET).alias("personal")))
