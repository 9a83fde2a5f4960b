"""Licence recognition by sentences: known sentences become identifiers, and ordered
rules over the sequence of identifiers name the licence."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences are regular expressions over lower-case words with single spaces, without
# punctuation. First, names that licences go by in "licensed under ...", by identifier.
VERSION = r"(?: version| v)? ?v?"
LATER = r" or(?: at your option)?(?: any)? later(?: versions?)?"
NAMES = {
    "apache-2": rf"apache(?: software)?(?: licen[sc]e)?{VERSION}2(?: 0)?(?: licen[sc]e)?",
    "mit": r"(?:mit|expat)(?: licen[sc]e)?(?: mit)?",
    "isc": r"isc(?: licen[sc]e)?",
    "bsd-3": r"(?:(?:new|revised|modified|3 clause|three clause) bsd|bsd (?:3|three) clause)(?: licen[sc]e)?",
    "bsd-2": r"(?:(?:simplified|2 clause|two clause) bsd|bsd (?:2|two) clause)(?: licen[sc]e)?",
    "mpl-2": rf"(?:mozilla public licen[sc]e|mpl){VERSION}2(?: 0)?",
    "cc0": r"(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?(?: public domain dedication)?(?: licen[sc]e)?",
    "unlicense": r"unlicense(?: licen[sc]e)?",
}
# The licence that an identifier names on its own, in the order of results.
ALONE = {"bsd-3": "BSD-3-Clause", "bsd-2": "BSD-2-Clause", "isc": "ISC", "isc-grant": "ISC", "apache-2": "Apache-2.0",
         "mpl-2": "MPL-2.0", "mpl-terms": "MPL-2.0"}
# The GNU licences: prefix, name within the full title, versions.
GNU = [("agpl", "affero ", ("3",)), ("lgpl", "(?:lesser|library) ", ("3", "2.1", "2")), ("gpl", "", ("3", "2"))]

SENTENCES = {
    "apache-use": "you may not use this file except in compliance with the licen[sc]e",
    "free": "this (?:program|library|software|file|[a-z0-9]+) is free software",
    "mit-grant":
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
        "documentation files the software to deal in the software without restriction including without limitation the "
        "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
        "persons to whom the software is furnished to do so subject to the following conditions",
    "mit-notice":
        "the above copyright notice and this permission notice(?: including the next paragraph)? shall be included in "
        "all copies or substantial portions of the software",
    "mit-as-is":
        "the software is provided as is without warranty of any kind express or implied including but not limited to "
        "the warranties of merchantability fitness for a particular purpose and noninfringement",
    "bsd-grant":
        "redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met",
    "bsd-source":
        "redistributions of source code must retain the above copyright notice this list of conditions and the "
        "following disclaimer",
    "bsd-binary":
        "redistributions in binary form must reproduce the above copyright notice this list of conditions and the "
        "following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-names":
        "neither the names? of (?:[a-z0-9]+ ){1,12}?(?:nor the names of (?:its|their|any) contributors )?may be used to "
        "endorse or promote products derived from this software without specific prior written permission",
    "isc-grant":
        "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    "mpl-terms": f"this source code form is subject to the terms of the {NAMES['mpl-2']}",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "cc0-waiver":
        "to the extent possible under law (?:[a-z0-9]+ ){1,16}?waived all copyright and related or neighboring rights "
        "to(?: [a-z0-9]+){1,16}",
    "reserved": "(?:copyright (?:[a-z0-9]+ ){1,12}?|c (?:[a-z0-9]+ ){1,12}?)?all rights reserved",
}

# Rules in order: the licence and the identifiers that must follow one another, those with
# a question mark if present. A match uses its sentences up, so a longer text is named
# before the sentences it shares.
RULES = [
    ("BSD-3-Clause", "reserved? bsd-grant bsd-source bsd-binary bsd-names"),
    ("BSD-2-Clause", "reserved? bsd-grant bsd-source bsd-binary"),
    ("MIT", "reserved? mit-grant mit-notice mit-as-is?"),
    ("ISC", "reserved? isc-grant"),
    ("Apache-2.0", "apache-2 apache-use?"),
]

for _short, _title, _versions in GNU:
    _name = f"(?:gnu )?(?:{_title}general public licen[sc]e(?: {_short})?|{_short})"
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_title}general public licen[sc]e"
    _published = " as published by the free software foundation"
    for _version in _versions:
        _number = _version.replace(".", " ") + ("" if "." in _version else "(?: 0)?")
        _id, _licence = f"{_short}-{_version}", f"{_short.upper()}-{_version if '.' in _version else _version + '.0'}"
        NAMES[f"{_id}-later"] = f"{_name}{VERSION}{_number}(?: {LATER.strip()}| licen[sc]e{LATER})"
        NAMES[_id] = f"{_name}{VERSION}{_number}(?: licen[sc]e)?"
        SENTENCES[f"{_id}-later-terms"] = f"{_terms}{_published} either version {_number} of the licen[sc]e{LATER}"
        SENTENCES[f"{_id}-terms"] = f"{_terms}(?: version {_number}{_published}|{_published} version {_number}(?: of the licen[sc]e)?)"
        SENTENCES[f"later-{_version}"] = f"either version {_number} of the licen[sc]e{LATER}"
        SENTENCES[f"only-{_version}"] = f"version {_number}(?: of the licen[sc]e)?"
        ALONE |= {f"{_id}-later": f"{_licence}-or-later", _id: _licence}
        RULES += [(f"{_licence}-or-later", f"free? {_id}-later-terms {_short}-copy?"),
                  (f"{_licence}-or-later", f"free? {_short}-terms later-{_version} {_short}-copy?"),
                  (_licence, f"free? {_id}-terms {_short}-copy?"),
                  (_licence, f"free? {_short}-terms only-{_version} {_short}-copy?")]
    NAMES[_short] = _name
    SENTENCES[f"{_short}-terms"] = _terms + f"(?:{_published})?"
    SENTENCES[f"{_short}-copy"] = (f"you should have received a copy of the gnu {_title}general public licen[sc]e along "
                                   "with(?: [a-z0-9]+){1,4}")
    ALONE[_short] = _short.upper()
    RULES += [(_short.upper(), f"free? {_short}-terms {_short}-copy?"), (_short.upper(), f"free {_short}-copy")]

for _parts in ("by-nc-sa", "by-nc-nd", "by-nc", "by-sa", "by-nd", "by"):
    _words = {"by": "attribution", "nc": "non ?commercial", "sa": "share ?alike", "nd": "no ?deriv(?:ative)?s?(?: works)?"}
    _title = " ".join(_words[p] for p in _parts.split("-"))
    for _version in ("4", "3", "2.5", "2", "1"):
        _number = _version.replace(".", " ") if "." in _version else _version + " 0"
        NAMES[f"cc-{_parts}-{_version}"] = (
            f"(?:cc|creative commons) (?:{_parts.replace('-', ' ')}|{_title})(?: licen[sc]e)?{VERSION}{_number}"
            "(?: international| unported| generic)?(?: public)?(?: licen[sc]e)?")
        ALONE[f"cc-{_parts}-{_version}"] = f"CC-{_parts.upper()}-{_number.replace(' ', '.')}"

ALONE |= {"cc0": "CC0-1.0", "cc0-waiver": "CC0-1.0", "unlicense": "Unlicense", "unlicense-grant": "Unlicense", "mit": "MIT",
          "reserved": "All rights reserved"}

# What may stand before and after the name of a licence.
UNDER = (r"(?:(?:except where|unless) otherwise (?:noted|stated|specified|indicated) )?"
         r"(?:(?:this|the|these|all|our|content|code) (?:[a-z0-9]+ ){0,8}?(?:is|are) )?(?:hereby |also |dual )?"
         r"(?:licensed|released|distributed|published|provided|(?:made )?available)(?: to you)? under "
         r"(?:(?:the )?terms(?: and conditions)? of )?(?:the |an? )?")
AFTER = (r"(?: the licen[sc]e)?(?: https?(?: [a-z0-9]+){1,12})?"
         r"(?: see (?:[a-z0-9]+ ){1,8}?for (?:more |full |further )?(?:details|information))?")

# A mark that white space follows ends a sentence, but for the one in "v. 2.0".
SENTENCE_END = r"(?<!\bv)[.!?:;]+(?=\s|$)"
END = "\x01"
# Between two words of a sentence the line may change once; a blank line ends the sentence.
GAP = r"(?: ++(?:\n *+)?|\n *+)"


def _known(text: Column) -> Column:
    """Identifiers of the known sentences of a text, in order.

    A sentence begins where another ends or a line begins, and ends likewise, so a
    heading without a full stop does not hide what follows it.
    """
    words = F.regexp_replace(F.regexp_replace(F.lower(text), SENTENCE_END, END), f"[^a-z0-9\n {END}]+", " ")
    any_known = "|".join([f"{UNDER}(?:{'|'.join(NAMES.values())}){AFTER}", *SENTENCES.values()]).replace(" ", GAP)
    item = r"(?:(?:[0-9]{1,2}|[a-z]) ++)?+"  # the number or letter of a list item
    found = F.regexp_extract_all(words, F.lit(rf"(?:^|[\n{END}]) *+(?:{item}|)({any_known})(?= *+(?:[\n{END}]|$))"), F.lit(1))

    def identifier(sentence: Column) -> Column:
        which = [F.when(sentence.rlike(f"^(?:{s})$"), F.lit(i)) for i, s in SENTENCES.items()]
        which += [F.when(sentence.rlike(f"^{UNDER}(?:{s}){AFTER}$"), F.lit(i)) for i, s in NAMES.items()]
        return F.coalesce(*which)

    return F.transform(F.transform(found, lambda s: F.regexp_replace(s, r"[ \n]+", " ")), identifier)


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Rows ``(key, sentences, licenses, unmatched)``, one per document.

    ``sentences`` are the identifiers of known licence sentences in reading order,
    ``licenses`` the distinct licences that they name, in a fixed order, and
    ``unmatched`` the identifiers that no rule used. A missing text, an empty one and
    one without known sentences give empty arrays.
    """
    nothing = F.array().cast("array<string>")
    rows = docs.select(F.col(key), F.coalesce(_known(F.col(text)), nothing).alias("sentences"))
    # Sentences that a rule uses give way to the licence, marked with an equals sign.
    rest = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    for licence, sequence in RULES:
        wanted = "".join(rf"(?:\|{i.rstrip('?')}\|){'?' * i.endswith('?')}" for i in sequence.replace(".", r"\.").split())
        rest = F.regexp_replace(rest, wanted, f"|={licence}|")
    left = F.filter(F.split(rest, r"\|+"), lambda i: i != "")
    rows = rows.select(key, "sentences", F.when(F.size("sentences") > 0, left).otherwise(nothing).alias("rest"))
    alone = F.create_map(*[F.lit(x) for pair in ALONE.items() for x in pair])
    named = F.transform("rest", lambda i: F.when(i.startswith("="), F.substring(i, 2, 99)).otherwise(F.try_element_at(alone, i)))
    order = F.array(*[F.lit(x) for x in dict.fromkeys([licence for licence, _ in RULES] + [*ALONE.values()])])
    return rows.select(key, "sentences", F.array_intersect(order, named).alias("licenses"),
                       F.filter("rest", lambda i: ~i.startswith("=") & F.try_element_at(alone, i).isNull()).alias("unmatched"))
