"""Licence sentences and the rules over their order."""

from __future__ import annotations

from remessa.llm.licenses import scan_licenses

BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""


def test_licences_are_named(docs_of):
    docs = docs_of([
        (1, "Some words.\nLicensed under the Apache License, Version 2.0.\nMore words."),
        (2, "Words. THIS WORK is licensed under the GNU General Public License, version 3. Licensed under CC BY-NC 4.0."),
        (3, BSD.replace("1. ", "").replace("2. ", "")),
        (4, "A text about the law and a license to trade."),
        (5, "You may not use this file except in compliance with the License. All rights reserved."),
        (6, None), (7, "")])
    got = {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in scan_licenses(docs).collect()}
    assert got == {1: (["Apache-2.0"], []), 2: (["GPL-3.0", "CC-BY-NC-4.0"], []), 3: (["BSD-2-Clause"], []), 4: ([], []),
                   5: (["All rights reserved"], ["apache-use"]), 6: ([], []), 7: ([], [])}


MIT_TEXT = """MIT License

Copyright (c) 2020 Name

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY."""

BSD_TEXT = """Copyright (c) 2020, Name
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""

GPL_TEXT = """    Program to do things
    Copyright (C) 2020  Name

    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.

    You should have received a copy of the GNU General Public License
    along with this program.  If not, see <https://www.gnu.org/licenses/>."""

GPL_2_TEXT = GPL_TEXT.replace("software:", "software;").replace("Foundation, either version 3", "Foundation; either version 2")


def test_unaltered_notices(docs_of):
    texts = {
        MIT_TEXT: "MIT", MIT_TEXT.replace("Name\n\n", "Name\n"): "MIT", BSD_TEXT: "BSD-3-Clause",
        BSD_TEXT[:BSD_TEXT.index("3. ")]: "BSD-2-Clause", GPL_TEXT: "GPL-3.0-or-later", GPL_2_TEXT: "GPL-2.0-or-later",
        "\n".join(" * " + line for line in GPL_TEXT.split("\n")): "GPL-3.0-or-later",
        GPL_TEXT.replace("GNU General", "GNU Lesser General"): "LGPL-3.0-or-later",
        GPL_TEXT.replace("GNU General", "GNU Affero General"): "AGPL-3.0-or-later"}
    got = {r["doc_id"]: (r["licenses"], r["unmatched"]) for r in scan_licenses(docs_of(list(enumerate(texts)))).collect()}
    assert got == {i: ([licence], []) for i, licence in enumerate(texts.values())}


def test_usual_ways_to_name_a_licence(docs_of):
    texts = {
        "This project is licensed under the MIT License": "MIT",
        "Words.\n## License\nThis project is licensed under the MIT License - see the [LICENSE](LICENSE.md) file for details.": "MIT",
        "This work is licensed under CC BY 4.0": "CC-BY-4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License.": "CC-BY-SA-3.0",
        "This file is released under the GNU LGPL v2.1 or later.": "LGPL-2.1-or-later",
        "The software is distributed under the terms of the GNU Affero General Public License, version 3.": "AGPL-3.0",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "MPL-2.0",
        "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, "
        "provided that the above\ncopyright notice and this permission notice appear in all copies.": "ISC",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.":
            "CC0-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "This project is not licensed under the MIT License": None, "Many are licensed under the MIT License these days": None}
    got = {r["doc_id"]: r["licenses"] for r in scan_licenses(docs_of(list(enumerate(texts)))).collect()}
    assert got == {i: [licence] if licence else [] for i, licence in enumerate(texts.values())}


def test_odd_and_empty_tables(odd_docs):
    assert scan_licenses(odd_docs).count() == odd_docs.count()
    assert scan_licenses(odd_docs.limit(0)).count() == 0
