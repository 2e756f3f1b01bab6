"""Find known licence texts by the digest of their canonical form.

Case, punctuation, copyright lines and spellings that mean the same never change
what a licence grants, so they are normalised away.  The digests of the whole
document and of each of its lines are then looked up among the digests of known
texts with a hash join.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlight.llm.text import read

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of
the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""

_BSD_3 = _BSD_2 + """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission."""

_BSD_END = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""


def _long_texts(license: str) -> list[tuple[str, str]]:
    """A licence kept in ``license_texts``: the whole file, and its terms without appendix or preamble."""
    text = files("pathlight.llm").joinpath("license_texts", f"{license}.txt").read_text("utf-8")
    terms = re.split(r"(?<=END OF TERMS AND CONDITIONS)", text)[0]
    parts = re.split(r"(?m)^={9,}$", text)
    return [(license, t) for t in dict.fromkeys([text, terms, parts[2] if len(parts) > 2 else text])]


#: Licence identifiers with whole licence texts and the notices that stand for them in a document.
KNOWN_TEXTS: list[tuple[str, str]] = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", "Licensed under the ISC License."),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "Released under the Apache License 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2."),
    ("GPL-2.0", "SPDX-License-Identifier: GPL-2.0-only"),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-2-Clause", "SPDX-License-Identifier: BSD-2-Clause"),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "SPDX-License-Identifier: MPL-2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0."),
    ("All-Rights-Reserved", "All rights reserved."),
    *[
        (name, f"{title}{rights}{terms}{_BSD_END}")
        for name, heading, terms in (("BSD-2-Clause", "BSD 2-Clause License\n", _BSD_2), ("BSD-3-Clause", "BSD 3-Clause License\n", _BSD_3))
        for title in ("", heading)
        for rights in ("", "All rights reserved.\n")
    ],
    *[
        known
        for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0")
        for known in _long_texts(name)
    ],
]

#: Words that licence texts use for one another: pattern in canonical text, common form.
#: A line break between two words moves aside, so that other line lengths give the same text.
EQUIVALENT_SPELLINGS: list[tuple[str, str]] = [
    (r"\b(sub ?)?licenc(e|es|ed|ing)\b", "$1licens$2"),
    (r"\b(sub)(?: |( ?\n[ \n]*))licens", "$2$1licens"),
    (r"\bcopyright( ?\n[ \n]*| )owner", "copyright$1holder"),
    (r"\bnon(?: |( ?\n[ \n]*))(infringement|commercial)\b", "$1non$2"),
    (r"\bhttps\b", "http"),
    (r"\bversion(?: |( ?\n[ \n]*))(\d)", "$1$2"),
    (r"\bv(\d)", "$1"),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without copyright lines and empty ones."""
    # "(c) You must" and "(c) under" are items of lists, not holders.
    lines = F.regexp_replace(text, r"(?im)^[^\p{L}\p{N}\n]*(copyright\b[^\n]*\d{4}|\(c\)(?! *(?-i:\p{Ll}|You must\b))|©)[^\n]*$", "")
    lines = F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}\n]+", " ")
    for pattern, common in EQUIVALENT_SPELLINGS:
        lines = F.regexp_replace(lines, pattern, common)
    return F.filter(F.transform(F.split(lines, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def _digest(words: Column) -> Column:
    return F.sha2(words, 256)


def find_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of documents: ``doc_id, license, entire``, one row per pair.

    ``docs`` needs ``doc_id`` and ``text``; ``known`` holds ``license`` and ``text``.
    ``entire`` tells that the whole document is the licence text; otherwise one of
    its lines is a known notice.  Null texts, texts without a letter or digit and
    empty tables give no rows, and repeated rows of a document give one.
    """
    digests = known.select("license", _digest(F.array_join(canonical_lines(F.col("text")), " ")).alias("digest")).distinct()
    found = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).where(F.size("lines") > 0)
    whole = F.struct(_digest(F.array_join("lines", " ")).alias("digest"), F.lit(True).alias("entire"))
    each = F.transform(
        F.array_distinct("lines"), lambda line: F.struct(_digest(line).alias("digest"), F.lit(False).alias("entire"))
    )
    return (
        found.select("doc_id", F.inline(F.concat(F.array(whole), each)))
        .join(digests, "digest")
        .groupBy("doc_id", "license")
        .agg(F.max("entire").alias("entire"))
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Known licences in all of ``documents``."""
    return find_licenses(read(spark, folder, "documents"), spark.createDataFrame(KNOWN_TEXTS, "license string, text string"))
