"""Recognising licence texts by the digest of their canonical form.

Licence texts circulate in many spellings, layouts and line widths. Here a text is
reduced to its words: case, punctuation, line breaks and copyright lines go, and
equivalent spellings become one. Two texts with equal digests of that form are the
same licence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordlake.llm.tables import settle

#: Spellings that licences use for the same word.
SPELLINGS = {
    "licence": "license",
    "acknowledgement": "acknowledgment",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfil ": "fulfill ",
    "judgement": "judgment",
    "merchantibility": "merchantability",
    "organisation": "organization",
    "per cent": "percent",
    "sub license": "sublicense",
    "whilst": "while",
    "copyright holder": "copyright owner",
}

#: Copyright lines name an owner or year and differ in every copy of a licence.
COPYRIGHT_LINE = r"^(copyright|c)\b.*\b(19|20)\d\d\b|^copyright (c )?by\b|^all rights reserved$"

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR
OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.
{_WARRANTY}"""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

#: Names by which one-line statements refer to a licence, by SPDX identifier.
NAMES = {
    "MIT": ["MIT License", "MIT"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3", "AGPLv3"],
    "CC0-1.0": ["CC0 1.0", "CC0"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
}
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Published under", "Available under"]
SUBJECTS = ["", "This work is ", "This file is ", "This software is ", "This project is "]


#: Full licence texts and notices, each also under its usual titles.
TEXTS = [
    ("MIT", _MIT),
    ("MIT", f"MIT License\n{_MIT}"),
    ("MIT", f"The MIT License (MIT)\n{_MIT}"),
    ("ISC", _ISC),
    ("ISC", f"ISC License\n{_ISC}"),
    ("BSD-2-Clause", f"{_BSD_START}\n{_BSD_END}"),
    ("BSD-3-Clause", f"{_BSD_START}\n{_BSD_NAMES}\n{_BSD_END}"),
    ("Apache-2.0", _APACHE_NOTICE),
]


def pairs(spark: SparkSession, rows: list[tuple[str, str]]) -> DataFrame:
    known = F.explode(F.array(*(F.struct(F.lit(a).alias("license"), F.lit(b).alias("text")) for a, b in rows)))
    return spark.range(1).select(known.alias("known")).select("known.*")


def common_licenses(spark: SparkSession) -> DataFrame:
    """(license, text) of common licences, their notices and one-line statements."""
    names = pairs(spark, [(spdx, name) for spdx, every in NAMES.items() for name in every])
    stated = names
    for column, words in (("article", ["", "the "]), ("opening", OPENINGS), ("subject", SUBJECTS)):
        stated = stated.withColumn(column, F.explode(F.array(*map(F.lit, words))))
    stated = stated.select("license", F.concat("subject", "opening", F.lit(" "), "article", "text").alias("text"))
    tagged = pairs(spark, [(spdx, f"SPDX-License-Identifier: {spdx}") for spdx in NAMES])
    return pairs(spark, TEXTS).unionByName(stated).unionByName(tagged)


def canonical_lines(text: Column) -> Column:
    """Each line of ``text`` as lower-case words parted by single spaces; copyright lines are empty."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}\n]+", " ")
    for spelling, usual in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(usual))
    return F.transform(F.split(plain, "\n"), lambda line: F.when(F.trim(line).rlike(COPYRIGHT_LINE), "").otherwise(F.trim(line)))


def digests(texts: DataFrame) -> DataFrame:
    """Add ``digests``: of the whole canonical text first, then of each of its lines.

    Text without any word has no digest. Of a single line only the whole is given.
    """
    lines = F.col("_lines")
    filled = F.filter(lines, lambda line: line != "")
    digest = lambda line: F.when(line != "", F.sha2(line, 256))
    every = F.concat(F.array(digest(F.array_join(filled, " "))), F.when(F.size(lines) > 1, F.transform(lines, digest)).otherwise(F.array()))
    return texts.withColumn("_lines", canonical_lines(F.col("text"))).withColumn("digests", every).drop("_lines")


def license_texts(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Find documents that are a known licence text, and lines that are one.

    ``known`` has the columns license and text, by default common licences, their
    notices and one-line statements. Returns doc_id, license and line: null
    where the whole text is the licence, else the number of the line, from 0.

    Null and empty texts and unknown licences give no row; repeated rows give theirs
    each; a null doc_id stays null; other columns are ignored.
    """
    known = digests(common_licenses(docs.sparkSession) if known is None else known)
    known = settle(known.select(F.col("digests")[0].alias("digest"), "license").distinct())
    # The outer form: before the inner one Spark would filter by the digests, computing them twice.
    found = digests(docs.select("doc_id", "text")).select("doc_id", F.posexplode_outer("digests").alias("at", "digest"))
    return found.join(known, "digest").select("doc_id", "license", F.when(F.col("at") > 0, F.col("at") - 1).alias("line"))
