"""Find licence notices by comparing text with licence templates.

Text and templates are normalised: lower case, words of letters and digits. The
similarity is the Dice coefficient of their distinct word bigrams,
``2 * shared / (a + b)``. It can only reach the threshold if the two numbers of
bigrams are close, so each template is compared with texts of fitting size
only: templates are listed under every size that they could match, and an
equality join finds them. A match also has most of a template's bigrams, so it
contains at least one of a few words chosen from the templates; text without any
of them is left out before bigrams are made.

Each line of a document is compared, and the whole document, since a notice may
be one line of a page or a licence file of many lines.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Least Dice coefficient of a match.
THRESHOLD = 0.8

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
    following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
    this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
    distribution. {third} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
    PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
    INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
    SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN
    ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
_GNU = """This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} General
    Public License as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""


def _full_text(name: str) -> str:
    return (files(__package__) / "licence_texts" / f"{name}.txt").read_text("utf-8")


def _affero() -> str:
    """The AGPL's terms: those of the GPL, but for the name and section 13."""
    text = _full_text("GPL-3.0").replace("GNU General Public License", "GNU Affero General Public License").replace(
        "GNU GENERAL PUBLIC LICENSE", "GNU AFFERO GENERAL PUBLIC LICENSE")
    before, rest = text.split("  13. Use with", 1)
    return f"""{before} 13. Remote Network Interaction; Use with the GNU General Public License.
        Notwithstanding any other provision of this License, if you modify the Program, your modified version must
        prominently offer all users interacting with it remotely through a computer network (if your version supports
        such interaction) an opportunity to receive the Corresponding Source of your version by providing access to the
        Corresponding Source from a network server at no charge, through some standard or customary means of
        facilitating copying of software. This Corresponding Source shall include the Corresponding Source for any work
        covered by version 3 of the GNU General Public License that is incorporated pursuant to the following paragraph.
        Notwithstanding any other provision of this License, you have permission to link or combine any covered work with
        a work licensed under version 3 of the GNU General Public License into a single combined work, and to convey the
        resulting work. The terms of this License will continue to apply to the part which is the covered work, but the
        work with which it is combined will remain governed by version 3 of the GNU General Public License.
        14. {rest.split("  14. ", 1)[1]}"""


#: Licence id and the text of its notice or the whole licence, as the licences' publishers word them.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
        and associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense,
        and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so,
        subject to the following conditions: The above copyright notice and this permission notice shall be
        included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS",
        WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS
        OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
        OTHER DEALINGS IN THE SOFTWARE."""),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing,
        software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR
        CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing
        permissions and limitations under the License."""),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", """This program is free software: you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation, either version 3 of the
        License, or (at your option) any later version."""),
    ("GPL-2.0", """This program is free software; you can redistribute it and/or modify it under the terms of the
        GNU General Public License as published by the Free Software Foundation; either version 2 of the
        License, or (at your option) any later version."""),
    ("LGPL-2.1", _GNU.format(what="library", kind="Lesser", version="2.1")),
    ("LGPL-3.0", _GNU.format(what="program", kind="Lesser", version="3")),
    ("AGPL-3.0", _GNU.format(what="program", kind="Affero", version="3")),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    *((name, _full_text(name)) for name in ("Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0")),
    ("AGPL-3.0", _affero()),
    ("BSD-2-Clause", _BSD.format(third="")),
    ("BSD-3-Clause", _BSD.format(third="""3. Neither the name of the copyright holder nor the names of its contributors may
        be used to endorse or promote products derived from this software without specific prior written permission.""")),
    ("ISC", _ISC),
    ("ISC", _ISC + """ THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0",
     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0",
     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright to this work."),
    ("reserved", "All rights reserved."),
)


def _template_bigrams(text: str) -> list[str]:
    words = re.findall(r"[a-z0-9]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _size_range(n: int, threshold: float) -> range:
    """Numbers of bigrams with which ``n`` can reach the threshold: 2 * min / (a + b) >= threshold."""
    ratio = threshold / (2 - threshold)
    return range(math.ceil(n * ratio - 1e-9), math.floor(n / ratio + 1e-9) + 1)


def _telling_words(templates: list[list[str]], threshold: float) -> list[str]:
    """Words of which every text that matches a template contains at least one.

    A match shares at least threshold / (2 - threshold) of the template's
    bigrams. The words are chosen so that more bigrams contain one than a match
    may lack.
    """
    chosen: list[str] = []
    for grams in sorted(templates, key=len):
        may_lack = len(grams) - math.ceil(len(grams) * threshold / (2 - threshold) - 1e-9)
        left = [g for g in grams if not any(word in g for word in chosen)]
        while len(grams) - len(left) <= may_lack:
            words = sorted({w for g in left for w in g.split()})
            # Short words are common in any text and would leave out little.
            word = max(words, key=lambda w: (len(w) >= 5, sum(w in g for g in left), len(w)))
            chosen.append(word)
            left = [g for g in left if word not in g]
    return chosen


def _bigrams(text: Column) -> Column:
    """Distinct word bigrams of lower-case text; characters beyond ASCII count as letters."""
    words = F.trim(F.regexp_replace(text, r"[^a-z0-9\x80-\x{10FFFF}]+", " "))
    # The look-ahead reads a word and the next one, the match itself only moves on by one word.
    return F.array_distinct(F.regexp_extract_all(words, F.lit(r"(?=([^ ]+ [^ ]+))[^ ]+"), F.lit(1)))


def scan_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  threshold: float = THRESHOLD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence notices in every document.

    Returns a row per document and licence found: ``id_col``, ``licence``,
    ``score`` (best Dice coefficient), ``line`` (number of the best matching
    line from 0, the first on a tie; -1 if the whole text matches best) and
    ``n_lines`` (lines and whole texts that match the licence). A line counts
    for its most similar template only. Documents without a notice, null and
    empty texts give no row; repeated rows count as one document. Other columns
    are ignored.
    """
    prepared = [(name, _template_bigrams(text)) for name, text in templates]
    ranges = [_size_range(len(grams), threshold) for _, grams in prepared]
    values = ", ".join(
        f"({i}, {fits[0]}, {fits[-1]}, '{name}', {len(grams)}, split('{','.join(grams)}', ','))"
        for i, ((name, grams), fits) in enumerate(zip(prepared, ranges)))
    table = docs.sparkSession.sql(
        f"select * from values {values} as t(number, least, most, licence, template_size, template)")
    # As many rows as templates have fitting sizes, whatever the number of documents.
    sizes = table.select("number", F.explode(F.sequence("least", "most")).alias("fits"))

    telling = _telling_words([grams for _, grams in prepared], threshold)

    # Exploding a list of one keeps Spark from computing its item again for each use.
    texts = docs.select(F.col(id_col).alias("id"), F.explode(
        F.array(F.lower(F.col(text_col).cast("string")))).alias("text")).filter(
        reduce(lambda x, y: x | y, [F.contains("text", F.lit(word)) for word in telling]))
    lines = texts.select("id", F.posexplode(F.split("text", "\n")).alias("line", "part"))
    whole = texts.filter(F.contains("text", F.lit("\n"))).select("id", F.lit(-1).alias("line"), F.col("text").alias("part"))
    candidates = lines.unionByName(whole).select(
        "id", "line", F.explode(F.array(_bigrams(F.col("part")))).alias("grams"))
    sized = candidates.withColumn("n", F.size("grams"))
    dice = 2 * F.size(F.array_intersect("grams", "template")) / (F.col("n") + F.col("template_size"))
    matches = sized.join(F.broadcast(sizes), F.col("n") == F.col("fits")).join(
        F.broadcast(table), "number").withColumn("score", dice).filter(
        F.col("score") >= threshold)
    best = matches.groupBy("id", "line").agg(F.max(F.struct("score", "licence")).alias("best"))
    return best.groupBy("id", "best.licence").agg(
        F.max(F.struct(F.col("best.score").alias("score"), (-F.col("line")).alias("at"))).alias("top"),
        F.count("*").alias("n_lines")).select(
        F.col("id").alias(id_col), "licence", "top.score", (-F.col("top.at")).alias("line"), "n_lines")
