"""Recognising licence texts by the digest of their canonical form.

Two texts have the same canonical form if they differ only in letter case,
punctuation, white space, copyright lines, equivalent spellings or the names of
those whom the text protects.
"""

from __future__ import annotations

import re
from functools import reduce
from importlib.resources import files

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, as whole lower-case words.
SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "favour": "favor",
    "fulfil": "fulfill",
    "http": "https",
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "sublicence": "sublicense",
}

# A line is a copyright notice if a sign, a year or "by" goes with the word, or if it is a paragraph of its own:
# licence texts, too, have lines that begin with the word.
YEAR = r"[<\[{]?(?:year|yyyy|\d{4})"
NOTICE = (rf"(?m)^[^\p{{L}}\n]*(?:copyright[ \t:]*(?:\(c\)|©|by\b|{YEAR})|\(c\)[ \t]*(?:copyright\b|{YEAR})|©)[^\n]*$"
          r"|(?<=\A|\n[ \t\r]{0,9}\n)[^\p{L}\n]*copyright\b[^\n]*(?=\n[ \t\r]*(?:\n|\z)|\z)")

# Parts of canonical texts that differ from copy to copy, and what stays of them.
VARYING = [
    (r"\b(neither the name) .{1,200}? (nor the names)\b", "$1 $2"),
    (r"\b(software is provided) by .{1,200}? (as is)\b", "$1 $2"),
    (r"\b(in no event shall) .{1,200}? (be liable)\b", "$1 $2"),
    (r"\b(?:51 franklin|59 temple|675 mass) .{1,60}? usa\b", ""),
    (r"\ball rights reserved\b", ""),
    (r" +", " "),
]

# Known licence texts and the notices that stand for them.
KNOWN = [
    ("MIT", "Released under the MIT License."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]

# Titles that often stand above a text which has none of its own.
TITLES = {
    "BSD-2-Clause": ["BSD 2-Clause License", "The 2-Clause BSD License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", "The 3-Clause BSD License", 'BSD 3-Clause "New" or "Revised" License'],
    "ISC": ["ISC License", "ISC License (ISC)", "The ISC License"],
    "MIT": ["MIT License", "The MIT License", "The MIT License (MIT)"],
}
END = "END OF TERMS AND CONDITIONS"


def _standard_texts() -> list[tuple[str, str]]:
    """Full texts of common licences, also without numbers of short lists and without what follows the terms."""
    found = []
    for file in sorted(files("vigil.llm").joinpath("license_texts").iterdir(), key=lambda x: x.name):
        name, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        found.append((name, text))
        if name.startswith("BSD-"):
            found.append((name, re.sub(r"(?m)^\d\. ", "", text)))
        if END in text:
            found += [(name, text[:text.index(END)]), (name, text[:text.index(END)] + END)]
    return found


KNOWN = _standard_texts() + KNOWN
KNOWN = [(name, f"{title}\n{text}") for name, text in KNOWN if "\n" in text for title in TITLES.get(name, [])] + KNOWN


def canonical(text: Column) -> Column:
    """Canonical form of a text; null if no letter or digit is left."""
    text = F.regexp_replace(F.lower(text), NOTICE, " ")
    text = F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")
    for spelling, usual in SPELLINGS.items():
        text = F.regexp_replace(text, rf"\b{spelling}\b", usual)
    for part, rest in VARYING:
        text = F.regexp_replace(text, part, rest)
    return F.nullif(F.trim(text), F.lit(""))


def telling_words(known: list[str]) -> list[str]:
    """A few long words, in all their spellings, of which every known canonical text holds one."""
    chosen: list[str] = []
    for words in sorted((set(text.split()) for text in known), key=lambda x: (len(x), sorted(x))):
        if not words & set(chosen):
            chosen.append(max(words, key=lambda x: (len(x), x)))
    return chosen + [spelling for spelling, usual in SPELLINGS.items() if set(usual.split()) & set(chosen)]


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", known: list[tuple[str, str]] = KNOWN) -> DataFrame:
    """Licences whose known text is a whole document or one whole line of it: id, license, whole_text, lines.

    One row per document and licence: whether the entire text is the licence,
    and how many lines are. Documents without any have no row; neither have
    null and empty texts. Repeated rows with one id are counted together. The
    table of known digests is as long as ``known`` and is broadcast. Texts
    without any word that tells a known text get no digest.
    """
    texts = docs.sparkSession.createDataFrame(known, "license string, known_text string")
    texts = texts.select("license", canonical(F.col("known_text")).alias("form")).where("form is not null").distinct()
    digests = F.broadcast(texts.select("license", F.sha2("form", 256).alias("digest")))
    words = telling_words([r["form"] for r in texts.collect()])
    telling = lambda text: reduce(lambda found, word: found | F.lower(text).contains(word), words, F.lit(False))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    whole = source.where(telling(F.col("text"))).select("id", "text", F.lit(True).alias("whole"))
    lines = (whole.where(F.instr("text", "\n") > 0)
             .select("id", F.explode(F.filter(F.split("text", "\n"), telling)).alias("text"), F.lit(False).alias("whole")))
    found = whole.union(lines).withColumn("digest", F.sha2(canonical(F.col("text")), 256)).join(digests, "digest")
    return (found.groupBy("id", "license").agg(F.max("whole").alias("whole_text"), F.count_if(~F.col("whole")).alias("lines"))
            .withColumnRenamed("id", id_col))
