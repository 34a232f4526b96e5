"""Licence of every file in a tree: from its own text, else from the nearest licence file."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Short notices of common licences, as authors write them into files.
TEMPLATES = {
    "MIT": "Released under the MIT License.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "BSD-3-Clause": "Redistribution and use are permitted under the 3-Clause BSD License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
    "CC-BY-4.0": "Licensed under Creative Commons Attribution CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0.",
    "Proprietary": "All rights reserved.",
}
# Headers that licences ask for in each file, passages that grant rights, and titles.
HEADERS = [
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
     except in compliance with the License. You may obtain a copy of the License at
     http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
     distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
     either express or implied. See the License for the specific language governing permissions and limitations
     under the License."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
     the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
     associated documentation files (the "Software"), to deal in the Software without restriction, including without
     limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
     Software, and to permit persons to whom the Software is furnished to do so, subject to the following
     conditions:"""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
     hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", "MIT License"), ("ISC", "ISC License"), ("Apache-2.0", "Apache License Version 2.0"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("GPL-2.0", "GNU General Public License Version 2"),
    ("GPL-3.0", "GNU General Public License Version 3"), ("GPL-3.0", "GNU General Public License"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3"),
]
_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}
 General Public License as published by the Free Software Foundation, either version {1} of the License, or (at your
 option) any later version."""
_GNU_REST = """ This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even
 the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} General Public License for
 more details. You should have received a copy of the GNU {0} General Public License along with this program. If not,
 see <https://www.gnu.org/licenses/>."""
for _name, _kind, _version in [("GPL-2.0", "", "2"), ("GPL-3.0", "", "3"), ("LGPL-2.1", "Lesser", "2.1"), ("LGPL-3.0", "Lesser", "3")]:
    HEADERS += [(_name, text.format(_kind, _version)) for text in (_GNU_GRANT, _GNU_GRANT + _GNU_REST)]

_SPDX = r"SPDX-License-Identifier:[ \t]*\(?([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*)"
_COMMENT = r"^[ \t]*(#|//|/?\*|--|;|%|$)"
_MARKS = r"(?m)^[ \t]*(#+|//+|/?\*+/?|--+|;+|%+)"
_ENCLOSED = r"(?s)^\s*(?:/\*|<!--|\"\"\")(.*?)(?:\*/|-->|\"\"\")"
# Every standard header and licence text has one of these words.
_GRANT = r"(?i)licen[sc]|permission|copyright|redistribut|warrant"
_CUE = r"(?i)licen[sc]|rights reserved|redistribution|public domain"
_SENTENCE_END = r"\n|(?<=[.!?])[\x20\x09-\x0D]+"
_LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def _terms(text: F.Column) -> F.Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-]+(?=[^\p{L}\p{N}]|$)"), lambda t: t != "")


def licence_texts() -> list[tuple[str, str]]:
    """(licence, text) of the full texts, standard headers and titles that are known."""
    files = sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))
    return [(f.stem, f.read_text(encoding="utf-8")) for f in files] + HEADERS


def template_weights(spark, templates: list[tuple[str, str]]) -> DataFrame:
    """(template, licence, term, weight, rarity): unit-length TF-IDF vectors over the templates."""
    rows = [(i, *t) for i, t in enumerate(templates)]
    terms = spark.createDataFrame(rows, "template int, licence string, notice string").select(
        "template", "licence", F.explode(_terms(F.col("notice"))).alias("term")
    ).groupBy("template", "licence", "term").agg(F.count(F.lit(1)).alias("times"))
    rarity = F.log((1 + len(templates)) / F.count(F.lit(1)).over(Window.partitionBy("term")))
    raw = terms.withColumn("raw", F.col("times") * rarity)
    length = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy("template")))
    return raw.select("template", "licence", "term", (F.col("raw") / length).alias("weight"), rarity.alias("rarity"))


def licence_blocks(files: DataFrame) -> DataFrame:
    """(path, notice): whole licence files, whole opening comments, and paragraphs that may grant rights."""
    text = F.col("text")
    lines = F.split("text", "\n")
    last = F.array_position(F.transform(lines, lambda s: s.rlike(_COMMENT)), F.lit(False))
    opening = F.when(text.rlike(r"^\s*(/\*|<!--|\"\"\")"), F.regexp_extract("text", _ENCLOSED, 1)).when(
        text.rlike(r"^\s*(#|//|--|;|%)"),
        F.array_join(F.when(last == 0, lines).otherwise(F.slice(lines, 1, F.greatest(last - 1, F.lit(0)).cast("int"))), "\n"),
    )
    bare = F.regexp_replace("text", _MARKS, "")
    paragraphs = F.when(text.rlike(_GRANT), F.filter(F.split(bare, r"\n[ \t\r]*\n"), lambda p: p.rlike(_GRANT)))
    whole = F.when(F.col("path").rlike(_LICENCE_FILE), text)
    blocks = F.concat(F.array(whole, F.regexp_replace(opening, _MARKS, "")), F.coalesce(paragraphs, F.array().cast("array<string>")))
    return files.select("path", F.explode(F.array_distinct(F.array_compact(blocks))).alias("notice"))


def own_licences(files: DataFrame, templates: dict[str, str], least: float) -> DataFrame:
    """(path, licence, similarity): what the file's identifier says, else the closest template.

    A reservation of rights counts only where nothing is granted, as most licences start with one."""
    cues = F.filter(F.split("text", _SENTENCE_END), lambda s: s.rlike(_CUE))
    sentences = files.where(F.col("text").rlike(_CUE)).select("path", F.explode(F.array_distinct(cues)).alias("notice"))
    named = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"-only\b|-or-later\b|\+", "")
    found = (
        files.where(F.col("text").contains("SPDX-License-Identifier:")).select(
            "path", named.alias("licence"), F.lit(1.0).alias("similarity"), F.lit(2).alias("rank"))
        .where("licence != ''")
        .unionByName(closest(licence_blocks(files), licence_texts(), least).withColumn("rank", F.lit(1)))
        .unionByName(closest(sentences, list(templates.items()), least).withColumn(
            "rank", F.when(F.col("licence") == "Proprietary", 0).otherwise(1)))
    )
    best = F.max(F.struct("rank", "similarity", "licence")).alias("best")
    return found.groupBy("path").agg(best).select("path", "best.licence", "best.similarity", "best.rank")


def closest(notices: DataFrame, templates: list[tuple[str, str]], least: float) -> DataFrame:
    """(path, licence, similarity): the template closest to any notice (path, notice) of the file."""
    weights = template_weights(notices.sparkSession, templates)
    rarity = F.broadcast(weights.select("term", "rarity").distinct())
    # Texts are dealt out once, before they grow into terms; all later steps keep that partitioning.
    dealt = notices.select("path", F.xxhash64("notice").alias("notice"), F.col("notice").alias("words")).repartition("path", "notice")
    terms = dealt.select("path", "notice", F.explode(_terms(F.col("words"))).alias("term"))
    terms = terms.groupBy("path", "notice", "term").agg(F.count(F.lit(1)).alias("times"))
    # A term that no template has is as rare as can be.
    terms = terms.join(rarity, "term", "left").withColumn(
        "raw", F.col("times") * F.coalesce("rarity", F.log(F.lit(1.0 + len(templates))))
    ).drop("rarity")
    lengths = F.sqrt(F.sum(F.col("raw") * F.col("raw")))
    by_licence = terms.join(F.broadcast(weights), "term", "left").groupBy("path", "notice", "template", "licence").agg(
        F.sum(F.col("raw") * F.col("weight")).alias("dot")
    )
    norms = terms.groupBy("path", "notice").agg(lengths.alias("length"))
    close = by_licence.join(norms, ["path", "notice"]).withColumn("similarity", F.col("dot") / F.col("length"))
    best = F.max_by("licence", F.struct("similarity", "licence"))
    return close.where(F.col("similarity") >= least).groupBy("path").agg(
        best.alias("licence"), F.max("similarity").alias("similarity")
    )


def file_licences(files: DataFrame, templates: dict[str, str] | None = None, least: float = 0.7) -> DataFrame:
    """(path, licence, similarity, origin) for each path of ``files`` (path, text).

    An SPDX identifier names the licence outright. Otherwise whole licence files, opening comments
    and paragraphs are compared with licence texts and standard headers, and every sentence that may
    speak of a licence with ``templates``, by the cosine of TF-IDF vectors. A file without a notice of its own takes the licence of the
    nearest directory above it that holds a licence file (LICENSE, COPYING, NOTICE); ``origin`` is
    then that directory, and the file's own path otherwise. Where a directory has several licence
    files, the closest match counts. Files with no licence in reach have nulls, and so has the licence of
    files whose nearest LICENSE or COPYING file matches no template.

    Null and empty texts have no notice, rows without a path are left out, and rows that share a
    path count as one file."""
    own = own_licences(files.select("path", "text"), templates or TEMPLATES, least).checkpoint()
    paths = files.where("path is not null").select("path").distinct()
    paths = paths.withColumn("directory", F.regexp_replace("path", "/?[^/]*$", ""))
    # A licence file of unknown terms ends the search as well: what lies above does not hold below it.
    files_above = paths.where(F.col("path").rlike(_LICENCE_FILE)).join(own, "path", "left").where(
        F.col("licence").isNotNull() | ~F.col("path").rlike(r"(?i)notice[^/]*$")
    )
    order = F.struct(F.coalesce("rank", F.lit(-1)), "similarity", "licence")
    granted = files_above.groupBy(F.col("directory").alias("above")).agg(
        F.max_by(F.struct("licence", "similarity"), order).alias("grant")
    )
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Directories are resolved once each, however many files they hold.
    reach = (
        paths.select("directory").distinct().withColumn("above", F.explode(F.array_distinct(above)))
        .join(granted, "above").groupBy("directory")
        .agg(F.max_by(F.struct("grant", "above"), F.length("above")).alias("nearest"))
    )
    own = own.select("path", F.struct("licence", "similarity").alias("own"))
    found = paths.join(own, "path", "left").join(reach, "directory", "left")
    chosen = F.coalesce("own", "nearest.grant")
    origin = F.when(F.col("own").isNotNull(), F.col("path")).otherwise(F.col("nearest.above"))
    return found.select("path", chosen["licence"].alias("licence"), chosen["similarity"].alias("similarity"),
                        origin.alias("origin"))
