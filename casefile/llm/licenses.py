"""License scans over trees of files.

An SPDX identifier names a file's license. Otherwise whole license files and header comments are
compared with full license texts and standard headers, and single notices with short ones, by the
cosine of sparse TF-IDF vectors. Files without a license of their own inherit that of the nearest
directory above them that holds a license file.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casefile.llm.rows import small, stored

# Short notices as their authors ask users to write them, by SPDX identifier.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Use of this source code is governed by a BSD style license "
                    "Redistribution and use in source and binary forms are permitted",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution license CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial",
    "CC-BY-NC-ND-4.0": "Licensed under CC BY-NC-ND 4.0 Creative Commons Attribution NonCommercial "
                       "NoDerivatives",
    "CC-BY-NC-SA-4.0": "Licensed under CC BY-NC-SA 4.0 Creative Commons Attribution NonCommercial "
                       "ShareAlike",
    "CC-BY-ND-4.0": "Licensed under CC BY-ND 4.0 Creative Commons Attribution NoDerivatives",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0 Creative Commons Attribution ShareAlike",
    "EPL-1.0": "Made available under the terms of the Eclipse Public License, Version 1.0",
    "EPL-2.0": "Made available under the terms of the Eclipse Public License, Version 2.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Licensed under the ISC License",
    "LGPL-2.1": "This library is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License Permission is hereby granted, free of charge",
    "MPL-1.1": "This source code form is subject to the terms of the Mozilla Public License 1.1",
    "MPL-2.0": "This source code form is subject to the terms of the Mozilla Public License 2.0",
}
# Words that name a license or a variant of it. A short notice and its template must have the same
# ones, and a version that the notice gives must be the template's.
NAMING = ("affero", "apache", "boost", "bsd", "eclipse", "isc", "lesser", "mozilla", "nc", "nd", "sa")
SAME_WORD = {"noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa",
             "agpl": "affero", "lgpl": "lesser", "mpl": "mozilla", "epl": "eclipse"}
VERSION = r"(?i)(?:v|version|license|licence|gpl|mpl|epl|by|nc|nd|sa)[ ,.v-]*(\d(?:\.\d)?)(?![\d.]*\d)"

# Headers that license authors ask for in every source file.
FREE = ("This program is free software: you can redistribute it and/or modify it under the terms of "
        "the GNU {0} as published by the Free Software Foundation, either version {1} of the License, "
        "or (at your option) any later version. This program is distributed in the hope that it will "
        "be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or "
        "FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. You should have received "
        "a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
HEADERS = {
    "AGPL-3.0": FREE.format("Affero General Public License", "3"),
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
                  "file except in compliance with the License. You may obtain a copy of the License at "
                  "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or "
                  "agreed to in writing, software distributed under the License is distributed on an "
                  '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or '
                  "implied. See the License for the specific language governing permissions and "
                  "limitations under the License.",
    "GPL-2.0": FREE.format("General Public License", "2"),
    "GPL-3.0": FREE.format("General Public License", "3"),
    "LGPL-2.1": FREE.format("Lesser General Public License", "2.1"),
    "LGPL-3.0": FREE.format("Lesser General Public License", "3"),
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a "
               "copy of the MPL was not distributed with this file, You can obtain one at "
               "https://mozilla.org/MPL/2.0/.",
}
TEXTS = Path(__file__).with_name("license_texts")
SPDX = (r"SPDX-License-Identifier:[ \t]*(\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?"
        r"(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(?[A-Za-z0-9][A-Za-z0-9.+-]*\)?)*)")
NOTICE = r"(?i)\b(?:licen[sc]ed?|licen[sc]es|copyright|spdx|permission is hereby)\b"
LICENSE_FILE = r"(?i)^(?:licen[sc]e|copying|notice)(?:[-._].*)?$"
TERM = r"[a-z0-9]+(?:\.[0-9]+)?"
MIN_COSINE = 0.45
# Long texts share more words by chance: other licenses and prose reach 0.67.
MIN_TEXT_COSINE = 0.75

SENTENCE_END = r"\n|(?<=[.!?;])\s+"
COMMENT_LINE = r"^\s*(?:$|#|//|/?\*|--|;|%|<!--)"
# A notice inside a long sentence: its keyword with up to 12 words on either side, or 8 after it.
KEYWORD = NOTICE.replace("(?i)", "(?i:") + ")"
AROUND_NOTICE = (rf"((?:\S+\s+){{0,12}}?\S*?{KEYWORD}\S*(?:\s+\S+){{0,12}})",
                 rf"({KEYWORD}\S*(?:\s+\S+){{0,8}})")


def _terms(notice: Column) -> Column:
    return F.regexp_extract_all(F.lower(notice), F.lit(f"({TERM})"), F.lit(1))


def naming(notice: Column) -> Column:
    """Struct of the ``words`` in a notice that name a license or variant, and its ``version``."""
    known = F.create_map(*[F.lit(x) for pair in SAME_WORD.items() for x in pair])
    words = F.transform(_terms(notice), lambda t: F.coalesce(known[t], t))
    return F.struct(
        F.array_sort(F.array_intersect(words, F.array(*map(F.lit, NAMING)))).alias("words"),
        F.nullif(F.regexp_replace(F.regexp_extract(notice, VERSION, 1), r"\.0$", ""), F.lit(""))
        .alias("version"))


def header(text: Column) -> Column:
    """The comment that a text begins with, or an empty text."""
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(COMMENT_LINE)), True)
    return F.when(text.rlike(r"^\s*/\*"), F.substring_index(text, "*/", 1)).when(
        text.rlike(r"^\s*<!--"), F.substring_index(text, "-->", 1)).when(
        code == 0, text).otherwise(F.array_join(F.slice(lines, 1, F.greatest(
            code - 1, F.lit(0)).cast("int")), "\n"))


def passages(name: Column, text: Column) -> Column:
    """What may hold a file's license, as distinct (whole, notice): the whole of a license file or
    else its header comment, and each sentence that speaks of a license or copyright."""
    sentences = F.filter(F.split(text, SENTENCE_END), lambda x: x.rlike(NOTICE))
    short = F.flatten(F.transform(sentences, lambda x: F.concat(*[
        F.regexp_extract_all(x, F.lit(around), F.lit(1)) for around in AROUND_NOTICE])))
    long = F.when(F.coalesce(name.rlike(LICENSE_FILE), F.lit(False)), text).otherwise(header(text))

    def marked(notices: Column, whole: bool) -> Column:
        return F.transform(F.filter(notices, lambda x: x != ""), lambda x: F.struct(
            F.lit(whole).alias("whole"), x.alias("notice")))

    found = F.array_distinct(F.concat(marked(F.array(long), True), marked(short, False)))
    return F.when(text.rlike(NOTICE), found).otherwise(F.slice(found, 1, 0))


def match_templates(notices: DataFrame, templates: DataFrame, least: float,
                    named: bool) -> DataFrame:
    """(id, license, cosine): the template nearest to each of the ``notices`` (id, notice), if any reaches
    ``least``. Equal cosines go to the first identifier. With ``named``, templates that name another
    license, variant or version than the notice are out."""
    def weights(rows: DataFrame, key: str, idf: DataFrame) -> DataFrame:
        counted = rows.groupBy(key, "term").agg((1 + F.log(F.count(F.lit(1)))).alias("tf"))
        weighed = counted.join(idf, "term").withColumn("w", F.col("tf") * F.col("idf"))
        norms = weighed.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
        return weighed.join(norms, key).select(key, "term", (F.col("w") / F.col("norm")).alias("w"))

    templates = templates.withColumn("license", F.struct("license", F.xxhash64("notice").alias("text")))
    in_notices = notices.select("id", F.explode(_terms(F.col("notice"))).alias("term"))
    in_templates = templates.select("license", F.explode(_terms(F.col("notice"))).alias("term"))
    total = templates.count()
    seen = in_templates.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    # Words of no template are as rare as can be: they lower every cosine alike.
    idf = in_notices.select("term").union(in_templates.select("term")).distinct().join(
        seen, "term", "left").select("term", F.log(
            1 + total / F.greatest(F.coalesce("n", F.lit(1)), F.lit(1))).alias("idf"))
    of_templates = weights(in_templates, "license", idf).withColumnRenamed("w", "v")
    cosines = weights(in_notices, "id", idf).join(of_templates, "term").groupBy(
        "id", "license").agg(F.round(F.sum(F.col("w") * F.col("v")), 6).alias("cosine"))
    if named:
        own = notices.select("id", naming(F.col("notice")).alias("own"))
        theirs = templates.select("license", naming(F.col("notice")).alias("theirs"))
        # A few dozen templates.
        cosines = cosines.filter(F.col("cosine") >= least).join(own, "id").join(
            F.broadcast(theirs), "license").filter(
            (F.col("own.words") == F.col("theirs.words")) & F.coalesce(
                F.col("own.version") == F.col("theirs.version"), F.lit(True)))
    best = F.max(F.struct("cosine", F.transform(
        F.split("license.license", ""), lambda c: -F.ascii(c)).alias("first"), "license"))
    return cosines.filter(F.col("cosine") >= least).groupBy("id").agg(
        best.alias("best")).select("id", "best.license.license", "best.cosine")


def directories_above(path: Column) -> Column:
    """The file's directory and every one above it, nearest first; '' is the root."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.size(parts) - 1, F.lit(0), F.lit(-1)),
                       lambda n: F.array_join(F.slice(parts, 1, n), "/"))


def scan_licenses(files: DataFrame, templates: DataFrame) -> DataFrame:
    """path, license, cosine and ``inherited_from`` (a directory, or null) of every file.

    ``files`` has (path, text), ``templates`` (license, notice, whole), where ``whole`` tells full
    texts and headers from short notices. An SPDX expression counts as it is written, and a whole
    text before a short notice. A directory with several license
    files takes the best match. Files without a license of their own or above them get null, as
    do null texts and paths with nothing above them. Repeated rows get equal results.
    """
    name = F.element_at(F.split("path", "/"), -1)
    text = F.coalesce("text", F.lit(""))
    scanned = stored(files.select("path", F.regexp_extract(text, SPDX, 1).alias("spdx"),
                                  passages(name, text).alias("passages")), "notices")
    key = F.xxhash64("passages")
    some = scanned.filter(F.size("passages") > 0)
    # Each text moves once, to meet its copies; from there on its hash stands for it.
    notices = stored(some.select(F.explode("passages").alias("p")).select(
        F.xxhash64("p").alias("id"), "p.*").dropDuplicates(["id"]), "passages")
    matched = [match_templates(
        notices.filter(F.col("whole") == whole), templates.filter(F.col("whole") == whole),
        least, named=not whole).withColumn("whole", F.lit(whole))
        for whole, least in ((True, MIN_TEXT_COSINE), (False, MIN_COSINE))]
    found = stored(matched[0].unionByName(matched[1]), "found")
    each = some.select(key.alias("of_passages"), F.transform(
        "passages", lambda p: F.xxhash64(p)).alias("ids")).distinct().select(
        "of_passages", F.explode("ids").alias("id"))
    matches = stored(each.join(small(found, found.count()), "id").groupBy("of_passages").agg(
        F.max(F.struct("whole", "cosine", "license")).alias("best")).select(
        "of_passages", "best.license", "best.cosine"), "matches")
    # Most files share a few notices or have none, so the matches go to the files.
    declared = F.col("spdx") != ""
    own = stored(scanned.join(small(matches, matches.count()), key == F.col("of_passages"), "left")
                 .select("path", F.when(declared, F.col("spdx")).otherwise(F.col("license")).alias(
                     "license"), F.when(declared, 1.0).otherwise(F.col("cosine")).alias("cosine")),
                 "own")
    folder = F.get(directories_above(F.col("path")), 0)
    licensed = own.filter(F.col("license").isNotNull() & name.rlike(LICENSE_FILE)).groupBy(
        folder.alias("above")).agg(F.max(F.struct("cosine", "license")).alias("held"))
    # Ancestors are joined once for each directory, not for each file in it.
    nearest = own.select(folder.alias("folder")).filter("folder is not null").distinct().select(
        "folder", F.posexplode(directories_above(F.concat("folder", F.lit("/x")))).alias(
            "distance", "above")).join(licensed, "above").groupBy("folder").agg(
        F.min(F.struct("distance", "above", "held")).alias("nearest"))
    joined = own.withColumn("of", folder).join(nearest, F.col("of") == F.col("folder"), "left")
    inherits = F.col("license").isNull()
    return joined.select(
        "path", F.coalesce("license", "nearest.held.license").alias("license"),
        F.coalesce("cosine", "nearest.held.cosine").alias("cosine"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"))


def known_templates(spark: SparkSession) -> DataFrame:
    """Short notices, standard headers and full texts as (license, notice, whole)."""
    texts = [(file.stem, file.read_text(encoding="utf-8")) for file in sorted(TEXTS.glob("*.txt"))]
    return spark.createDataFrame(
        [(*item, False) for item in sorted(TEMPLATES.items())]
        + [(*item, True) for item in [*sorted(HEADERS.items()), *texts]],
        "license string, notice string, whole boolean")
