"""Licences of files: by what their headers say, else by their folder.

Texts are compared with templates by the cosine of sparse TF-IDF vectors: passages
around a licence word with short statements, by words; and whole header blocks and
licence texts with the standard ones, by pairs of words. An SPDX identifier is taken
as it is. A file without a licence of its own takes that of the nearest
folder above it which holds a licence file, found by joins on folder paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickvault.llm.common import written

#: Opening or reference phrases of common licences, by SPDX identifier.
TEMPLATES = (
    ("Apache-2.0", "licensed under the apache license, version 2.0"),
    ("Apache-2.0", "apache license version 2.0, january 2004"),
    ("BSD-2-Clause", "released under the bsd 2-clause simplified license"),
    ("BSD-3-Clause", "released under the bsd 3-clause new or revised license"),
    ("CC-BY-4.0", "licensed under cc by 4.0 creative commons attribution"),
    ("CC-BY-NC-4.0", "licensed under cc by-nc 4.0"),
    ("CC-BY-NC-4.0", "licensed under creative commons attribution-noncommercial 4.0"),
    ("CC-BY-SA-4.0", "licensed under cc by-sa 4.0"),
    ("CC0-1.0", "dedicated to the public domain under the cc0 1.0 license"),
    ("GPL-2.0", "licensed under the gnu general public license, version 2"),
    ("GPL-3.0", "licensed under the gnu general public license, version 3"),
    ("GPL-3.0", "this work is licensed under the gnu general public license, version 3"),
    ("ISC", "released under the isc license"),
    ("LGPL-3.0", "licensed under the gnu lesser general public license, version 3"),
    ("MIT", "released under the mit license"),
    ("MPL-2.0", "subject to the terms of the mozilla public license, v. 2.0"),
)
_GNU = ("this program is free software: you can redistribute it and/or modify it under the terms of the gnu {0}general public "
        "license as published by the free software foundation, either version {1} of the license, or (at your option) any later "
        "version. this program is distributed in the hope that it will be useful, but without any warranty; without even the "
        "implied warranty of merchantability or fitness for a particular purpose. see the gnu {0}general public license for more "
        "details. you should have received a copy of the gnu {0}general public license along with this program.")
_GNU_TITLE = ("gnu {0}general public license version {1} copyright (c) free software foundation, inc. everyone is permitted to copy "
              "and distribute verbatim copies of this license document, but changing it is not allowed.")
_BSD = ("redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met: 1. redistributions of source code must retain the above copyright notice, this list of conditions and "
        "the following disclaimer. 2. redistributions in binary form must reproduce the above copyright notice, this list of "
        "conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. {} this "
        "software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but "
        "not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. in no event "
        "shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or "
        "consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or "
        "profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or "
        "tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the "
        "possibility of such damage.")
_CC = ("creative commons {0} 4.0 international public license by exercising the licensed rights (defined below), you accept and agree "
       "to be bound by the terms and conditions of this creative commons {0} 4.0 international public license (\"public license\"). to "
       "the extent this public license may be interpreted as a contract, you are granted the licensed rights in consideration of "
       "your acceptance of these terms and conditions")
#: Standard notices, short licences in full, and how long ones begin.
TEXTS = (
    ("Apache-2.0", "licensed under the apache license, version 2.0 (the \"license\"); you may not use this file except in compliance with "
     "the license. you may obtain a copy of the license at http://www.apache.org/licenses/license-2.0 unless required by applicable law "
     "or agreed to in writing, software distributed under the license is distributed on an \"as is\" basis, without warranties or "
     "conditions of any kind, either express or implied. see the license for the specific language governing permissions and "
     "limitations under the license."),
    ("Apache-2.0", "apache license version 2.0, january 2004 http://www.apache.org/licenses/ terms and conditions for use, reproduction, "
     "and distribution 1. definitions. \"license\" shall mean the terms and conditions for use, reproduction, and distribution as defined "
     "by sections 1 through 9 of this document."),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("3. neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                                 "promote products derived from this software without specific prior written permission.")),
    ("CC-BY-4.0", _CC.format("attribution")),
    ("CC-BY-NC-4.0", _CC.format("attribution-noncommercial")),
    ("CC-BY-SA-4.0", _CC.format("attribution-sharealike")),
    ("GPL-2.0", _GNU.format("", "2")),
    ("GPL-2.0", _GNU_TITLE.format("", "2, june 1991")),
    ("GPL-3.0", _GNU.format("", "3")),
    ("GPL-3.0", _GNU_TITLE.format("", "3, 29 june 2007")),
    ("ISC", "permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
     "provided that the above copyright notice and this permission notice appear in all copies. the software is provided \"as is\" and "
     "the author disclaims all warranties with regard to this software including all implied warranties of merchantability and "
     "fitness. in no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages "
     "whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, "
     "arising out of or in connection with the use or performance of this software."),
    ("LGPL-3.0", _GNU.format("lesser ", "3")),
    ("LGPL-3.0", _GNU_TITLE.format("lesser ", "3, 29 june 2007")),
    ("MIT", "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
     "files (the \"software\"), to deal in the software without restriction, including without limitation the rights to use, copy, "
     "modify, merge, publish, distribute, sublicense, and/or sell copies of the software, and to permit persons to whom the software is "
     "furnished to do so, subject to the following conditions: the above copyright notice and this permission notice shall be included "
     "in all copies or substantial portions of the software. the software is provided \"as is\", without warranty of any kind, express "
     "or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and "
     "noninfringement. in no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether "
     "in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other "
     "dealings in the software."),
    ("MPL-2.0", "this source code form is subject to the terms of the mozilla public license, v. 2.0. if a copy of the mpl was not "
     "distributed with this file, you can obtain one at https://mozilla.org/mpl/2.0/."),
    ("MPL-2.0", "mozilla public license version 2.0 1. definitions 1.1. \"contributor\" means each individual or legal entity that creates, "
     "contributes to the creation of, or owns covered software."),
)
LEAST_COSINE = 0.6
#: Files that state the licence of their folder, whatever their extension.
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-][^/]*)?$"
#: A licence word with up to eight words before it and after it, on one line.
#: Wrapped statements are looked for in the text with its lines joined.
_PASSAGE = r"(?i)(?:[^\s]+[ \t]+){0,8}[^\s]*licen[cs]e[^\s]*(?:[ \t]+[^\s]+){0,8}"
_TERM = r"[a-z0-9]+(?:[.-][a-z0-9]+)*"

#: A line break with the comment marks and white space around it.
_BREAK = r"[ \t]*\r?\n[ \t]*(?:(?:[#*;%>|!]+|//+[!*]?|/\*+|--+)(?=\s|$)[ \t]*)?"
#: Words that standard notices and licences begin with or soon have.
_LEGAL = r"licen[cs]e|redistribut|permission"
#: Blocks begin every so many words and hold the longest of TEXTS.
_STRIDE, _BLOCK = 40, 320
_NAME = r"[A-Za-z0-9.]+(?:-[A-Za-z0-9.]+)*\+?"
_SPDX = rf"(?i:spdx-licen[cs]e-identifier):[ \t]*(\(*{_NAME}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{_NAME}\)*)*)"


def _words(text: str) -> list[str]:
    return re.findall(_TERM, text)


def _word_pairs(text: str) -> list[str]:
    """Each pair once, so that common ones in code or prose weigh little."""
    words = _words(text)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def _template_terms(texts, split) -> tuple[dict[str, float], list[tuple[str, str, int, float]]]:
    """Inverse document frequencies, and (term, licence, template, unit weight)."""
    counts = [Counter(split(text)) for _, text in texts]
    found = Counter(t for c in counts for t in c)
    idf = {t: math.log((1 + len(counts)) / n) for t, n in found.items()}
    rows = []
    for i, ((licence, _), own) in enumerate(zip(texts, counts)):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in own.items()))
        rows += [(t, licence, i, n * idf[t] / norm) for t, n in own.items()]
    return idf, rows


def _cosines(terms: DataFrame, texts, split) -> DataFrame:
    """(path, licence, cosine) of each passage of ``terms`` (path, passage, term)
    with each of ``texts`` that it shares a term with. Terms that no template has
    are ignored, so prose around a header does not hide it."""
    idf, rows = _template_terms(texts, split)
    spark = terms.sparkSession
    # A few thousand rows at most, fixed by the templates.
    templates = F.broadcast(spark.createDataFrame(rows, "term string, licence string, template int, weight double"))
    weights = F.broadcast(spark.createDataFrame(list(idf.items()), "term string, idf double"))
    terms = terms.join(weights, "term").groupBy("path", "passage", "term").agg((F.count("*") * F.first("idf")).alias("tfidf"))
    norms = F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf")).over(_window("path", "passage")))
    return (terms.withColumn("norm", norms).join(templates, "term")
            .groupBy("path", "passage", "template", "licence")
            .agg(F.sum(F.col("tfidf") * F.col("weight") / F.col("norm")).alias("cosine"))
            .select("path", "licence", "cosine"))


def stated_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """(path, licence, cosine) of each of ``files`` (path, text) that states a
    licence anywhere in its text: its SPDX identifier (as a cosine of 1), else that
    of the most similar standard text, else of the most similar short statement;
    the first by name on a tie."""
    legal = (files.where(F.col("path").isNotNull() & F.lower("text").rlike(_LEGAL))
             .select("path", "text",
                     F.regexp_replace(F.regexp_replace("text", "(?<=[A-Za-z]-)" + _BREAK, ""), _BREAK, " ").alias("joined")))
    named = legal.where(F.lower("text").rlike("licen[cs]e"))
    said = F.array_distinct(F.concat(*(F.regexp_extract_all(c, F.lit(_PASSAGE), F.lit(0)) for c in ("text", "joined"))))
    passages = named.select("path", F.posexplode(said).alias("passage", "said"))
    short = passages.select("path", "passage", F.explode(F.regexp_extract_all(F.lower("said"), F.lit(_TERM), F.lit(0))).alias("term"))
    # Blocks around legal words, from one stride before them.
    words = legal.select("path", F.regexp_extract_all(F.lower("joined"), F.lit(_TERM), F.lit(0)).alias("words"))
    places = F.transform("words", lambda w, i: F.when(w.rlike(_LEGAL), F.floor(i / _STRIDE).cast("int")))
    blocks = (words.select("path", "words", F.explode(F.array_distinct(F.array_compact(places))).alias("passage"))
              .select("path", "passage", F.slice("words", F.greatest(F.lit(1), (F.col("passage") - 1) * _STRIDE + 1), F.lit(_BLOCK)).alias("words")))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.lit(_BLOCK)), lambda a, b: F.concat(a, F.lit(" "), b))
    long = blocks.select("path", "passage", F.explode(F.array_distinct(pairs)).alias("term"))
    # "GPL-3.0-or-later" and "GPL-3.0-only" name the same licence text.
    identifier = F.regexp_replace(F.regexp_extract("text", _SPDX, 1), r"(?:-only|-or-later|\+)(?=[\s)]|$)", "")
    spdx = named.select("path", identifier.alias("licence"), F.lit(1.0).alias("cosine")).where("licence != ''")
    # A short passage may be cut from a notice and lack its version, so it counts last.
    found = [spdx, _cosines(long, TEXTS, _word_pairs), _cosines(short, TEMPLATES, _words)]
    cosines = reduce(DataFrame.union, (f.withColumn("rank", F.lit(i)) for i, f in enumerate(found)))
    return (cosines.where(F.col("cosine") >= least)
            .withColumn("cosine", F.round("cosine", 9))
            .groupBy("path").agg(F.min(F.struct("rank", (-F.col("cosine")).alias("c"), "licence")).alias("best"))
            .select("path", F.col("best.licence").alias("licence"), (-F.col("best.c")).alias("cosine")))


def _window(*keys):
    from pyspark.sql import Window

    return Window.partitionBy(*keys)


def folder(path: Column) -> Column:
    """The folder of a path; "" at the top."""
    return F.regexp_replace(path, "/?[^/]*$", "")


def file_licences(files: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """``files`` (path, text, ...) without the text, with licence, cosine (of its
    own statement, else null) and licence_from: the path of the file that states
    the licence, itself or a licence file above it. Null where there is none.

    Null texts state nothing and null paths inherit nothing. Of several licence
    files in one folder, the first by name counts."""
    own = [c for c in files.columns if c not in ("text", "licence", "cosine", "licence_from")]
    stated = written(stated_licences(files, least))
    by_folder = (stated.where(F.regexp_extract("path", "[^/]*$", 0).rlike(LICENCE_FILES))
                 .groupBy(folder(F.col("path")).alias("above"))
                 .agg(F.min(F.struct("path", "licence")).alias("given")))
    # Folders are few against files: each finds its nearest licence once.
    folders = files.where("path is not null").select(folder(F.col("path")).alias("folder")).distinct()
    parts = F.split("folder", "/")
    above = F.concat(F.array(F.lit("")), F.transform(F.sequence(F.lit(1), F.size(parts)),
                                                   lambda n: F.array_join(F.slice(parts, 1, n), "/")))
    nearest = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(by_folder, "above")
               .groupBy("folder").agg(F.max_by("given", F.length("above")).alias("given")))
    return (files.select(*own, folder(F.col("path")).alias("folder"))
            .join(stated, "path", "left").join(nearest, "folder", "left")
            .select(*own, F.coalesce("licence", "given.licence").alias("licence"), "cosine",
                    F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("given.path")).alias("licence_from")))
