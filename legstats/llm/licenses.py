"""Which license covers each file of a source tree.

Passages with telling words of a known notice are compared with the notices by the
cosine of their TF-IDF vectors.  A file without a notice of its own takes the license of the
nearest directory above it that has a license file.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from legstats.llm.tables import stored

_APACHE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
    " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"
)
_APACHE_WARRANTY = (
    ' Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS'
    ' IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific'
    " language governing permissions and limitations under the License."
)
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
    ' documentation files (the "Software"), to deal in the Software without restriction'
)
_MIT_RIGHTS = (
    ", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
    " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_MIT_REST = (
    " The above copyright notice and this permission notice shall be included in all copies or substantial portions of the"
    ' Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO'
    " THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR"
    " COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,"
    " ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
)
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_NOTICE = ", provided that the above copyright notice and this permission notice appear in all copies."
_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
    " conditions are met:"
)
_BSD_CLAUSES = (
    " Redistributions of source code must retain the above copyright notice, this list of conditions and the following"
    " disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the"
    " following disclaimer in the documentation and/or other materials provided with the distribution."
)
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products"
    " derived from this software without specific prior written permission."
)
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following acknowledgement: This"
    " product includes software developed by the organization."
)
#: Licenses of the GNU project: identifier, name, version and the date in the title.
_GNU = [
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
]
_CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def _gnu_notices(name: str, version: str, date: str) -> list[str]:
    """Title, short notices and standard header of a GNU license, the header also with its further paragraphs."""
    published = f"under the terms of the {name} as published by the Free Software Foundation"
    header = (
        f"This program is free software: you can redistribute it and/or modify it {published}, either version {version} of the"
        " License, or (at your option) any later version."
    )
    warranty = (
        " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
        f" warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for more details."
        f" You should have received a copy of the {name} along with this program. If not, see http://www.gnu.org/licenses/."
    )
    return [
        f"{name} Version {version}, {date}",
        f"This work is licensed under the {name}, version {version}",
        f"This program is free software; you can redistribute it and/or modify it {published}; version {version} of the License.",
        header,
        header + warranty,
    ]


#: Notices of common licenses, by SPDX identifier: titles, standard headers and the
#: passages of the license texts that tell them apart.
NOTICES = [
    ("Apache-1.1", "The Apache Software License, Version 1.1"),
    ("Apache-2.0", "Licensed under the Apache License"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", _APACHE),
    ("Apache-2.0", _APACHE + _APACHE_WARRANTY),
    ("MIT", "The MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", _MIT),
    ("MIT", _MIT + _MIT_RIGHTS),
    ("MIT", _MIT + _MIT_RIGHTS + _MIT_REST),
    *((license_id, text) for license_id, *about in _GNU for text in _gnu_notices(*about)),
    ("ISC", "Released under the ISC License"),
    ("ISC", _ISC + _ISC_NOTICE),
    ("0BSD", _ISC + "."),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License"),
    ("BSD-2-Clause", _BSD),
    ("BSD-2-Clause", _BSD + _BSD_CLAUSES),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
    ("BSD-3-Clause", _BSD + _BSD_CLAUSES + _BSD_NAMES),
    ("BSD-4-Clause", _BSD + _BSD_CLAUSES + _BSD_ADVERTISING + _BSD_NAMES),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
     " distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    *((f"CC-{code}-4.0", f"Licensed under CC {code} 4.0") for code in _CREATIVE_COMMONS),
    *((f"CC-{code}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License")
      for code, name in _CREATIVE_COMMONS.items()),
    ("CC0-1.0", "Released into the public domain under the CC0 1.0 license"),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "Creative Commons CC0 1.0 Universal"),
]
NOTICES += [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in NOTICES})]
#: Notices that count only in a file without any of the above, the first ones before the last.
WEAK_NOTICES = [
    [("GPL-1.0-or-later", "Licensed under the GNU General Public License"),
     ("LGPL-2.0-or-later", "Licensed under the GNU Lesser General Public License")],
    [("LicenseRef-Proprietary", "All rights reserved")],
]
#: Clauses that, in a sentence or paragraph of their own, turn a license into another one.
CLAUSES = [("BSD-3-Clause", _BSD_NAMES), ("BSD-4-Clause", _BSD_ADVERTISING)]
CLAUSES_CHANGE = ("BSD-2-Clause", "BSD-3-Clause")
#: Least cosine of a notice.
SIMILAR = 0.75
#: Names of files that speak for their whole directory.
LICENSE_FILES = r"(?i)^(?:licen[cs]e|copying|notice)(?:[.-][\w.-]*)?$"

_TERM = r"[a-z0-9]+(?:\.[0-9]+)*"
#: Spellings of a version, and what is left of them: "GPLv2", "v. 2.0" and "version 2" all have the term "2".
_VERSIONS = [(r"v\.?\s*(?=[0-9])", " "), (r"(?<=[0-9])\.0(?!\.?[0-9])", "")]
#: Words of ordinary texts; they don't show that a passage may be a notice.
_COMMON = set(
    "above action advertising agreed along also applicable arising associated authors basis charge claim code conditions connection"
    " contents contract contributors damages deal dealings derived details developed display documentation domain either even event"
    " except express features february file files fitness following form forms found foundation free from furnished general governed"
    " governing granted have holder holders hope http included includes including international into january june kind language later"
    " library limited list materials mentioning more must name names neither notice november obtain obtaining option organization"
    " other otherwise particular person persons portions prior product products program promote provided public publish published"
    " purpose received released required retain rights sell shall should software source specific style subject substantial terms"
    " that this under unless used useful version whether whom will with without work writing written your".split()
)


def _terms(text: str) -> list[str]:
    text = text.lower()
    for spelling, plain in _VERSIONS:
        text = re.sub(spelling, plain, text)
    return re.findall(_TERM, text)


def _weights() -> tuple[dict[str, float], float, list[tuple], str]:
    """What the notices are compared by.

    Inverse document frequencies of their terms; that of other terms; ``(notice,
    license, rank, needs, term, share, needed)`` of the notices as unit vectors; and
    a pattern that every passage similar to a notice has.  A passage needs the parts
    of the license's identifier that the notice has, such as its version.
    """
    ranks = [CLAUSES, NOTICES, *WEAK_NOTICES]
    known = [(license_id, rank, Counter(_terms(text))) for rank, group in enumerate(ranks) for license_id, text in group]
    found = Counter(term for *_, terms in known for term in terms)
    idf = {term: 1 + math.log((1 + len(known)) / (1 + n)) for term, n in found.items()}
    rows: list[tuple] = []
    telling: set[str] = set()
    for at, (license_id, rank, terms) in enumerate(known):
        length = math.sqrt(sum((n * idf[term]) ** 2 for term, n in terms.items()))
        shares = {term: n * idf[term] / length for term, n in terms.items()}
        needed = set(_terms(license_id)) & set(terms) if rank else set()
        rows += [(at, license_id, rank, len(needed), term, share, term in needed) for term, share in shares.items()]
        # What is left of a notice without its telling terms is too short to be similar, or only common words.
        rest = 1.0
        rare = [term for term in shares if term not in _COMMON and len(term) > 3 and term.isalpha()]
        for term in sorted(rare, key=lambda t: (t not in telling, -shares[t], t)):
            if rest < SIMILAR**2 - 1e-6:
                break
            telling.add(term)
            rest -= shares[term] ** 2
    telling = {term for term in telling if not any(term != t and term.startswith(t) for t in telling)}
    return idf, 1 + math.log(1 + len(known)), rows, rf"(?i)\b(?:{'|'.join(sorted(telling))})"


def _passages(text: Column, telling: str) -> Column:
    """Lines, sentences and paragraphs that may be notices, without comment signs."""
    plain = F.regexp_replace(text, r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|<!--)[ \t]?", "")
    parts = F.concat(*(F.split(plain, end) for end in (r"\r?\n", r"\.\s+|\r?\n\s*\n", r"\r?\n\s*\n")))
    return F.array_distinct(F.filter(parts, lambda part: part.rlike(telling)))


def notices(files: DataFrame) -> DataFrame:
    """``(path, license, score)`` of the files (``path``, ``text``) that have a
    notice: the most similar one, ties by license name."""
    idf, other, rows, telling = _weights()
    known = files.sparkSession.createDataFrame(
        rows, "notice int, license string, rank int, needs int, term string, share double, needed boolean"
    )
    rarity = F.create_map(*(F.lit(x) for pair in idf.items() for x in pair))
    speaking = files.where(F.col("text").rlike(telling))
    plain = F.lower("passage")
    for spelling, short in _VERSIONS:
        plain = F.regexp_replace(plain, spelling, short)
    passages = speaking.select("path", F.posexplode(_passages(F.col("text"), telling)).alias("place", "passage")).select(
        "path", "place", F.explode(F.regexp_extract_all(plain, F.lit(f"({_TERM})"))).alias("term")
    )
    counted = passages.groupBy("path", "place", "term").count()
    weighed = counted.withColumn("weight", F.col("count") * F.coalesce(rarity[F.col("term")], F.lit(other)))
    # A passage's length needs all its terms, its products only the known ones.
    whole = weighed.groupBy("path", "place").agg(
        F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"),
        F.collect_list(F.when(rarity[F.col("term")].isNotNull(), F.struct("term", "weight"))).alias("terms"),
    )
    products = (
        whole.select("path", "place", "length", F.inline("terms"))
        .join(F.broadcast(known), "term")
        .groupBy("path", "place", "length", "notice", "license", "rank", "needs")
        .agg(F.sum(F.col("weight") * F.col("share")).alias("product"), F.count_if("needed").alias("has"))
        .where(F.col("has") == F.col("needs"))
    )
    is_clause = F.col("rank") == 0
    best = F.min(F.when(~is_clause, F.struct("rank", (-F.col("score")).alias("distance"), "license")))
    changed = F.col("best.license").isin(*CLAUSES_CHANGE) & F.col("clause").isNotNull()
    return (
        products.withColumn("score", F.round(F.col("product") / F.col("length"), 9))
        .where(F.col("score") >= SIMILAR)
        .groupBy("path")
        .agg(best.alias("best"), F.max(F.when(is_clause, F.col("license"))).alias("clause"))
        .where(F.col("best").isNotNull())
        .select(
            "path",
            F.when(changed, F.greatest("clause", "best.license")).otherwise(F.col("best.license")).alias("license"),
            (-F.col("best.distance")).alias("score"),
        )
    )


def _directory(path: Column) -> Column:
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licenses(files: DataFrame) -> DataFrame:
    """``(path, license, score, stated_in)`` for every different path of ``files``.

    ``stated_in`` is the path of the file with the notice: the file itself, or the
    license file of the nearest directory above it; of several license files in a
    directory the most similar one counts, ties by path.  Without either, the last
    three columns are null.  A null text has no notice; rows without a path are
    left out.  Other columns are ignored.
    """
    files = files.where(F.col("path").isNotNull())
    stated = stored(notices(files.select("path", "text")), "license_notices")
    name = F.regexp_extract("path", r"[^/]*$", 0)
    by_directory = (
        stated.where(name.rlike(LICENSE_FILES))
        .groupBy(_directory(F.col("path")).alias("directory"))
        .agg(F.min(F.struct((-F.col("score")).alias("distance"), "path", "license")).alias("best"))
        .select("directory", "best.license", (-F.col("best.distance")).alias("score"), F.col("best.path").alias("stated_in"))
    )
    paths = files.select("path").distinct()
    silent = paths.join(stated, "path", "left_anti")
    steps = F.split(_directory(F.col("path")), "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    inherited = (
        silent.select("path", F.explode(F.array_distinct(above)).alias("directory"))
        .join(by_directory, "directory")
        .groupBy("path")
        .agg(F.max_by(F.struct("license", "score", "stated_in"), F.length("directory")).alias("near"))
        .select("path", "near.*")
    )
    found = stated.select("path", "license", "score", F.col("path").alias("stated_in")).unionByName(inherited)
    return paths.join(found, "path", "left")
