"""Which licence covers each file: by its own notice, or by the nearest licence file above it.

Whole licence files, the comment at the head of each file and single lines are compared by TF-IDF cosine over words
with whole licence texts, standard headers and short notices.  Words weigh by their rarity among these templates, so
a result doesn't depend on the other files.  Equal passages are compared once, however many files have them.  Files
without a notice take the licence of the closest directory on their path that has a licence file.  Everything on
files is a join, a grouping or a column expression.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from functools import cache
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from premia.llm.stored import stored

#: Short notices by which the licences are usually named.
TEMPLATES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-2-Clause": "Released under the BSD 2-Clause License",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license",
    "BSL-1.0": "Distributed under the Boost Software License, Version 1.0",
    "CC-BY-4.0": "Licensed under Creative Commons Attribution 4.0, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under Creative Commons Attribution NonCommercial 4.0, CC BY-NC 4.0",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "ISC": "Released under the ISC License",
    "LGPL-2.1": "This work is licensed under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This file is subject to the terms of the Mozilla Public License, version 2.0",
}
_GNU = """{0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by
the Free Software Foundation, either version {2} of the License, or (at your option) any later version.
{0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the GNU {1} for more details.
You should have received a copy of the GNU {1} along with this program.  If not, see <https://www.gnu.org/licenses/>."""
#: Standard headers of source files.
HEADERS = {
    "AGPL-3.0": _GNU.format("This program", "Affero General Public License", "3"),
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License.  You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.  See the License for the
specific language governing permissions and limitations under the License.""",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    "GPL-2.0": _GNU.format("This program", "General Public License", "2"),
    "GPL-3.0": _GNU.format("This program", "General Public License", "3"),
    "LGPL-2.1": _GNU.format("This library", "Lesser General Public License", "2.1"),
    "LGPL-3.0": _GNU.format("This library", "Lesser General Public License", "3"),
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.  If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
}
#: What the Affero licence says in place of section 13 of the GPL; the other sections are the same.
_AFFERO = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge.
"""
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(un)?licen[sc]e|^copying|^notice"
SIMILAR = 0.6
_BLOCK = r"^\s*(?:<\?[^\n]*\n\s*)?(?:/\*([\s\S]*?)\*/|<!--([\s\S]*?)-->|\"\"\"([\s\S]*?)\"\"\")"
_COMMENT = r"^\s*(#|//|--|;|%|!|\"|\.\.|dnl\b|(?i:rem)\b|$)"


def _split(text: str) -> list[str]:
    return re.findall(r"[^\W_]+(?:\.[0-9]+)?", text.lower())


@cache
def _weights() -> tuple[dict[str, float], list[tuple[str, str, dict[str, float]]], float]:
    """Rarity of each word, the templates as (name, licence, weights of length 1), and the rarity of any other word."""
    texts = {p.name.removesuffix(".txt"): p.read_text("utf-8") for p in resources.files("premia.llm").joinpath("licence_texts").iterdir() if p.name.endswith(".txt")}
    before, after = re.split(r"(?s)  13\. Use with the GNU Affero.*?(?=  14\. )", texts["GPL-3.0"])
    affero = re.compile(r"(?i)(?<=GNU )(?=General Public License)")
    texts["AGPL-3.0"] = affero.sub("Affero ", before) + _AFFERO + affero.sub("Affero ", after)
    every = [(f"{kind}:{k}", k, Counter(_split(text))) for kind, group in (("notice", TEMPLATES), ("header", HEADERS), ("text", texts)) for k, text in group.items()]
    seen = Counter(word for _, _, counts in every for word in counts)
    rarity = {word: 1 + math.log((len(every) + 1) / n) for word, n in seen.items()}
    templates = []
    for name, licence, counts in every:
        own = {word: (1 + math.log(n)) * rarity[word] for word, n in counts.items()}
        size = math.sqrt(sum(x * x for x in own.values()))
        templates.append((name, licence, {word: x / size for word, x in own.items()}))
    return rarity, templates, 1 + math.log(len(every) + 1)


def _telling(similar: float) -> str:
    """A pattern for words of which a line must have one to be as close as ``similar`` to a short notice.

    A cosine is at most the length of the part of the template that both share, so the most common words, up to that
    length, can't do it alone.
    """
    rarity, templates, _ = _weights()
    words = set()
    for name, _, own in templates:
        if name.startswith("notice:"):
            rest = 0.0
            for word, x in sorted(own.items(), key=lambda item: (rarity[item[0]], item[0])):
                rest += x * x
                if rest >= similar * similar * (1 - 1e-9):
                    words.add(word)
    return r"(?i)\b(" + "|".join(re.escape(w) for w in sorted(words)) + r")\b"


def match_texts(texts: DataFrame, similar: float = SIMILAR) -> DataFrame:
    """(id, licence, cosine) for the ``texts`` (id, body) that are close to a template; the best one, ties by name."""
    spark = texts.sparkSession
    rarity, templates, other = _weights()
    rare = F.broadcast(spark.createDataFrame(list(rarity.items()), "word string, rarity double"))
    known = F.broadcast(spark.createDataFrame([(w, name, licence, x) for name, licence, own in templates for w, x in own.items()],
                                              "word string, template string, licence string, v double"))
    word = F.explode(F.regexp_extract_all(F.lower("body"), F.lit(r"[\p{L}\p{N}]+(?:\.[0-9]+)?"), F.lit(0))).alias("word")
    counts = texts.select("id", word).groupBy("id", "word").count().join(rare, "word", "left")
    weighed = stored(counts.select("id", "word", ((1 + F.log("count")) * F.coalesce("rarity", F.lit(other))).alias("w")), "words")
    size = weighed.groupBy("id").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    dots = weighed.join(known, "word").groupBy("id", "template", "licence").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    close = dots.join(size, "id").withColumn("cosine", F.col("dot") / F.col("size")).where(F.col("cosine") >= similar)
    best = close.groupBy("id").agg(F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("b"))
    return best.select("id", "b.licence", (-F.col("b.far")).alias("cosine"))


def _head(body: Column) -> Column:
    """The comment that a text begins with, null if there is none."""
    lines = F.split(body, r"\r?\n")
    code = F.array_position(F.transform(lines, lambda x: x.rlike(_COMMENT)), F.lit(False)).cast("int")
    run = F.array_join(F.slice(lines, F.lit(1), F.when(code > 0, code - 1).otherwise(F.size(lines))), "\n")
    block = F.concat(*[F.regexp_extract(body, _BLOCK, i) for i in (1, 2, 3)])
    return F.when(body.rlike(r"^\s*(<\?[^\n]*\n\s*)?(/\*|<!--|\"\"\")"), block).when(body.rlike(_COMMENT.replace("|$)", ")")), run)


def scan_licences(files: DataFrame, key: str = "doc_id", path: str = "path", text: str = "text", similar: float = SIMILAR) -> DataFrame:
    """(key, path, licence, cosine, origin, licence_dir) for every row of ``files``.

    ``origin`` is ``notice`` for a licence that the text names, ``directory`` for one taken from ``licence_dir``, the
    nearest directory with a licence file, and null where there is none.  Of several notices the closest to its
    template counts, of several licence files in a directory likewise; ties go by name.  A null text has no notice;
    a null path has no directory.  Repeated rows give equal results, and keys must tell other rows apart.
    """
    rows = files.select(F.col(key).alias("key"), F.col(path).alias("path"), F.col(text).alias("body"))
    speaks = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    telling = _telling(similar)
    lines = F.when(F.col("body").rlike(telling), F.filter(F.split("body", r"[\r\n]+"), lambda x: x.rlike(telling)))
    head = _head(F.col("body"))
    parts = F.concat(F.coalesce(lines, F.array()), F.array(head), F.coalesce(F.split(head, r"\n\W*\n"), F.array()), F.array(F.when(speaks, F.col("body"))))
    found = rows.select("key", "path", F.explode(F.array_distinct(F.array_compact(parts))).alias("line"))
    lines = stored(found.select("key", "path", F.trim("line").alias("body")).withColumn("id", F.md5("body")), "passages")
    # from here on a digest stands for each passage, however long it is
    notices = stored(lines.select("key", "path", "id").join(match_texts(lines.select("id", "body").dropDuplicates(["id"]), similar), "id"), "notices")
    best = F.min(F.struct((-F.col("cosine")).alias("far"), "licence")).alias("b")
    own = notices.groupBy("key").agg(best)

    parent = F.regexp_replace("path", r"/?[^/]*$", "")
    homes = notices.where(speaks).withColumn("home", parent).groupBy("home").agg(best)
    folders = rows.select(parent.alias("folder")).where("folder IS NOT NULL").distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))).alias("home")).distinct()
    nearest = above.join(homes, "home").groupBy("folder").agg(F.max_by(F.struct("home", "b"), F.length("home")).alias("up"))

    found = rows.select("key", "path", parent.alias("folder")).join(own, "key", "left").join(nearest, "folder", "left")
    chosen = F.coalesce("b", "up.b")
    return found.select(F.col("key").alias(key), F.col("path").alias(path), chosen["licence"].alias("licence"), (-chosen["far"]).alias("cosine"),
                        F.when(F.col("b").isNotNull(), "notice").when(F.col("up").isNotNull(), "directory").alias("origin"),
                        F.when(F.col("b").isNull(), F.col("up.home")).alias("licence_dir"))
