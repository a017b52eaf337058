"""Find license notices in documents by MinHash retrieval and exact containment.

Known notices are templates of a few words to a paragraph. A document is cut into
half-overlapping windows about twice as long as the templates of a length class,
so that each occurrence lies whole in one window. A window retrieves a template if
they share the least shingle under one of ``BANDS`` hash orders. At a similarity
of 0.25 or more, which a whole occurrence has, all orders miss with a probability
of about one in 1,000. Retrieved pairs are verified by the exact share of the
template's shingles that the window holds. ``SPDX-License-Identifier`` lines and
short names such as ``CC BY-SA 3.0`` are too short for this and are read exactly.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHINGLE = 2
BANDS = 24
MIN_CONTAINMENT = 0.8
#: Notices that share this part of their shingles are told apart by the others.
SIMILAR = 0.6

#: Stands for a BSD license whose clauses are not in the text.
BSD = "BSD"
GNU = [
    ("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"), ("AGPL-3.0", "Affero General Public License", "3"),
    ("LGPL-2.0", "Library General Public License", "2"), ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
]

#: A line that declares licenses, and the expression after its name.
SPDX = r"(?i)SPDX-License-Identifier(?=[\x20\x09]*:)"
SPDX_IDS = r"(?i)^[\x20\x09]*:[\x20\x09(]*([a-z0-9][a-z0-9.+-]*+(?:[\x20\x09()]+(?:and|or|with)[\x20\x09()]+[a-z0-9][a-z0-9.+-]*+)*+)"

#: Short names of licenses in running text.
SHORT_NAME = (
    r"(?i)(?:apache\s+license,?\s+(?:v|version\s+)?2\.0|mit[\s-]licensed?"
    r"|(?:cc|commons)[\s-]by(?:-nc)?(?:-sa|-nd)?[\s-][1-4]\.[05]"
    r"|attribution(?:-noncommercial)?(?:-sharealike|-noderiv(?:ative)?s)?\s+[1-4]\.[05])(?![\p{L}\p{N}])"
)

#: Usual wording of license notices, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    (BSD, "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    # Only without a third clause does the disclaimer follow the second one.
    ("BSD-2-Clause", "and/or other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY"),
    ("BSD-3-Clause", "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("ISC", "distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License v. 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-NC-SA-4.0", "Licensed under CC BY-NC-SA 4.0."),
    ("CC-BY-NC-ND-4.0", "Licensed under CC BY-NC-ND 4.0."),
    *(
        (f"CC-BY-{mark}-4.0", f"This work is licensed under a Creative Commons Attribution-{name} 4.0 International License.")
        for mark, name in [("SA", "ShareAlike"), ("NC", "NonCommercial"), ("ND", "NoDerivatives"), ("NC-SA", "NonCommercial-ShareAlike"), ("NC-ND", "NonCommercial-NoDerivatives")]
    ),
    *(
        (license, f"under the terms of the GNU {name} as published by the Free Software Foundation, either version {version} of the License")
        for license, name, version in GNU
    ),
    *((license, f"under the terms of the GNU {name} version {version} as published by the Free Software Foundation") for license, name, version in GNU),
    *((license, f"GNU {name} {mark}{version}") for license, name, version in GNU for mark in ("v", "version ")),
    *((license, f"GNU {name} {mark}{version}.0") for license, name, version in GNU if "." not in version for mark in ("v", "version ")),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
]


def license_words(text: Column) -> Column:
    """Lower-case words of a text; marks inside versions and names such as ``by-nc`` and ``4.0`` stay."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))


def _shingles(words: Column) -> Column:
    """Hashes of all runs of ``SHINGLE`` words; empty for shorter texts."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.zip_with(F.slice(hashed, 1, F.greatest(F.size(hashed) - 1, F.lit(0))), F.slice(hashed, 2, F.greatest(F.size(hashed) - 1, F.lit(0))), lambda a, b: F.xxhash64(a, b))


def _bands(shingles: Column) -> Column:
    """The least shingle under each hash order, marked with the number of the order."""
    return F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda k: F.xxhash64(k, F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, k)))),
    )


def _anchors(templates: list[list[str]], min_containment: float) -> list[str]:
    """Words of which every text that contains enough of some template has at least one.

    Greedily covers each template's shingles until those without a chosen word
    are too few for a match.
    """
    chosen: list[str] = []
    for words in templates:
        left = {tuple(words[i : i + SHINGLE]) for i in range(len(words) - SHINGLE + 1)}
        limit = min_containment * len(left)
        left = {s for s in left if not set(s) & set(chosen)}
        while len(left) >= limit:
            count = Counter(w for s in left for w in set(s))
            best = max(count, key=lambda w: (len(w) > 5, count[w], w))
            chosen.append(best)
            left = {s for s in left if best not in s}
    return chosen


def _telling(grams: list[int], license: str, known: list) -> list[int]:
    """The shingles that tell a notice from similar notices of other licenses, such as another version's."""
    own = set(grams)
    others = [set(row["grams"]) for row in known if row["license"] != license]
    return sorted({gram for other in others if len(own & other) >= SIMILAR * len(own) for gram in own - other})


def _declared(documents: DataFrame) -> DataFrame:
    """``id, row, word, license, containment`` for the licenses named in SPDX lines, whichever they are.

    Exceptions after WITH are left out, and ``-only``, ``-or-later`` and ``+`` after a version.
    """
    parts = documents.where(F.col("text").rlike(SPDX)).select("id", "row", F.posexplode(F.split("text", SPDX)).alias("at", "part"))
    # A line's name is one word, and all words of the parts before it come first.
    before = F.sum(F.size(license_words(F.col("part"))) + 1).over(Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    ids = F.regexp_replace(F.regexp_extract("part", SPDX_IDS, 1), r"(?i)[\x20\x09()]+with[\x20\x09()]+[^\x20\x09()]+", "")
    named = parts.select("id", "row", "at", (before - 1).cast("int").alias("word"), F.explode(F.split(ids, r"(?i)[\x20\x09()]+(?:and|or)[\x20\x09()]+")).alias("name"))
    name = F.regexp_replace("name", r"(?i)(-only|-or-later|\+)$", "")
    usual = F.create_map(*(F.lit(x) for license in sorted({license for license, _ in NOTICES}) for x in (license.lower(), license)))
    return named.where("at > 0 and name != ''").select("id", "row", "word", F.coalesce(F.try_element_at(usual, F.lower(name)), name).alias("license"), F.lit(1.0).alias("containment"))


def _named(documents: DataFrame) -> DataFrame:
    """``id, row, word, license, containment`` for licenses that a text names in short."""
    parts = documents.where(F.col("text").rlike(SHORT_NAME)).select(
        "id", "row", F.posexplode(F.split("text", r"(?<![\p{L}\p{N}.-])(?=" + SHORT_NAME + ")")).alias("at", "part")
    )
    before = F.sum(F.size(license_words(F.col("part")))).over(Window.partitionBy("row").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    name = F.lower(F.regexp_extract("part", "^" + SHORT_NAME, 0))
    named = parts.select("id", "row", F.coalesce(before, F.lit(0)).cast("int").alias("word"), name.alias("name")).where("name != ''")
    terms = [F.when(F.col("name").rlike(f"-({mark})"), short).otherwise("") for mark, short in (("nc|noncom", "-NC"), ("sa|share", "-SA"), ("nd|noder", "-ND"))]
    creative = F.concat(F.lit("CC-BY"), *terms, F.lit("-"), F.right("name", F.lit(3)))
    license = F.when(F.col("name").startswith("apache"), "Apache-2.0").when(F.col("name").startswith("mit"), "MIT").otherwise(creative)
    return named.select("id", "row", "word", license.alias("license"), F.lit(1.0).alias("containment"))


def license_notices(
    documents: DataFrame, notices: list[tuple[str, str]] | None = None, min_containment: float = MIN_CONTAINMENT,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Return ``id_column, license, word, containment`` for the license notices in each document.

    One row per document and license, for its best window, which begins at
    ``word`` (0 is the first). A window can hold notices of several licenses; one
    that resembles another license's notice must have all words that tell them apart. Null and empty texts hold none;
    repeated rows give repeated results. Whole texts are searched.
    """
    spark = documents.sparkSession
    notices = NOTICES if notices is None else notices
    template = (
        spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(notices)], "template int, license string, notice string")
        .withColumn("words", license_words(F.col("notice"))).withColumn("size", F.size("words"))
        .withColumn("grams", F.array_distinct(_shingles(F.col("words"))))
    )
    known = template.where("size >= 2").select("template", "license", "words", "size", "grams", _bands(F.col("grams")).alias("bands")).collect()
    # Texts without any of these words can't match, so they are not cut into windows.
    anchors = _anchors([row["words"] for row in known], min_containment)
    text = F.lower(F.col("text"))
    possible = F.lit(False)
    for word in anchors:
        possible = possible | F.contains(text, F.lit(word))
    cut = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.monotonically_increasing_id().alias("row"))
    found = _declared(cut).union(_named(cut))
    cut = cut.where(possible).select("id", "row", license_words(F.col("text")).alias("words"))
    for step in sorted({_step(row["size"]) for row in known}):
        own = [row for row in known if _step(row["size"]) == step]
        windows = cut.select(
            "id", "row", F.explode(F.transform(F.sequence(F.lit(0), F.greatest(F.size("words") - step, F.lit(0)), F.lit(step)), lambda i: F.struct(i.alias("at"), F.slice("words", i + 1, 2 * step).alias("words")))).alias("window"),
        ).where(F.arrays_overlap("window.words", F.array(*map(F.lit, anchors))))
        windows = windows.select("id", "row", F.col("window.at").alias("word"), _shingles(F.col("window.words")).alias("grams")).where("size(grams) > 0")
        windows = windows.withColumn("bands", _bands(F.col("grams")))
        windows = windows.where(F.arrays_overlap(F.lit(sorted({band for row in own for band in row["bands"]})), F.col("bands")))
        has_all = lambda telling: F.forall(F.lit(telling), lambda gram: F.array_contains("grams", gram)) if telling else F.lit(True)
        held = F.array(
            *(
                F.when(
                    F.arrays_overlap(F.lit(r["bands"]), F.col("bands")) & has_all(_telling(r["grams"], r["license"], known)),
                    F.struct((F.size(F.array_intersect(F.lit(r["grams"]), F.col("grams"))) / len(r["grams"])).alias("containment"), F.lit(r["license"]).alias("license")),
                )
                for r in own
            )
        )
        matched = windows.select("id", "row", "word", F.explode(F.array_compact(held)).alias("t")).select("id", "row", "word", "t.license", "t.containment")
        found = found.union(matched)
    best = found.where(F.col("containment") >= min_containment).groupBy("id", "row", "license").agg(
        F.max_by(F.struct("containment", "word"), F.struct("containment", -F.col("word"))).alias("best")
    )
    # The common opening of BSD licenses says nothing more where their clauses are found.
    exact = F.max(F.col("license").startswith("BSD-")).over(Window.partitionBy("id", "row"))
    best = best.withColumn("exact", exact).where((F.col("license") != BSD) | ~F.col("exact"))
    return best.select(F.col("id").alias(id_column), "license", F.col("best.word").alias("word"), F.col("best.containment").alias("containment"))


def _step(size: int) -> int:
    """Half a window's length: the smallest power of two times eight that holds the template."""
    step = 8
    while step < size:
        step *= 2
    return step
