"""Licence notices in texts, by a classifier of paragraphs that a comparison with templates confirms.

Paragraphs are parted by blank lines, so a notice may run over several lines.  Each is
read in passages of ``PASSAGE`` words, which overlap by half.  A sparse logistic
regression on words and word pairs gives a passage's chances of being a notice of
each licence family, a notice of another licence (``unknown``), or no notice.

A family needs a least chance, calibrated on the notices in ``HELD_OUT`` so that
``PRECISION`` of the finds are right.  A passage that falls short of it but is as surely
a notice of some kind counts as ``unknown``.  A find is confirmed if the passage shares at
least ``LEAST_SHARED`` of the word pairs of its family's best template and has the
words that tell the family from others (``MARKS``).

Most text is never scored: the model's own weights tell which terms a passage must
have one of to reach the least chance (``evidence``), and paragraphs without any are passed over.

The model is fitted at the start of each run on variations of the templates, of
notices of other licences and of ordinary sentences, ``VARIATIONS`` of each.

Null and empty texts have no notices.  Repeated rows count together under their ``doc_id``.
"""

from __future__ import annotations

import math
import random
import re
from itertools import pairwise

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VARIATIONS = 24
PRECISION = 0.95
LEAST_SHARED = 0.5
PASSAGE = 32

#: First sentences of common notices by family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "This software is licensed under the MIT License.", "SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "This file is distributed under the Apache License 2.0"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Released under the GNU General Public License.", "Licensed under the GNU GPL v3."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Use of this source code is governed by a BSD-style license", "SPDX-License-Identifier: BSD-3-Clause",
            "Released under the BSD License.", "This software is licensed under the 3-clause BSD License."],
    "CC-BY": ["Licensed under CC BY 4.0.", "This article is published under a CC BY 4.0 licence.", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This article is published under a CC BY-NC 4.0 licence.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC0": ["Dedicated to the public domain under CC0 1.0.", "The data are available under CC0.", "SPDX-License-Identifier: CC0-1.0"],
}
#: Ordinary sentences with words that notices have, too.
OTHERS = [
    "He lost his driving license last year.", "The fishing licence costs ten euros.", "Copyright law differs between countries.",
    "She asked for permission to leave.", "The license plate was missing.", "They discussed which license to choose for the project.",
    "All permissions must be requested in writing.", "The court ruled on copyright in software.", "A licensed electrician did the work.",
    "Wealth was to be redistributed among the people.", "The old maps are not in the public domain yet.",
    "Students at MIT built a small robot.", "MIT opened a new laboratory for this work.", "The Apache helicopter landed in the valley.",
    "The Apache lived in the south of the country.", "A gnu is a large antelope.", "The general public was not admitted.",
    "Creative people have much in common.", "The attribution of this work is disputed.", "The software was released in version 2.0 last year.",
    "The house was built under the old law.", "This file is a copy of the source.", "The code of the city is public.",
    "Use of the hall is free of charge to any person.", "The text is in three parts.", "He was released under the new rules.",
    "The station is available under this number.", "The work is international.", "Version 3 of the text is in use.",
]
#: Notices of licences outside the families.
OTHER_LICENSES = [
    "Licensed under CC BY-SA 4.0.", "Licensed under CC BY-ND 4.0.", "Licensed under CC BY-NC-SA 4.0.",
    "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "Licensed under the Mozilla Public License, Version 2.0.", "SPDX-License-Identifier: MPL-2.0", "SPDX-License-Identifier: ISC",
    "This work is licensed under the GNU Lesser General Public License, version 3.", "SPDX-License-Identifier: LGPL-3.0-or-later",
    "This work is licensed under the GNU Affero General Public License, version 3.", "Released under the Eclipse Public License.",
    "This software is licensed under the Boost Software License.", "Licensed under the Apache License, Version 1.1.",
]
#: Notices in other words, on which the least chance is set; some are of licences that the model has not seen.
HELD_OUT = {
    "MIT": ["The code is available under the MIT License", "licensed under MIT License terms"],
    "Apache-2.0": ["Released under the Apache License 2.0", "This software is licensed under the Apache License, Version 2.0"],
    "GPL": ["The code is available under the GNU General Public License", "This software is licensed under the GNU General Public License, version 2"],
    "BSD": ["Released under a BSD-style license", "SPDX-License-Identifier: BSD-2-Clause"],
    "CC-BY": ["This text is licensed under CC BY 4.0", "Released under a Creative Commons Attribution 4.0 License"],
    "CC-BY-NC": ["This text is licensed under CC BY-NC 4.0", "Released under a Creative Commons Attribution-NonCommercial 4.0 License"],
    "CC0": ["Released to the public domain under CC0", "This text is dedicated to the public domain with CC0 1.0"],
    "unknown": ["This text is licensed under CC BY-SA 4.0", "Released under the Mozilla Public License 2.0", "Licensed under the EUPL, Version 1.2",
                "Released under the Artistic License 2.0.", "This software is licensed under the zlib License.", "SPDX-License-Identifier: OFL-1.1"],
    "none": ["Her license was renewed in spring.", "They have permission to use the hall.", "Two professors from MIT wrote the report."],
}
#: What a passage's words, joined by spaces, must contain for a family.
MARKS = {
    "MIT": r"\b(?:mit|expat) licen[sc]e|\b(?:under|identifier|terms of)(?: the)? mit\b|obtaining a copy of this software",
    "Apache-2.0": r"\bapache(?: software)?(?: licen[sc]e)?(?: version)? v?2(?:[.]0)?\b(?![.])",
    "GPL": r"\bgpl|(?<!lesser |library |affero )\bgeneral public licen[sc]e",
    "BSD": r"\bbsd\b|redistribution and use in source and binary forms",
    "CC-BY": r"\b(?:cc by|creative commons attribution)\b(?! (?:sa|nc|nd|share ?alike|non ?commercial|no ?deriv))",
    "CC-BY-NC": r"\b(?:cc by nc|creative commons attribution non ?commercial)\b(?! (?:sa|nd|share ?alike|no ?deriv))",
    "CC0": r"\bcc0\b",
}
CLASSES = ["none", "unknown", *TEMPLATES]
#: Words that tell nothing by themselves; in pairs they count.
EVERYDAY = "a an and any are as at be by file for from in is it of on or see text that the this to was with".split()


WORD = "[a-z0-9]+(?:[.][0-9]+)?"


def words(text: Column) -> Column:
    """The lower-case words of a text."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def terms(found: Column) -> Column:
    """A passage's words but for everyday ones, and its pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(found, F.lit(1), F.greatest(F.size(found) - 1, F.lit(0))), F.slice(found, F.lit(2), F.size(found)),
                       lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(F.array_except(found, F.array(*map(F.lit, EVERYDAY))), pairs)


def _pairs(found: list[str]) -> list[str]:
    return [f"{a} {b}" for a, b in pairwise(found)]


def examples(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """``terms, label``: each sentence of each class with ``VARIATIONS`` different losses and additions."""
    draw, rows = random.Random(7), []
    for name, texts in notices.items():
        for text in texts:
            for variation in range(VARIATIONS + 1):
                # One word in twelve is lost, and two of three sentences have everyday words before and after.
                found = [w for w in re.findall(WORD, text.lower()) if variation == 0 or draw.randrange(12)]
                if variation % 3:
                    found = draw.choices(EVERYDAY, k=4) + found + draw.choices(EVERYDAY, k=4)
                rows.append(([w for w in found if w not in EVERYDAY] + _pairs(found), float(CLASSES.index(name))))
    return spark.createDataFrame(rows, "terms array<string>, label double").coalesce(1)


def fitted(spark: SparkSession) -> PipelineModel:
    """The classifier; its input is ``terms``."""
    rows = examples(spark, TEMPLATES | {"unknown": OTHER_LICENSES, "none": OTHERS})
    counts = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=4)
    regression = LogisticRegression(maxIter=25, regParam=0.001, elasticNetParam=0.5, family="multinomial", standardization=False)
    return Pipeline(stages=[counts, regression]).fit(rows)


def least_chance(held: DataFrame) -> float:
    """The lowest chance from which on ``PRECISION`` of the finds of families are right; 0.99 if there is none.

    ``held`` has ``label``, ``prediction`` and ``chance``.
    """
    bins = held.where("prediction > 1").groupBy(F.floor(F.col("chance") * 100).alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum((F.col("label") == F.col("prediction")).cast("int")).alias("right"))
    least, n, right = 0.99, 0, 0
    for row in bins.orderBy(F.desc("bin")).collect():  # at most 101
        n, right = n + row["n"], right + row["right"]
        if right >= PRECISION * n:
            least = min(max(row["bin"] / 100, 0.5), 0.99)
    return least


def evidence(model: PipelineModel, least: float) -> list[str]:
    """Terms of which every passage has one that is a notice with a chance of ``least``.

    Each class but ``none`` needs a certain lead over ``none``.  The terms that speak least for
    the class are left out as long as all of them together could not give it that lead.
    """
    counts, regression = model.stages
    weights, base = regression.coefficientMatrix.toArray(), regression.interceptVector.toArray()
    needed = set()
    for gains, start in zip(weights[1:] - weights[0], base[1:] - base[0], strict=True):
        lead = math.log(least / (1 - least) / (len(base) - 1)) - start
        if lead <= 0:
            raise ValueError("the classifier takes texts without any known term for notices")
        order = np.argsort(gains)
        order = order[gains[order] > 0]
        needed.update(order[np.cumsum(gains[order]) >= lead].tolist())
    return sorted(counts.vocabulary[i] for i in needed)


def license_notices(docs: DataFrame) -> DataFrame:
    """``doc_id, family, paragraphs, chance, shared, confirmed`` for each document and family found in it.

    ``paragraphs`` is the number of paragraphs with such a notice; ``chance`` and ``shared`` are the
    best of them.  Notices of other licences have the family ``unknown`` and are never confirmed.
    """
    spark = docs.sparkSession
    model = fitted(spark)
    chances = vector_to_array("probability")
    chance = F.element_at(chances, (F.col("prediction") + 1).cast("int"))
    least = least_chance(model.transform(examples(spark, HELD_OUT)).withColumn("chance", chance))

    needed = "|".join(re.escape(t).replace("\\ ", "[^a-z0-9]+") for t in evidence(model, least))
    hint = rf"(?<![a-z0-9])(?:{needed})(?![a-z0-9])"
    text = F.col("text").cast("string")
    paragraphs = docs.select("doc_id", text.alias("text")).where(F.lower("text").rlike(hint)).select(
        "doc_id", F.posexplode(F.split("text", r"\n[\x20\t\r]*\n")).alias("paragraph", "text")).where(F.lower("text").rlike(hint))
    half = PASSAGE // 2
    passages = paragraphs.select("doc_id", "paragraph", words(F.col("text")).alias("all")).select(
        "doc_id", "paragraph", F.explode(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size("all") - half - 1, F.lit(0)), F.lit(half)),
            lambda at: F.slice("all", at + 1, PASSAGE))).alias("words"))
    passages = passages.where(F.concat_ws(" ", "words").rlike(hint))
    number = F.when((F.col("prediction") > 1) & (chance >= least), F.col("prediction").cast("int")).when(1 - chances[0] >= least, 1)
    found = model.transform(passages.withColumn("terms", terms(F.col("words")))).select(
        "doc_id", "paragraph", "words", "terms", F.when(number > 1, chance).otherwise(1 - chances[0]).alias("chance"), number.alias("family")
    ).where("family is not null")

    def shared(template: str) -> Column:
        own = set(_pairs(re.findall(WORD, template.lower())))
        return F.size(F.array_intersect(F.array(*map(F.lit, sorted(own))), F.col("terms"))) / len(own)

    best, marked = F.lit(0.0), F.lit(False)
    for i, family in enumerate(CLASSES[2:], 2):
        best = F.when(F.col("family") == i, F.greatest(F.lit(0.0), *map(shared, TEMPLATES[family]))).otherwise(best)
        marked = F.when(F.col("family") == i, F.concat_ws(" ", "words").rlike(MARKS[family])).otherwise(marked)
    names = F.element_at(F.array(*map(F.lit, CLASSES)), F.col("family") + 1)
    judged = found.select("doc_id", "paragraph", names.alias("family"), "chance", best.alias("shared"), marked.alias("marked"))
    return judged.groupBy("doc_id", "family").agg(
        F.count_distinct("paragraph").alias("paragraphs"), F.max("chance").alias("chance"), F.max("shared").alias("shared"),
        F.max(F.col("marked") & (F.col("shared") >= LEAST_SHARED)).alias("confirmed"))
