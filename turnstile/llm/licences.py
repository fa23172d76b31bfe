"""Licence notices in texts: a trained paragraph classifier, confirmed by templates.

A notice may be wrapped over lines. So each line is a paragraph, and so is each run of up to
``WRAPPED_LINES`` lines that no blank line parts. What a single line or a shorter run
already tells is reported there only.

Paragraphs are described by their one- and two-word n-grams. A multinomial
logistic regression with a sparsity penalty tells the licence families and the class
``unknown`` apart. It is trained on the notices below and on a bounded sample of the
corpus's own paragraphs for ``unknown``, and its probabilities are calibrated on
examples that it was not fitted on: they are raised to the power that makes the held-out
labels most likely. A paragraph may name several families, so each is weighed against
``unknown`` alone, and counts from ``LEAST_PROBABILITY`` on.

A notice that holds a word of a stricter relative ("Lesser", "NoDerivatives") is no notice of
the plainer family, and one that says "not licensed" grants nothing.

A prediction stands if the paragraph also holds enough of the three-word runs of one of
the family's notices, and not only runs that a more probable family's notices hold
as well: the notices of related licences share most of their words. Such a paragraph has to hold the words of a notice, so paragraphs
without any of the words that every notice has one of are settled by a plain filter.

Everything runs as DataFrame operations inside the JVM.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.sources.workspace import intermediate_scope, materialize

UNKNOWN = "unknown"
#: Usual short notices of each family.
NOTICES = {
    "apache": (
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    ),
    "mit": (
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ),
    "gpl": (
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
    ),
    "lgpl": (
        "This library is licensed under the GNU Lesser General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    ),
    "agpl": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    ),
    "bsd": (
        "Licensed under the BSD 3-Clause License.", "Licensed under the BSD 2-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ),
    "isc": (
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "epl": (
        "Licensed under the Eclipse Public License 2.0.",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "cc-by-nc": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "cc-by-sa": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "cc-by-nd": (
        "Licensed under CC BY-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.",
    ),
    "cc-by-nc-sa": (
        "Licensed under CC BY-NC-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
    ),
    "cc-by-nc-nd": (
        "Licensed under CC BY-NC-ND 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License.",
    ),
    "cc-by": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "public-domain": ("This work has been dedicated to the public domain.", "Released under CC0 1.0 Universal."),
    "all-rights-reserved": ("All rights reserved.", "Copyright 2024 Example Inc. All rights reserved."),
}
#: How machine-readable notices name the families. Each makes a notice of its own.
IDENTIFIERS = {
    "apache": "Apache-2.0", "mit": "MIT", "gpl": "GPL-3.0-or-later", "lgpl": "LGPL-3.0-or-later", "agpl": "AGPL-3.0-or-later",
    "bsd": "BSD-3-Clause", "isc": "ISC", "epl": "EPL-2.0", "mpl": "MPL-2.0", "cc-by": "CC-BY-4.0", "cc-by-sa": "CC-BY-SA-4.0",
    "cc-by-nc": "CC-BY-NC-4.0", "cc-by-nd": "CC-BY-ND-4.0", "cc-by-nc-sa": "CC-BY-NC-SA-4.0", "cc-by-nc-nd": "CC-BY-NC-ND-4.0",
}
NOTICES = {
    family: (*notices, *(f"SPDX-License-Identifier: {name}" for name in [IDENTIFIERS.get(family)] if name))
    for family, notices in NOTICES.items()
}
#: Terms of the licences that restrict a plainer one of the same name, as their notices spell them.
_TERMS = {"nc": r"nc|non ?commercial", "nd": r"nd|no ?deriv(?:ative)?s?", "sa": r"sa|share ?alike"}
#: A family's notice holds none of these words; with one, it is a notice of a relative.
REFUTING = {"gpl": "lesser|library general|affero"} | {
    family: "|".join(words for term, words in _TERMS.items() if term not in family.split("-"))
    for family in NOTICES if family.startswith("cc-by") and family != "cc-by-nc-nd"
}
#: Words that turn a notice into its opposite.
DENIAL = r"\b(?:not|never|no longer|isn t)(?: \w+)? (?:released|licen[sc]ed|available|distributed|published|covered)\b"
#: Sentences about licences that grant none.
MENTIONS = (
    "You need a driving license to rent a car in most countries.",
    "The license of the restaurant was renewed last year.",
    "Copyright law differs between countries and is often discussed.",
    "The Apache helicopter and its version history are described below.",
    "The general public reserved all seats of the theatre.",
    "She moved the software under the terms of the old contract.",
    "The committee published the conditions and the following modifications.",
    "All rights and duties of members are listed in the next section.",
)
#: Each notice holds one of these words.
CUES = ("licen[sc]e", "copyright", "rights reserved", "permission", "redistribut", "public domain", "cc0")
#: The most corpus paragraphs that the classifier learns ``unknown`` from.
SAMPLE_PARAGRAPHS = 2000
LEAST_PROBABILITY = 0.5
#: Part of a notice's three-word runs that confirm a prediction.
TEMPLATE_SHARE = 0.6
FEATURES = 1 << 12
#: Lines that the longest notice takes when it is wrapped at a narrow width.
WRAPPED_LINES = 5
#: Longer lines are not wrapped ones.
WRAPPED_CHARS = 120


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _runs(words: Column) -> Column:
    """The different three-word runs, or the whole of a shorter text."""
    return F.when(F.size(words) < 3, F.array(F.array_join(words, " "))).otherwise(F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda k: F.array_join(F.slice(words, k, 3), " ")
    )))


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n", -1)).alias("line_no", "paragraph"))


def _wrapped(docs: DataFrame) -> DataFrame:
    """Every line, and every run of wrapped lines from a line on, with the number of ``lines``.

    Leading comment signs of a line are no words, so they don't part a notice.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    cued = docs.where(_cued("text")).select("doc_id", lines.alias("all"))
    placed = cued.select("doc_id", "all", F.posexplode("all").alias("line_no", "paragraph"))

    def joined(n: int) -> Column:
        run = F.slice("all", F.col("line_no") + 1, n)
        whole = (F.size(run) == n) & F.forall(run, lambda x: (F.trim(x) != "") & (F.char_length(x) <= WRAPPED_CHARS))
        return F.when(whole, F.array_join(run, " "))

    runs = F.array(F.struct(F.lit(1).alias("lines"), F.col("paragraph")), *[
        F.struct(F.lit(n).alias("lines"), joined(n).alias("paragraph")) for n in range(2, WRAPPED_LINES + 1)
    ])
    return placed.select("doc_id", "line_no", F.inline(runs)).where("paragraph is not null")


def _examples(spark: SparkSession) -> DataFrame:
    """Labelled paragraphs: each notice alone, and with words before or behind it."""
    named = [(family, notice) for family, notices in NOTICES.items() for notice in notices]
    rows = spark.createDataFrame(named + [(UNKNOWN, m) for m in MENTIONS], "family string, paragraph string")
    around = F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in (
        ("", ""), ("Copyright 2024 the authors. ", ""), ("", " See the file for details."), ("This document is free. ", " Thank you."),
        ("# ", ""), ("The text of this page: ", ""), ("", " Some parts differ."), ("Note. ", ""),
    )])
    return rows.select("family", "paragraph", F.inline(around)).select("family", F.concat("a", "paragraph", "b").alias("paragraph"))


def fit_licences(docs: DataFrame) -> tuple[PipelineModel, float, list[str]]:
    """The classifier, the power that calibrates it, and the families in class order.

    ``unknown`` is learned from at most ``SAMPLE_PARAGRAPHS`` paragraphs of ``docs``, those
    of the documents that come first in a seeded order of ids.
    """
    spark = docs.sparkSession
    order = F.xxhash64("doc_id")
    chosen = docs.where("doc_id is not null").select("doc_id").orderBy(order, "doc_id").limit(SAMPLE_PARAGRAPHS)
    plain = (
        _paragraphs(docs.join(chosen, "doc_id", "left_semi")).where(f"line_no = 0 and not {_cued('paragraph')}")
        .select(F.lit(UNKNOWN).alias("family"), "paragraph")
    )
    families = [UNKNOWN, *NOTICES]
    labelled = materialize(  # a few thousand short rows: one partition trains fastest
        _examples(spark).unionAll(plain).withColumn("words", _words(F.col("paragraph")))
        .withColumn("label", (F.array_position(F.array(*[F.lit(f) for f in families]), F.col("family")) - 1).cast("double"))
        .withColumn("held", F.pmod(F.xxhash64("paragraph"), F.lit(4)) == 0).coalesce(1), "licence-examples",
    )
    model = Pipeline(stages=[
        NGram(n=2, inputCol="words", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(words, pairs) AS grams FROM __THIS__"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="grams", outputCol="features"),
        LogisticRegression(family="multinomial", regParam=2e-4, elasticNetParam=0.5, maxIter=30),
    ]).fit(labelled.where("not held"))
    scored = model.transform(labelled.where("held")).select(vector_to_array("probability").alias("p"), F.col("label").cast("int").alias("k"))
    powers = (0.5, 0.7, 1.0, 1.4, 2.0, 3.0)

    def loss(power: float) -> Column:
        total = F.aggregate("p", F.lit(0.0), lambda s, x: s + F.pow(x, F.lit(power)))
        return F.sum(F.log(total) - power * F.log(F.greatest(F.col("p")[F.col("k")], F.lit(1e-12))))

    found = scored.agg(*[loss(power) for power in powers]).first()
    best = min(range(len(powers)), key=lambda k: found[k] if found[k] is not None else k)
    return model, powers[best], families


def _cued(column: str) -> str:
    return f"(lower({column}) rlike '{'|'.join(CUES)}')"


def licence_notices(docs: DataFrame) -> DataFrame:
    """Confirmed licence notices: ``doc_id``, ``line_no``, ``family``, ``probability``, ``template_share``.

    ``line_no`` is the first line of a wrapped notice.
    Reads the whole ``text`` of every row; NULL and empty texts have no notices. Repeated
    rows are reported as often as they occur; other columns are ignored.
    """
    spark = docs.sparkSession
    model, power, families = fit_licences(docs)
    # The runs of each notice: a few rows of constants.
    templates = spark.createDataFrame(
        [(f, notice) for f, notices in NOTICES.items() for notice in notices], "family string, notice string"
    ).select("family", _runs(_words(F.col("notice"))).alias("runs"))
    by_family = F.map_from_entries(F.array(*[
        F.struct(F.lit(row["family"]), F.array(*[F.array(*[F.lit(r) for r in runs]) for runs in row["all"]]))
        for row in templates.groupBy("family").agg(F.collect_list("runs").alias("all")).collect()
    ]))
    paragraphs = _wrapped(docs).where(_cued("paragraph")).withColumn("words", _words(F.col("paragraph")))
    scored = model.transform(paragraphs).select("doc_id", "line_no", "lines", "words", vector_to_array("probability").alias("p"))
    powered = scored.withColumn("p", F.transform("p", lambda x: F.pow(x, F.lit(power)))).withColumn("runs", _runs(F.col("words")))
    named = F.array(*[F.struct(
        F.lit(family).alias("family"), F.col("p")[k].alias("weight"), (F.col("p")[k] / (F.col("p")[k] + F.col("p")[0])).alias("probability"),
    ) for k, family in enumerate(families) if k])
    said = F.array_join("words", " ")
    refuting = F.create_map(*[F.lit(text) for family, words in REFUTING.items() for text in (family, rf"\b(?:{words})\b")])
    likely = powered.withColumn("named", F.filter(named, lambda x: x["probability"] >= LEAST_PROBABILITY)).where(
        (F.size("named") > 0) & ~said.rlike(DENIAL)
    )
    confirmed = likely.withColumn("named", F.filter(F.transform("named", lambda x: F.struct(
        x["family"].alias("family"), x["weight"].alias("weight"), x["probability"].alias("probability"),
        F.array_max(F.transform(
            by_family[x["family"]], lambda runs: F.size(F.array_intersect(runs, F.col("runs"))) / F.size(runs)
        )).alias("template_share"),
        F.array_intersect(F.flatten(by_family[x["family"]]), F.col("runs")).alias("held"),
    )), lambda x: (x["template_share"] >= TEMPLATE_SHARE) & ~F.coalesce(F.rlike(said, refuting[x["family"]]), F.lit(False))))
    own = F.filter("named", lambda x: ~F.exists("named", lambda y: (y["weight"] > x["weight"]) & (
        F.size(F.array_except(x["held"], y["held"])) == 0
    )))
    found = materialize(
        confirmed.select("doc_id", "line_no", "lines", F.inline(own)).drop("weight", "held"), "found-licences"
    )
    # A run of lines tells nothing new if a shorter one within it, or an equally long one before, names the family.
    spans = found.groupBy("doc_id", "family").agg(F.collect_set(F.struct("lines", "line_no")).alias("spans"))
    first, end = F.col("line_no"), F.col("line_no") + F.col("lines")
    told = F.exists("spans", lambda s: (s["line_no"] < end) & (s["line_no"] + s["lines"] > first) & (
        (s["lines"] < F.col("lines")) | (s["lines"] == F.col("lines")) & (s["line_no"] < first)
    ))
    return found.join(spans, ["doc_id", "family"]).where((F.col("lines") == 1) | ~told).select(
        "doc_id", "line_no", "family", "probability", "template_share"
    )


def licence_report(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``families`` found, ``n_notices`` and the ``notices``.

    Documents without a notice have an empty list. Rows repeated under one id share one list.
    """
    with intermediate_scope(docs.sparkSession):
        notice = F.struct("line_no", "family", "probability", "template_share")
        found = licence_notices(docs).groupBy("doc_id").agg(F.array_sort(F.collect_set(notice)).alias("notices"))
        return materialize(
            docs.select("doc_id").join(found, "doc_id", "left").select(
                "doc_id", F.coalesce(F.array_sort(F.array_distinct("notices.family")), F.array().cast("array<string>")).alias("families"),
                F.coalesce(F.size("notices"), F.lit(0)).cast("long").alias("n_notices"), "notices",
            ), "licences", keep=True,
        )
