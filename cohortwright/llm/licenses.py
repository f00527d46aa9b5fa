"""License notices in texts, by MinHash bands over overlapping windows.

A notice is short and its text long, so texts are cut into overlapping windows about as
long as each template. Window and template share a band with high probability where the
window holds the template; exact containment of the template's three-word shingles then
decides. Notices of related licenses differ in few shingles, so those that name the license
and its version must all be there. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwright.llm.tables import let

#: Licenses with the same notices but for the name and version.
GNU = [
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
    ("AGPL-3.0", "Affero General", "3"),
]
CREATIVE_COMMONS = [
    (f"{short} {version}", f"{long} {version}")
    for version, no_changes in (("3.0", "NoDerivs"), ("4.0", "NoDerivatives"))
    for short, long in (
        ("BY", "Attribution"),
        ("BY-SA", "Attribution-ShareAlike"),
        ("BY-ND", f"Attribution-{no_changes}"),
        ("BY-NC", "Attribution-NonCommercial"),
        ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
        ("BY-NC-ND", f"Attribution-NonCommercial-{no_changes}"),
    )
]
#: Notices to look for: (license, text).
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an "
        "\"AS IS\" BASIS",
    ),
    *((name, f"This work is licensed under the GNU {kind} Public License, version {version}.") for name, kind, version in GNU),
    *(
        (
            name,
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{kind} Public License as published by the Free Software Foundation, either version {version} of the License",
        )
        for name, kind, version in GNU
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    ("MPL-2.0", "Licensed under the Mozilla Public License, version 2.0."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Licensed under the ISC License."),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted",
    ),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights"),
    *((f"CC-{short.replace(' ', '-')}", f"Licensed under CC {short}.") for short, _ in CREATIVE_COMMONS),
    *((f"CC-{short.replace(' ', '-')}", f"This work is licensed under a Creative Commons {long}") for short, long in CREATIVE_COMMONS),
    ("All rights reserved", "All rights reserved."),
]
#: Where a notice has shingles of these, all of them must be found.
NAMING = [
    *(f"GNU {kind} Public" for _, kind, _ in GNU),
    *(f"License, version {version}" for _, _, version in GNU),
    *(f"version {version} of" for _, _, version in GNU),
    *(f"Commons {long}" for _, long in CREATIVE_COMMONS),
]
#: Template lengths are rounded up to one of these; a window is half as long again and the
#: next starts half a length on, so one window always holds the whole notice.
LENGTHS = (4, 6, 12, 24, 48, 96, 192, 384)
#: Bands of one hash each. A window that holds a template shares at least a fifth of their
#: joint shingles with it, so 40 bands miss it once in 7,500 times; at the usual third,
#: once in ten million.
BANDS = 40
CONTAINMENT = 0.8


def shingles(text: Column) -> Column:
    """Hashes of the text's three-word shingles in order, without case and punctuation."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")

    def triples(ws: Column) -> Column:
        hashes = F.transform(ws, lambda w, i: F.xxhash64(w, F.get(ws, i + 1), F.get(ws, i + 2)))
        return F.slice(hashes, 1, F.greatest(F.size(ws) - 2, F.lit(0)))

    return let(words, triples)


def bands(hashes: Column) -> Column:
    """The least value of each of BANDS hash functions over the shingles."""
    return let(
        hashes,
        lambda hs: F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda j: F.array_min(F.transform(hs, lambda h: F.xxhash64(h, j)))),
    )


def template_table(spark: SparkSession, templates: list[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """(template, license, hashes, length, least, naming) of the notices; the shortest have three words.

    ``least`` holds the shingles that give the bands their values, ``naming`` those that
    must be found.
    """
    rows = [(i, name, text) for i, (name, text) in enumerate(templates)]
    table = spark.createDataFrame(rows, "template int, license string, text string")
    table = table.select("template", "license", F.array_distinct(shingles(F.col("text"))).alias("hashes")).filter(
        F.size("hashes") > 0
    )
    long_enough = [F.when(F.size("hashes") + 2 <= n, n) for n in LENGTHS]
    least = F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda j: F.array_min(F.transform("hashes", lambda h: F.struct(F.xxhash64(h, j), h.alias("h"))))["h"],
    )
    naming = F.array_intersect("hashes", F.flatten(F.array(*(shingles(F.lit(phrase)) for phrase in NAMING))))
    length = F.coalesce(*long_enough, F.size("hashes") + 2)
    return table.select("*", length.alias("length"), least.alias("least"), naming.alias("naming"))


def find_licenses(
    documents: DataFrame, templates: list[tuple[str, str]] = TEMPLATES, containment: float = CONTAINMENT
) -> DataFrame:
    """(doc_id, license, first_word, containment): each document's licenses.

    ``first_word`` (from 0) is where the first of the windows that hold most of the notice
    begins. Documents without a notice, null and empty texts give no row.
    """
    table = template_table(documents.sparkSession, templates).cache()
    found = table.agg(F.array_distinct(F.flatten(F.collect_list("least"))), F.collect_set("length")).first()
    table.unpersist()
    if not found[1]:
        return documents.sparkSession.createDataFrame([], "doc_id long, license string, first_word int, containment double")
    # A window can only share a band if it holds the shingle that gave the template its
    # value, so texts without any of these need no windows.
    held = documents.select("doc_id", shingles(F.col("text")).alias("hashes")).filter(
        F.exists("hashes", lambda h: h.isin(found[0]))
    )
    lengths = F.explode(F.array(*map(F.lit, sorted(found[1])))).alias("length")
    starts = F.explode(F.sequence(F.lit(0), F.greatest(F.size("hashes") - 1, F.lit(0)), F.floor(F.col("length") / 2).cast("int")))
    windows = (
        held.select("*", lengths)
        .select("*", starts.alias("first_word"))
        .withColumn("window", F.slice("hashes", F.col("first_word") + 1, F.floor(F.col("length") * 3 / 2).cast("int") - 2))
        .filter(F.exists("window", lambda h: h.isin(found[0])))
        .select("doc_id", "length", "first_word", "window", F.posexplode(bands(F.col("window"))).alias("band", "value"))
    )
    keys = table.select("template", "license", "hashes", "naming", "length", F.posexplode(bands(F.col("hashes"))).alias("band", "value"))
    pairs = windows.join(keys.hint("broadcast"), ["length", "band", "value"]).filter(F.size(F.array_except("naming", "window")) == 0)
    share = F.size(F.array_intersect("hashes", "window")) / F.size("hashes")
    return (
        pairs.select("doc_id", "license", "first_word", share.alias("containment"))
        .filter(F.col("containment") >= containment)
        .groupBy("doc_id", "license")
        .agg(F.max(F.struct("containment", (-F.col("first_word")).alias("at"))).alias("best"))
        .select("doc_id", "license", (-F.col("best.at")).alias("first_word"), "best.containment")
    )
