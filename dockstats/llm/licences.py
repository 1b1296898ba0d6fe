"""Find which licence each file of a tree is under.

Texts are read as one run of words, so that line breaks and comment signs do not
matter. Every window as long as a short template text is compared with the templates
by the cosine of their TF-IDF weights. Windows that share too little with a template
to reach the wanted cosine are passed over. A file without a notice of its own takes
the licence of the nearest directory above it that has a licence file. Everything
runs as DataFrame operations.
"""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockstats.session import fresh_dir

#: Usual notices and first words of common licences.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 Terms and conditions for use, reproduction, and distribution"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "Licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "Licensed under the GNU General Public License, version 2"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3"),
    *(
        (name, f"under the terms of the GNU {kind} Public License as published by the Free Software Foundation, either version {version} of the License")
        for name, kind, version in (
            ("GPL-3.0", "General", "3"),
            ("GPL-2.0", "General", "2"),
            ("LGPL-3.0", "Lesser General", "3"),
            ("LGPL-2.1", "Lesser General", "2.1"),
            ("AGPL-3.0", "Affero General", "3"),
        )
    ),
    ("GPL-3.0", "GNU General Public License Version 3, 29 June 2007"),
    ("GPL-2.0", "GNU General Public License Version 2, June 1991"),
    ("LGPL-3.0", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("AGPL-3.0", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD", "Use of this source code is governed by a BSD-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0 Creative Commons Attribution"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0 Creative Commons Attribution NonCommercial"),
)
LICENCE_FILE = r"(?i)(^|/)(licen[cs]e|copying)[^/]*$"


def _terms(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _weights(texts: DataFrame, key: str, idf: DataFrame) -> DataFrame:
    """Unit-length TF-IDF weights (``key``, ``term``, ``weight``) of texts."""
    counts = texts.select(key, F.explode(_terms(F.col("text"))).alias("term")).groupBy(key, "term").count()
    weights = counts.join(idf, "term").select(key, "term", (F.col("count") * F.col("idf")).alias("w"))
    length = weights.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("length"))
    return weights.join(length, key).select(key, "term", (F.col("w") / F.col("length")).alias("weight"))


def _term_idf(files: DataFrame, templates: DataFrame) -> DataFrame:
    """Inverse document frequency of every term of the files and templates."""
    every = files.select("text").unionByName(templates.select("text"))
    held = every.select(F.explode(F.array_distinct(_terms(F.col("text")))).alias("term")).groupBy("term").count()
    total = every.agg(F.count("*").alias("total"))
    held.select("term", F.log((total.scalar() + 1) / F.col("count")).alias("idf")).write.parquet(folder := fresh_dir(files.sparkSession, "licence-terms"))
    return files.sparkSession.read.parquet(folder)


def _near_templates(idf: dict[str, float], least: float) -> tuple[str, str]:
    """SQL for the array of windows of a text that may be ``least`` like a template,
    and for the telling terms, of which each such window has one.

    The cosine is at most the length of the template's part that the window shares,
    so a window with less than ``least`` squared of the template's squared weight is out.
    """
    telling, near = set(), set()
    listed = lambda terms: ", ".join(f"'{t}'" for t in sorted(terms))
    for _, text in TEMPLATES:
        terms = re.findall(r"[a-z0-9]+", text.lower())
        squares = {t: (n * idf[t]) ** 2 for t, n in Counter(terms).items()}
        enough, size = least**2 * sum(squares.values()) * (1 - 1e-9), len(terms)
        own, rest = set(squares), 0.0
        for t in sorted(squares, key=lambda t: (squares[t], t)):
            if (rest := rest + squares[t]) >= enough:
                break
            own.remove(t)
        telling |= own
        weights = ", ".join(f"'{t}', {w!r}D" for t, w in sorted(squares.items()))
        shared = lambda part: f"aggregate(array_intersect({part}, array({listed(squares)})), 0D, (a, x) -> a + map({weights})[x]) >= {enough!r}D"
        around = f"slice(w, greatest(i - {size - 1}, 0) + 1, {2 * size - 1})"
        starts = f"""array_distinct(flatten(transform(filter(spots, i -> get(w, i) in ({listed(own)}) and {shared(around)}),
            i -> sequence(greatest(0, i - {size - 1}), greatest(0, least(i, size(w) - {size}))))))"""
        near.add(f"transform(filter({starts}, s -> {shared(f'slice(w, s + 1, {size})')}), s -> array_join(slice(w, s + 1, {size}), ' '))")
    # Lambda arguments keep the split words and the telling places, which Spark would otherwise find anew at each use.
    spots = f"filter(sequence(0, size(w) - 1), i -> get(w, i) in ({listed(telling)}))"
    windows = f"transform(array(words), w -> transform(array({spots}), spots -> array_distinct(concat({', '.join(sorted(near))})))[0])[0]"
    return windows, f"array({listed(telling)})"


def notice_licences(files: DataFrame, least: float) -> DataFrame:
    """``path``, ``licence`` and ``score`` of the files with a window that is at
    least ``least`` like a template. The most alike counts, then the first name."""
    spark = files.sparkSession
    templates = spark.createDataFrame([(i, n, t) for i, (n, t) in enumerate(TEMPLATES)], "template int, licence string, text string")
    idf = _term_idf(files, templates)
    own_terms = templates.select(F.explode(_terms(F.col("text"))).alias("term")).distinct()
    near, telling = _near_templates({r["term"]: r["idf"] for r in idf.join(F.broadcast(own_terms), "term").collect()}, least)
    windows = (
        files.select("path", _terms(F.col("text")).alias("words"))
        .where(f"arrays_overlap(words, {telling})")
        .select("path", F.explode(F.expr(near)).alias("text"))
    )
    windows.write.parquet(folder := fresh_dir(spark, "licence-windows"))
    windows = spark.read.parquet(folder)
    theirs = _weights(templates, "template", idf).withColumnRenamed("weight", "theirs")
    scores = (
        _weights(windows.select("text").distinct().withColumn("window", F.col("text")), "window", idf)
        .join(F.broadcast(theirs), "term")
        .groupBy("window", "template")
        .agg(F.round(F.sum(F.col("weight") * F.col("theirs")), 9).alias("score"))
        .where(F.col("score") >= least)
        .join(F.broadcast(templates.select("template", "licence")), "template")
    )
    first = lambda df, key: df.groupBy(key).agg(F.min(F.struct((-F.col("score")).alias("minus"), "licence")).alias("best"))
    found = first(scores, "window").select(F.col("window").alias("text"), "best.licence", (-F.col("best.minus")).alias("score"))
    return first(windows.join(found, "text"), "path").select("path", "best.licence", (-F.col("best.minus")).alias("score"))


def scan_licences(files: DataFrame, least: float = 0.5) -> DataFrame:
    """``path``, ``licence``, ``score`` and ``origin`` of every file.

    ``files`` has ``path`` (parts joined by slashes) and ``text``; other columns
    are left out. ``origin`` is the path whose text names the licence: the file's
    own, or that of the nearest licence file above it. Without either, and for a
    null path, all three are null. Of several notices in a file, or licence
    files in a directory, the most alike counts, then the first by name. Rows that
    repeat a path count as one file.
    """
    paths = files.select("path").distinct()
    own = notice_licences(files.where("path is not null").select("path", "text"), least)

    parts = F.split("path", "/")
    folder = lambda depth: F.array_join(F.slice(parts, 1, depth), "/")
    in_folder = Window.partitionBy("folder").orderBy(F.desc("score"), "path")
    given = (
        own.where(F.col("path").rlike(LICENCE_FILE))
        .select(folder(F.size(parts) - 1).alias("folder"), F.col("path").alias("origin"), "licence", "score", "path")
        .withColumn("nth", F.row_number().over(in_folder))
        .where("nth = 1")
        .drop("nth", "path")
    )
    above = paths.where("path is not null").select("path", F.explode(F.sequence(F.lit(0), F.size(parts) - 1)).alias("depth"), parts.alias("parts"))
    above = above.select("path", "depth", F.expr("array_join(slice(parts, 1, depth), '/')").alias("folder"))
    inherited = (
        above.join(given, "folder")
        .groupBy("path")
        .agg(F.max_by(F.struct("licence", "score", "origin"), "depth").alias("near"))
        .select("path", "near")
    )
    return (
        paths.join(own, "path", "left")
        .join(inherited, "path", "left")
        .select(
            "path",
            F.coalesce("licence", "near.licence").alias("licence"),
            F.coalesce("score", "near.score").alias("score"),
            F.when(F.col("licence").isNotNull(), F.col("path")).otherwise(F.col("near.origin")).alias("origin"),
        )
    )
