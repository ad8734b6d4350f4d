"""Licences of source files, from their own notices and from licence files above them.

Only DataFrame operations.  Short overlapping word windows of a file are
compared with licence titles and notices by the cosine of sparse TF-IDF
vectors; a file without a notice inherits the licence of the nearest directory
that has a licence file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# Titles and usual short notices of licences, by SPDX identifier.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
                   "license agreements."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without "
                     "modification, are permitted provided that the following conditions are met"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted"),
    ("GPL-1.0-only", "GNU General Public License Version 1, February 1989 "
                      "Copyright (C) 1989 Free Software Foundation, Inc."),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991 Copyright (C) 1989, 1991 "
                     "Free Software Foundation, Inc."),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007 "
                      "Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-or-later", "under the terms of the GNU General Public License as published by the Free "
                         "Software Foundation; either version 2 of the License, or any later version"),
    ("GPL-3.0-or-later", "under the terms of the GNU General Public License as published by the Free "
                         "Software Foundation, either version 3 of the License, or any later version"),
    ("LGPL-2.0-only", "GNU Library General Public License Version 2, June 1991 "
                      "Copyright (C) 1991 Free Software Foundation, Inc."),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999 "
                      "Copyright (C) 1991, 1999 Free Software Foundation, Inc."),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007 "
                      "Copyright (C) 2007 Free Software Foundation, Inc."),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007 "
                      "Copyright (C) 2007 Free Software Foundation, Inc."),
    ("GFDL-1.2-only", "GNU Free Documentation License Version 1.2, November 2002 "
                      "Copyright (C) 2000,2001,2002 Free Software Foundation, Inc."),
    ("GFDL-1.3-only", "GNU Free Documentation License Version 1.3, 3 November 2008 "
                      "Copyright (C) 2000, 2001, 2002, 2007, 2008 Free Software Foundation, Inc."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-1.1", "Mozilla Public License Version 1.1 1. Definitions. 1.0.1. Commercial Use means distribution or "
                "otherwise making"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. Contributor means each individual or "
                "legal entity that creates, contributes to"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under the Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal."),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("Artistic-1.0", "The Artistic License Preamble The intent of this document is to state the "
                     "conditions under which a Package may be copied"),
]
# A window with a notice has one of these words.
CUES = r"^(licen[cs].*|copyright|permission|redistribut.*|public|gnu|cc0)$"
LICENCE_FILE = r"(?i)^(licen[cs]es?|copying|unlicense)([._-].*)?$"


def usual_notices(spark: SparkSession) -> DataFrame:
    """``(licence, text)`` of common licences."""
    return spark.createDataFrame(NOTICES, "licence string, text string")


def _terms(text: str) -> Column:
    return F.filter(F.split(F.lower(text), r"[^a-z0-9]+"), lambda w: w != "")


def _cosines(windows: DataFrame, known: DataFrame, idf: DataFrame) -> DataFrame:
    """``(terms, licence, score)`` of each set of terms and each known notice that share one."""
    def weighted(sets: DataFrame, key: str) -> DataFrame:
        rows = sets.select(key, F.explode("terms").alias("term")).join(idf, "term")
        norms = rows.groupBy(key).agg(F.sqrt(F.sum(F.col("idf") * F.col("idf"))).alias("norm"))
        return rows.join(norms, key).select(key, "term", (F.col("idf") / F.col("norm")).alias("weight"))

    own = weighted(windows.select(F.col("terms").alias("window"), "terms"), "window")
    other = weighted(known, "notice").withColumnRenamed("weight", "_weight")
    return (own.join(other, "term").groupBy("window", "notice")
            .agg(F.least(F.lit(1.0), F.sum(F.col("weight") * F.col("_weight"))).alias("score"))
            .join(known.select("notice", "licence"), "notice")
            .select(F.col("window").alias("terms"), "licence", "score"))


def match_notices(files: DataFrame, templates: DataFrame, least: float = 0.75, words: int = 20,
                  step: int = 5) -> DataFrame:
    """``(path, licence, score)``: the licence that each file names first.

    Windows of ``words`` words begin every ``step`` words; those with a cue
    word are compared with the templates, by the terms that occur in any
    template.  Terms weigh the more, the fewer files and templates have them.
    From the first window that reaches ``least`` on, the best of the windows
    that overlap it decides.  Equal sets of terms are compared once, however
    many files have them.
    """
    known = (templates.select("licence", F.array_sort(F.array_distinct(_terms("text"))).alias("terms"))
             .withColumn("notice", F.xxhash64("licence", "terms")).distinct())
    # The vocabulary of the templates is as bounded as they are.
    vocabulary = known.select(F.explode("terms").alias("term")).agg(F.collect_set("term")).scalar()
    texts = (files.select("path", _terms("text").alias("words")).withColumn("_known", vocabulary)
             .where(F.size("words") > 0))
    starts = F.sequence(F.lit(0), F.size("words") - 1, F.lit(step))
    windows = F.transform(starts, lambda at: F.struct(at.alias("at"), F.slice("words", at + 1, words).alias("some")))
    windows = F.filter(windows, lambda w: F.exists(w["some"], lambda t: t.rlike(CUES)))
    windows = F.transform(windows, lambda w: F.struct(
        w["at"].alias("at"), F.array_sort(F.array_intersect(w["some"], F.col("_known"))).alias("terms")))
    # The texts are read once; what is kept of them is small.
    checkpoint_root(files.sparkSession)
    kept = texts.select("path", F.array_intersect("words", "_known").alias("held"), F.when(
        F.exists("words", lambda t: t.rlike(CUES)), windows).alias("windows")).checkpoint(eager=True)
    held = kept.select(F.explode("held").alias("term")).unionByName(known.select(F.explode("terms").alias("term")))
    total = kept.select(F.count(F.lit(1)).alias("n")).scalar() + known.select(F.count(F.lit(1)).alias("n")).scalar()
    idf = held.groupBy("term").agg((F.log((total + 1) / (F.count(F.lit(1)) + 1)) + 1).alias("idf"))
    passages = (kept.select("path", F.explode("windows").alias("w")).select("path", "w.at", "w.terms")
                .where(F.size("terms") > 0))
    scores = _cosines(passages.select("terms").distinct(), known, idf).where(F.col("score") >= least)
    best = scores.groupBy("terms").agg(F.max(F.struct("score", "licence")).alias("best"))
    found = passages.join(best, "terms").select("path", "at", "best")
    first = found.groupBy("path").agg(F.min("at").alias("_first"))
    return (found.join(first, "path").where(F.col("at") < F.col("_first") + words)
            .groupBy("path").agg(F.max(F.struct("best.score", -F.col("at"), "best.licence")).alias("best"))
            .select("path", F.col("best.licence").alias("licence"), F.col("best.score").alias("score")))


def scan_licences(files: DataFrame, templates: DataFrame, least: float = 0.75) -> DataFrame:
    """``files`` (``path``, ``text``) with ``licence``, ``score`` and ``licence_from``.

    ``licence_from`` is the file's own path for a notice in it, or the licence
    file in the nearest directory above; all three are NULL where neither is
    found.  Columns of these names in ``files`` give way.  Files with a NULL
    path or text have no notice; rows with the same path share what is found.
    """
    found = match_notices(files, templates, least)
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    licensed = (found.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
                .groupBy(folder.alias("above"))
                .agg(F.max(F.struct("score", "licence", "path")).alias("given")))
    steps = F.split("folder", "/")
    folders = (files.where("path is not null").select(folder.alias("folder")).distinct()
               .withColumn("depth", F.explode(F.sequence(F.lit(0), F.size(steps))))
               .withColumn("above", F.array_join(F.slice(steps, F.lit(1), F.col("depth")), "/")))
    nearest = (folders.join(licensed, "above").groupBy("folder")
               .agg(F.max_by("given", "depth").alias("given")))
    new = ("licence", "score", "licence_from")
    rows = files.select(*(c for c in files.columns if c not in new)).withColumn("_folder", folder)
    own = found.select(F.col("path").alias("_path"), F.col("licence").alias("_l"), F.col("score").alias("_s"))
    rows = (rows.join(own, F.col("path") == F.col("_path"), "left")
            .join(nearest, F.col("_folder") == F.col("folder"), "left"))
    has = F.col("_l").isNotNull()
    return rows.select(*(c for c in files.columns if c not in new),
                       F.coalesce("_l", "given.licence").alias("licence"),
                       F.coalesce("_s", "given.score").alias("score"),
                       F.when(has, F.col("path")).otherwise(F.col("given.path")).alias("licence_from"))
