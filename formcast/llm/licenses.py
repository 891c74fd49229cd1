"""Finding license notices in texts by diagonal voting.

Hashes of every run of three words are joined with those of a set of known notices. A hit votes for the diagonal on which
the notice would lie in the document (place in the text less place in the notice). Votes on one diagonal are counted, and
diagonals close to each other are merged, so that a few words put in or left out do not break a match; a merged match is kept if it covers most of
the notice within a span of about the notice's length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from formcast.llm.common import read_table, rolling_hashes, split_words

#: Phrases that name a license by themselves: all their words must stand there in order.
PHRASES = {
    "mit": ("under the mit license",),
    "apache-2": ("apache license version 2",),
    "cc-by-nc": ("cc by nc",),
}

#: Opening sentences of common license notices, by label.
NOTICES = {
    "apache-2": (
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
    ),
    "bsd": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    ),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license",),
    "cc-by-sa": ("this work is licensed under a creative commons attribution sharealike 4 0 international license",),
    "gpl-3": (
        "licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by "
        "the free software foundation either version 3 of the license or at your option any later version",
    ),
    "mit": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
    ),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0",),
    "unlicense": ("this is free and unencumbered software released into the public domain",),
}

GRAM = (0, 1, 2)
#: Words that no text can hold, put before every document.
MARKER = (" ", " ", " ")
#: Words that may be put in or left out between two parts of a match.
DRIFT = 3
LEAST_COVER = 0.8

#: Lower-case words are runs of digits, ASCII letters and all characters beyond ASCII.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"


def notice_table(spark: SparkSession, phrases: dict[str, tuple[str, ...]], notices: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row for each phrase and notice: notice, label, exact (a phrase) and words; and the marker, without a label.

    Each needs three words or more.
    """
    texts = [(label, exact, text.split()) for exact, group in ((True, phrases), (False, notices)) for label, found in sorted(group.items()) for text in found]
    texts.append((None, True, list(MARKER)))
    return spark.createDataFrame([(n, *row) for n, row in enumerate(texts)], "notice int, label string, exact boolean, words array<string>")


def find_notices(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """One row for each place of a notice in a document: the columns of ``docs`` but words, label, exact, first_word and cover.

    ``cover`` is the part of the notice's word runs that the text holds in order. Every document also gives one row with a
    null label: its words are led by a marker that the join always hits, so that texts are read only once.
    """
    kept = [c for c in docs.columns if c != "words"]
    grams = rolling_hashes(notices, GRAM).select("hash", "notice", "label", "exact", F.col("place").alias("at"), (F.size("words") - 2).alias("grams"))
    marked = docs.withColumn("words", F.concat(F.array(*map(F.lit, MARKER)), "words"))
    hits = rolling_hashes(marked, GRAM).join(F.broadcast(grams), "hash").withColumn("place", F.col("place") - len(MARKER))
    votes = hits.groupBy(*kept, "notice", "label", "exact", "grams", (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.count("*").alias("votes"), F.min("place").alias("first_word"), (F.max("place") + 2).alias("last_word"))
    found = [*kept, "label", "exact", "first_word", "cover"]
    whole = votes.where("exact AND votes = grams").withColumn("cover", F.lit(1.0)).select(*found)
    # Join diagonals of a notice at most DRIFT apart, then verify the cover and the length of the span.
    along = Window.partitionBy(*kept, "notice").orderBy("diagonal")
    opens = F.coalesce((F.col("diagonal") - F.lag("diagonal").over(along) > DRIFT).cast("int"), F.lit(1))
    merged = votes.where("NOT exact").withColumn("_opens", opens).withColumn("_match", F.sum("_opens").over(along)).groupBy(*kept, "label", "exact", "notice", "grams", "_match").agg(
        F.sum("votes").alias("votes"), F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word"))
    fits = F.col("last_word") - F.col("first_word") < 1.25 * (F.col("grams") + 2) + DRIFT
    merged = merged.withColumn("cover", F.least(F.lit(1.0), F.col("votes") / F.col("grams"))).where((F.col("cover") >= LEAST_COVER) & fits)
    return whole.unionByName(merged.select(*found))


def scan_licenses(docs: DataFrame, phrases: dict[str, tuple[str, ...]] = PHRASES, notices: dict[str, tuple[str, ...]] = NOTICES) -> DataFrame:
    """For every row of ``docs``: doc_id, n_words, n_base, first_word, last_word, base_labels, labels and score.

    The base columns count the places of whole phrases and where the first and last start, from word 0; labels are distinct,
    in order and joined by commas, empty without any. ``score`` is the best cover of a phrase or notice. Null and empty
    texts have no words. Rows that repeat an id are scanned each for itself.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), "doc_id", split_words(F.col("text"), _SEPARATORS).alias("words"))
    found = find_notices(rows.withColumn("n_words", F.size("words").cast("long")), notice_table(docs.sparkSession, phrases, notices))
    labelled = F.col("label").isNotNull()
    base = labelled & F.col("exact")
    labels = lambda which: F.array_join(F.array_sort(F.collect_set(F.when(which, F.col("label")))), ",")
    return found.groupBy("_row", "doc_id", "n_words").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("first_word"))).cast("long").alias("first_word"), F.max(F.when(base, F.col("first_word"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(labelled).alias("labels"), F.coalesce(F.max(F.when(labelled, F.col("cover"))), F.lit(0.0)).alias("score")).drop("_row")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, root, "documents"))
