"""Find license notices by diagonal voting.

Every run of k words of a document is hashed and joined to the places where
license templates hold the same run.  Hits of one copy of a template share the
difference between the two positions, so they vote for that diagonal; a notice
with inserted or missing words votes for neighbouring diagonals, which are
merged.  A candidate counts when it covers enough of its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sentinela.llm.columns import ascii_lower, free_name, plain_words, text_of, with_new
from sentinela.operators.crowded import join_crowded
from sentinela.plans.extract import read_table

#: Phrases that name a license wherever they stand, with their labels.
PHRASES = (
    ("gnu general public license", "gpl"),
    ("apache license", "apache"),
    ("cc by", "cc-by"),
    ("mit license", "mit"),
)
#: The wording of common notices, with their labels.
NOTICES = (
    ("all rights reserved", "all-rights-reserved"),
    ("cc by nc", "cc-by-nc"),
    ("cc by sa", "cc-by-sa"),
    ("released into the public domain", "public-domain"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
     "Software", "mit"),
    ("you may not use this file except in compliance with the License. You may obtain a copy of the License at "
     "http://www.apache.org/licenses/LICENSE-2.0", "apache"),
    ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation", "gpl"),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
     "the following conditions are met", "bsd"),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License", "cc-by"),
)
WIDTHS = (2, 4)
LEAST_COVERED = 0.7
#: A notice of at least so many words may have words inserted or missing.
LOOSE_LENGTH = 10
DRIFT = 3


def word_runs(words: Column, width: int) -> Column:
    """Structs (gram, at): the hash of each run of ``width`` words and the position of its first."""
    return F.when(F.size(words) < width, F.array().cast("array<struct<gram:bigint,at:int>>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.struct(
            F.xxhash64(*[F.get(words, i + k) for k in range(width)]).alias("gram"), i.alias("at"))))


def template_places(spark: SparkSession, phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """One row per run of words in each template; its size is fixed by the templates."""
    rows = [(i, text, label, i < len(phrases)) for i, (text, label) in enumerate((*phrases, *notices))]
    templates = spark.createDataFrame(rows, "template int, text string, label string, phrase boolean")
    templates = templates.withColumn("words", plain_words(ascii_lower(F.col("text"))))
    short, long = WIDTHS
    templates = templates.withColumn("width", F.when(F.size("words") < long, short).otherwise(long))
    runs = F.when(F.col("width") == short, word_runs(F.col("words"), short)).otherwise(word_runs(F.col("words"), long))
    return templates.select("template", "label", "phrase", "width", F.size("words").alias("length"),
                            F.explode(runs).alias("run")).select("*", "run.gram", F.col("run.at").alias("place")).drop("run")


def find_notices(texts: DataFrame, templates: DataFrame) -> DataFrame:
    """The notices in each text; ``texts`` has ``text_key``, which equal texts share, and ``text``.

    Returns text_key, label, phrase, first_word, last_word and covered (the
    share of the template's words that were found).
    """
    words = texts.select("text_key", plain_words(ascii_lower(F.col("text"))).alias("words"))
    runs = words.select("text_key", F.explode(F.concat(*[word_runs(F.col("words"), w) for w in WIDTHS])).alias("run"))
    # Equal texts give equal hits, which collapse before the shuffle.
    hits = runs.select("text_key", "run.gram", "run.at").join(F.broadcast(templates), "gram").drop("gram").distinct()
    names = ["text_key", "template", "label", "phrase", "width", "length"]
    diagonals = hits.groupBy(*names, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.collect_list("place").alias("places"), F.min("at").alias("first_word"),
        (F.max("at") + F.first("width") - 1).alias("last_word"))
    drift = F.when(F.col("length") >= LOOSE_LENGTH, DRIFT).otherwise(0)
    along = Window.partitionBy("text_key", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > drift, F.lit(True)).cast("int")
    merged = (diagonals.withColumn("apart", apart)
              .withColumn("notice", F.sum("apart").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy(*names, "notice").agg(
                  F.flatten(F.collect_list("places")).alias("places"), F.min("first_word").alias("first_word"),
                  F.max("last_word").alias("last_word")))
    seen = F.array_distinct(F.flatten(F.transform(
        "places", lambda p: F.sequence(p, p + F.col("width") - 1))))
    covered = F.size(seen) / F.col("length")
    enough = F.when(F.col("length") >= LOOSE_LENGTH, LEAST_COVERED).otherwise(1.0)
    return merged.withColumn("covered", covered).where(F.col("covered") >= enough).select(
        "text_key", "label", "phrase", "first_word", "last_word", "covered")


def label_licenses(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``notices`` (structs of label, phrase, first_word, last_word, covered) to every row.

    Texts without a notice, NULL and empty ones get an empty array.  Columns
    that already have this name are replaced.
    """
    key = free_name(df, "_text_key")
    digest = F.md5(text_of(df[text]).cast("binary"))
    texts = df.select(digest.alias("text_key"), text_of(df[text]).alias("text"))
    found = find_notices(texts, template_places(df.sparkSession)).groupBy(F.col("text_key").alias(key)).agg(
        F.array_sort(F.collect_list(F.struct("first_word", "last_word", "label", "phrase", "covered"))).alias("notices"))
    kept = df.drop(*[c for c in df.columns if c.lower() == "notices"]).withColumn(key, digest)
    joined = join_crowded(kept, found, key, "left").drop(key)
    return with_new(joined, notices=F.coalesce("notices", F.array().cast(joined.schema["notices"].dataType)))


def license_notices_query(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document, the license phrases found and the labels of all notices."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    sized = documents.withColumn("n_words", F.size(plain_words(ascii_lower(text_of("text")))).cast("long"))
    labels = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda n: n["label"]))), ",")
    return label_licenses(sized).select("doc_id", "n_words", "notices", F.filter(
        "notices", lambda n: n["phrase"]).alias("base")).select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.get("base", F.lit(0))["first_word"].cast("long").alias("first_word"),
        F.get("base", F.size("base") - 1)["first_word"].cast("long").alias("last_word"),
        labels(F.col("base")).alias("base_labels"), labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.transform("notices", lambda n: n["covered"])), F.lit(0.0)).alias("score"))
