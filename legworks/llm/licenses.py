"""Finding licence names, notices and whole licences in texts by diagonal voting.

Every run of two and of four neighbouring words of a text is looked up among those of the templates. A hit at
word p of the text and word q of a template votes for the diagonal p - q, where the template would start.
A short name counts where its diagonal has all votes. Longer templates may have lost or gained words,
so diagonals that lie close together are merged, and the span they cover is kept if it has enough of the
template's runs; repeating some of them adds nothing. Licences that share most of their words are told apart by
keeping the best one where several start at about the same word. All steps are DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legworks.llm.license_texts import LICENSES


class Template(NamedTuple):
    """A text to look for, and how much it may be changed."""

    text: str
    label: str
    #: Words per run looked up: 2 or 4. Runs of two must also follow each other in the template's order.
    run: int
    #: Share of the template's runs that a place must have.
    enough: float
    #: Diagonals at most this far apart belong to one place.
    apart: int


#: Names that count exactly where their words follow each other, with their labels.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Notices that also count with some words changed, with their labels.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache",
    "you can redistribute it and or modify it under the terms of the gnu general public license": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc",
}
TEMPLATES = [
    *(Template(text, label, 2, 1.0, 0) for text, label in NAMES.items()),
    *(Template(text, label, 2, 0.7, 3) for text, label in NOTICES.items()),
    *(Template(text, label, 4, 0.6, 12) for label, text in LICENSES),
]
#: Whole licences that start at most this many words apart compete for the same place.
SAME_PLACE = 30
#: SQL for the most word runs of a template that a span has in the template's order: ``best`` holds, for each
#: place in the template, the longest such row of them that ends there.
IN_ORDER = """aggregate(
    array_sort(flatten(transform(found, d -> transform(d.places, at -> struct(d.diagonal + at as p, -at as back))))),
    array_repeat(0, grams),
    (best, hit) -> transform(best, (n, at) -> if(at = -hit.back, greatest(n, 1 + coalesce(array_max(slice(best, 1, at)), 0)), n)),
    best -> array_max(best)
)"""
WORDS = r"filter(split(lower(coalesce(text, '')), '[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+'), w -> w <> '')"
#: SQL for the hashes of all runs of two words, and from those of all runs of four.
TWO = "if(size(words) > 1, transform(sequence(0, size(words) - 2), i -> xxhash64(words[i], words[i + 1])), array())"
FOUR = "if(size(two) > 2, transform(sequence(0, size(two) - 3), i -> xxhash64(two[i], two[i + 2])), array())"


def template_runs(spark: SparkSession, templates: Iterable[Template]) -> DataFrame:
    """One row per run of each template: its hash ``gram``, its place ``at``, and the template's properties."""
    rows = [F.struct(F.lit(n).alias("template"), *[F.lit(value).alias(name) for name, value in t._asdict().items()]) for n, t in enumerate(templates)]
    table = spark.range(1).select(F.inline(F.array(*rows)))
    runs = table.withColumn("words", F.expr(WORDS)).withColumn("two", F.expr(TWO)).withColumn("runs", F.when(F.col("run") == 2, F.col("two")).otherwise(F.expr(FOUR)))
    # A plain posexplode adds a filter on the size of the runs, which Spark pushes down and works out anew for every word.
    return runs.select("template", "label", "run", "enough", "apart", F.size("runs").alias("grams"), F.posexplode_outer("runs").alias("at", "gram"))


def scan_licenses(docs: DataFrame, templates: Iterable[Template] = TEMPLATES) -> DataFrame:
    """One row per document with the licence names, notices and whole licences in its text.

    Words are runs of a-z, 0-9 and non-ASCII characters in lower case. n_words counts them, n_base the
    places of a name, first_word and last_word are the smallest and largest word such a place starts at
    (from 0, null without one). base_labels has the labels of names found, labels those of all templates,
    both sorted and joined by commas, empty where there are none. score is the largest share of
    a template that a kept place has, 0 without one. Names are the templates that must be there unchanged.
    A null text counts as empty. Documents are told apart by doc_id and text, so repeated rows come out
    alike. Only the columns doc_id and text are read. ``templates`` is held in the driver and by every task.
    """
    runs = template_runs(docs.sparkSession, templates)
    listed = ", ".join(f"{r['gram']}L" for r in runs.where("gram is not null").select("gram").distinct().collect())

    def hits(column: str) -> str:
        # The last place lies past the end, where get gives null.
        return f"transform(filter(sequence(0, size({column})), i -> get({column}, i) in ({listed})), i -> struct(i as p, {column}[i] as gram))"

    words = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.expr(WORDS).alias("words"))
    found = (
        words.select("doc_id", "text_hash", F.expr(TWO).alias("two")).select("doc_id", "text_hash", "two", F.expr(FOUR).alias("four"))
        .select("doc_id", "text_hash", F.explode(F.expr(f"concat({hits('two')}, {hits('four')})")).alias("hit"))
        .select("doc_id", "text_hash", "hit.*")
    )
    votes = (
        found.join(F.broadcast(runs), "gram")
        .groupBy("doc_id", "text_hash", "template", "label", "run", "enough", "apart", "grams", (F.col("p") - F.col("at")).alias("diagonal"))
        .agg(F.collect_set("at").alias("places")).where("enough < 1 or size(places) = grams")
    )
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    nearby = Window.partitionBy("doc_id", "text_hash", "run").orderBy("diagonal").rangeBetween(-SAME_PLACE, SAME_PLACE)
    spans = (
        votes.withColumn("starts", (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > F.col("apart")).cast("int"))
        .withColumn("span", F.sum("starts").over(along))
        .groupBy("doc_id", "text_hash", "template", "label", "run", "enough", "grams", "span")
        .agg(F.min("diagonal").alias("diagonal"), F.collect_list(F.struct("diagonal", "places")).alias("found"))
        .withColumn("share", F.size(F.array_distinct(F.flatten("found.places"))) / F.col("grams")).where("share >= enough")
        .withColumn("share", F.when((F.col("run") == 2) & (F.col("enough") < 1), F.expr(IN_ORDER) / F.col("grams")).otherwise(F.col("share")))
        .where("share >= enough").withColumn("best", F.max("share").over(nearby)).where("run = 2 or share = best")
    )
    joined = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    exact = F.col("enough") == 1
    base = F.when(exact, F.col("diagonal")).cast("long")
    found = spans.groupBy(F.col("doc_id").alias("d"), F.col("text_hash").alias("h")).agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"), joined("label").alias("labels"), F.max("share").alias("score"),
    )
    counts = words.select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"))
    return counts.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
