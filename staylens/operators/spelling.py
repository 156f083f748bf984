"""Match misspelt names to known ones without comparing every pair.

A known name is cut into one part more than the edits allowed. Whatever the edits,
one part stays whole and moves by no more places than there are edits, so only
names that share such a part near its place are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def plain_spelling(name: str | Column) -> Column:
    """Lower case, without blanks at the ends, runs of white space as one blank."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _part_start(length: Column, part: Column, parts: int) -> Column:
    return F.floor(length * part / F.lit(parts)).cast("int")


def _with_part(df: DataFrame, text: str, length: Column, parts: int) -> DataFrame:
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    df = df.select("*", length.alias("known_length"), part)
    start = _part_start(F.col("known_length"), F.col("part"), parts)
    end = _part_start(F.col("known_length"), F.col("part") + 1, parts)
    return df.withColumns({"start": start, "size": end - start})


def closest_names(names: DataFrame, known: DataFrame, max_distance: int) -> DataFrame:
    """For each of ``names`` (name), all of ``known`` (known) at the smallest distance.

    The distance counts inserted, deleted and replaced characters. Names with none
    within ``max_distance`` are left out. Both are compared as they are, once each.
    """
    parts = max_distance + 1
    cut = _with_part(known.select("known").distinct(), "known", F.length("known"), parts)
    cut = cut.select("known", "known_length", "part", F.expr("substring(known, start + 1, size)").alias("key"))
    lengths = F.explode(
        F.sequence(F.greatest(F.length("name") - max_distance, F.lit(0)), F.length("name") + max_distance)
    )
    asked = names.select("name").distinct().select("name", lengths.alias("of_length"))
    asked = _with_part(asked, "name", F.col("of_length"), parts)
    shift = F.explode(F.sequence(F.lit(-max_distance), F.lit(max_distance))).alias("shift")
    asked = asked.select("*", shift).where("start + shift >= 0 and start + shift + size <= length(name)")
    asked = asked.select("name", "known_length", "part", F.expr("substring(name, start + shift + 1, size)").alias("key"))
    pairs = asked.join(cut, ["known_length", "part", "key"]).select("name", "known").distinct()
    near = pairs.withColumn("distance", F.levenshtein("name", "known", max_distance)).where("distance >= 0")
    least = near.groupBy("name").agg(F.min("distance").alias("distance"))
    return near.join(least, ["name", "distance"]).select("name", "known", "distance")
