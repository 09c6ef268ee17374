"""Similarity joins on short text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Different hashes of rests.  Rests that share one by chance cost a comparison, so
#: shorter hashes than those of 64 bits will do, and there is less to send.
REST_HASHES = 2**40


def _without(text: Column, place: Column) -> Column:
    """``text`` without the character at ``place``."""
    return F.concat(text.substr(F.lit(1), place - 1), text.substr(place + 1, F.length(text)))


def deletions(text: Column, most: int) -> Column:
    """All texts that are left after deleting up to ``most`` characters."""
    found = level = F.array(text)
    for _ in range(most):
        shorter = F.transform(level, lambda t: F.transform(F.sequence(F.lit(1), F.greatest(F.length(t), F.lit(1))), lambda place: _without(t, place)))
        level = F.array_distinct(F.flatten(shorter))
        found = F.array_union(found, level)
    return found


def similar_texts(texts: DataFrame, column: str, distance: int, number: str | None = None) -> DataFrame:
    """Pairs of different texts at most ``distance`` edits apart: ``a`` before ``b``, and their distance.

    ``texts`` holds each text once.  If so few insertions, deletions and
    replacements turn one text into another, deleting as many characters from
    either can make them equal.  So only texts that share such a rest are
    compared, and the work grows with the texts and their similar pairs, not
    with all pairs.  Each text has about length ** distance rests, so this is
    meant for names and codes and for small distances.

    Every rest is sent to other tasks with its text.  If the stored column
    ``number`` has a number of each text's own, that is sent instead, which is
    shorter, and only the texts of the pairs that were found are looked up.

    Spark takes the rests to be no larger than the texts.  So the texts are
    spread over all tasks first, and the join must sort the rests, not broadcast them.
    """
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    own = texts.select(F.col(number or column).alias("own"), F.col(column).alias("text"))
    rests = own.repartition(tasks, "own").select("own", F.explode(deletions(F.col("text"), distance)).alias("rest"))
    hashed = rests.select("own", F.pmod(F.xxhash64("rest"), F.lit(REST_HASHES)).alias("rest"))
    pairs = hashed.withColumnRenamed("own", "a").join(hashed.withColumnRenamed("own", "b").hint("merge"), "rest").where("a < b").select("a", "b").distinct()
    if number:
        for side in ("a", "b"):
            pairs = pairs.join(own.withColumnRenamed("own", side).hint("merge"), side).drop(side).withColumnRenamed("text", f"text_{side}")
        pairs = pairs.select(F.least("text_a", "text_b").alias("a"), F.greatest("text_a", "text_b").alias("b"))
    return pairs.withColumn("distance", F.levenshtein("a", "b", distance)).where(F.col("distance") >= 0)
