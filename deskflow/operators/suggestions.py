"""Solved tickets whose notes may help with an open one.

Titles repeat a lot, so tickets are compared by their distinct sets of words and
a set's tickets are added afterwards.  Two sets that share enough words also
share one of their rarest, so only sets with a rare word in common are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskflow.functions.ordering import top_k_per_group

ALIKE = 0.5
SUGGESTED = 3
ENDED = ("Resolved", "Closed", "Cancelled")


def _with_words(tickets: DataFrame) -> DataFrame:
    """``words``: the sorted distinct words of the title; tickets without any are left out."""
    found = F.regexp_extract_all("title", F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))
    return tickets.withColumn("words", F.array_sort(F.array_distinct(F.transform(found, F.lower)))).filter("size(words) > 0")


def _by_rare_word(sets: DataFrame, frequency: DataFrame) -> DataFrame:
    """Each set of words once for each of its ``rare`` ones, as many as make sure that similar sets meet."""
    ranked = sets.select("*", F.explode("words").alias("word")).join(frequency, "word").groupBy(*sets.columns).agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("ranked"))
    enough = F.size("words") - F.ceil(F.size("words") * ALIKE).cast("int") + 1
    rarest = ranked.withColumn("rare", F.slice("ranked", F.lit(1), enough).word).drop("ranked")
    return rarest.withColumn("word", F.explode("rare"))


def suggest_resolutions(tickets: DataFrame) -> DataFrame:
    """For every unresolved ticket the three solved ones most like it:
    ``ticket_id, pos, solved_id, similarity, resolution_notes``.

    Similarity is the share of common words among all words of both titles, and
    at least ``ALIKE``.  Ties go to the ticket resolved last, then to the newest.
    """
    waiting = _with_words(tickets.filter(~F.col("status").isin(*ENDED))).select(F.col("id").alias("ticket_id"), "words")
    newest = [F.desc_nulls_last("resolved_at"), F.desc("solved_id")]
    solved = _with_words(tickets.filter(F.col("status").isin("Resolved", "Closed") & F.col("resolution_notes").rlike(r"(?U)\S"))).select(
        F.col("id").alias("solved_id"), "words", "resolved_at", "resolution_notes")
    best = top_k_per_group(solved.drop("resolution_notes"), ["words"], newest, SUGGESTED, "place").groupBy("words").agg(
        F.collect_list(F.struct("solved_id", "resolved_at")).alias("best"))

    asked = waiting.select("words").distinct()
    frequency = asked.union(best.select("words")).distinct().select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    pairs = _by_rare_word(asked, frequency).select("word", F.col("words").alias("asked"), F.col("rare").alias("asked_rare")).join(
        _by_rare_word(best, frequency), "word")
    # Two sets may meet at several rare words; the first of those counts.
    once = pairs.filter(F.array_intersect("asked_rare", "rare")[0] == F.col("word"))
    shared = F.size(F.array_intersect("asked", "words"))
    alike = once.withColumn("similarity", shared / (F.size("asked") + F.size("words") - shared)).filter(F.col("similarity") >= ALIKE)
    suggested = top_k_per_group(alike.select("asked", "similarity", F.inline("best")), ["asked"], [F.desc("similarity"), *newest], SUGGESTED)
    return waiting.join(suggested, F.col("words") == F.col("asked")).join(solved.select("solved_id", "resolution_notes"), "solved_id").select(
        "ticket_id", "pos", "solved_id", "similarity", "resolution_notes")


SUGGEST_RESOLUTIONS_SQL = r"""
WITH t AS (
    SELECT *, list_distinct(list_transform(regexp_extract_all(title, '[\p{L}\p{Nd}]+'), lambda x: lower(x))) AS words FROM tickets),
pairs AS (
    SELECT o.id AS ticket_id, s.id AS solved_id, s.resolved_at, s.resolution_notes,
           len(list_intersect(o.words, s.words)) AS shared, len(o.words) + len(s.words) AS total
    FROM t o JOIN t s ON o.status NOT IN ('Resolved', 'Closed', 'Cancelled') AND s.status IN ('Resolved', 'Closed')
    WHERE regexp_matches(s.resolution_notes, '\S') AND len(o.words) > 0),
ranked AS (
    SELECT *, CAST(shared AS DOUBLE) / (total - shared) AS similarity, CAST(ROW_NUMBER() OVER (
        PARTITION BY ticket_id ORDER BY shared / (total - shared) DESC, resolved_at DESC NULLS LAST, solved_id DESC) AS INTEGER) AS pos
    FROM pairs WHERE 2 * shared >= total - shared)
SELECT ticket_id, pos, solved_id, similarity, resolution_notes FROM ranked WHERE pos <= 3
"""
