"""One identity for all spellings of a person's ID."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staffgap.functions import normalize_id, strip_accents
from staffgap.operators.components import component_roots
from staffgap.operators.stores import shortened
from staffgap.sources.workspace import write_once


def name_words(name: Column) -> Column:
    """The words of a name, each once and in order, so that word order and repeats don't matter."""
    words = F.split(strip_accents(F.upper(name)), "[^A-Z0-9]+")
    return F.array_join(F.array_sort(F.array_distinct(F.filter(words, lambda word: word != ""))), " ")


def neighbours_swapped(one: str, other: str) -> Column:
    """Whether one text becomes the other by swapping two characters next to each other."""
    a, length = F.col(one), F.length(one)

    def swapped(at: Column) -> Column:
        return F.concat(F.substring(a, F.lit(1), at - 1), F.substring(a, at + 1, F.lit(1)), F.substring(a, at, F.lit(1)), F.substring(a, at + 2, length))

    return (length == F.length(other)) & (length > 1) & F.exists(F.sequence(F.lit(1), F.greatest(length - 1, F.lit(1))), lambda at: swapped(at) == F.col(other))


def person_identity_map(*feeds: tuple[DataFrame, str]) -> DataFrame:
    """The identity of every person ID in the feeds: ``person_id``, ``identity_id``.

    Each feed comes with its ID column and has names in ``nombre``. IDs of one name that are
    one typing mistake apart (a character inserted, deleted or replaced, or two
    neighbours swapped) belong to one person, directly or through others. The
    person's identity is the ID with the most rows, the smallest if several
    have as many.

    IDs one mistake apart become equal when each loses at most one character.
    So IDs meet on their name and what is left of them, where no more can meet
    than there are characters to put back, however many people share a name.
    """
    rows = [df.select(normalize_id(F.col(column)).alias("person_id"), name_words(F.col("nombre")).alias("name")) for df, column in feeds]
    named = reduce(DataFrame.union, rows).where("person_id != ''").groupBy("person_id", "name").agg(F.count("*").alias("n"))
    named = write_once(named, "person-names")
    ids = named.groupBy("person_id").agg(F.sum("n").alias("n"))

    meeting = named.where("name != ''").select("person_id", "name", F.explode(shortened("person_id", 1)).alias("rest"))
    one, other = (meeting.select(F.col("person_id").alias(side), "name", "rest") for side in ("a", "b"))
    pairs = one.join(other, ["name", "rest"]).where("a < b").select("a", "b").distinct()
    roots = component_roots(pairs.where((F.levenshtein("a", "b") <= 1) | neighbours_swapped("a", "b")))

    members = ids.join(roots, F.col("person_id") == F.col("node"), "left").select("person_id", "n", F.coalesce("root", "person_id").alias("root"))
    members = write_once(members, "person-roots")
    chosen = members.groupBy("root").agg(F.min(F.struct(-F.col("n"), "person_id"))["person_id"].alias("identity_id"))
    return members.join(chosen, "root").select("person_id", "identity_id")
