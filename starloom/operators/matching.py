"""Record linkage: people registered several times despite typing errors in their names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.modeling import materialize

# Edits (insertions, deletions, replacements) that may separate two spellings of a name.
MOST_EDITS = 2


def _segment(length: Column, n: int, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and length of one of the nearly equal parts of a text."""
    short, longer = (length / parts).cast("int"), F.pmod(length, F.lit(parts))
    return short * n + F.greatest(F.lit(0), n - parts + longer), short + (F.lit(n) >= parts - longer).cast("int")


def _pieces(name: Column, edits: int, probing: bool) -> Column:
    """Parts of a name by which it finds similar ones.

    A name is cut into one part more than there may be edits, so that one
    part at least is found unchanged in any similar name, shifted by no more
    than the edits before and after it allow.  A probing name therefore gives
    its own text at these places, for each length that a shorter or equally
    long partner may have.
    """
    parts, found = edits + 1, []
    for less in range(parts if probing else 1):
        length = F.length(name) - less
        for n in range(parts):
            start, size = _segment(length, n, parts)
            low, high = (max(-n, less - edits + n), min(n, less + edits - n)) if probing else (0, 0)
            found += [F.struct(length.alias("length"), F.lit(n).alias("part"), F.substring(name, start + shift + 1, size).alias("piece")) for shift in range(low, high + 1)]
    return F.array_distinct(F.array(*found))


def similar_names(names: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Pairs (a, b) of different rows with equal ``birthdate`` and names at most ``edits`` apart.

    ``names`` holds ``node``, ``birthdate`` and ``name``, each name of a date
    once and longer than ``edits`` characters.  Only names that share a part
    meet, so that a common birthdate doesn't bring all its people together.
    """
    indexed, probing = (
        names.select("birthdate", F.col("node").alias(node), F.col("name").alias(f"name_{node}"), F.explode(_pieces(F.col("name"), edits, probes)).alias("p")).select("*", "p.*").drop("p")
        for node, probes in (("a", False), ("b", True)))
    candidates = indexed.join(probing, ["birthdate", "length", "part", "piece"]).where("a != b")
    return candidates.where(F.levenshtein("name_a", "name_b", edits) >= 0).select("a", "b").distinct()


def smallest_reachable(edges: DataFrame) -> DataFrame:
    """The smallest node that every node of the pairs (a, b) reaches, as node and first.

    Nodes take the smallest label around them, and then that label's own
    label, so that long chains close in few rounds.
    """
    edges = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = materialize(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("first")))
    while True:
        around = edges.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("first").alias("around"))
        nearer = labels.join(around, "node").select("node", F.least("first", "around").alias("first"), F.col("first").alias("before"))
        jumps = labels.select(F.col("node").alias("first"), F.col("first").alias("further"))
        after = materialize(nearer.join(jumps, "first").select("node", F.least("first", "further").alias("first"), "before"))
        if after.where("first != before").isEmpty():
            return after.select("node", "first")
        labels = after.select("node", "first")


def same_people(records: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Records that belong to a person with several records.

    ``records`` needs cst_id, first_name, last_name and birthdate; the result
    has its other columns too, and person_id (the lowest cst_id) and records
    (how many the person has).  Two records match with equal birthdates and
    upper-cased full names at most ``edits`` edits apart, and whoever is linked
    through others is the same person.  Records that lack one of the three
    values match nothing.
    """
    name = F.upper(F.concat_ws(" ", "first_name", "last_name"))
    filled = (F.length("first_name") > 0) & (F.length("last_name") > 0) & F.col("birthdate").isNotNull()
    known = materialize(records.where(filled).withColumn("name", name))
    # Equal names of a date are one node; storing it fixes its number.
    names = materialize(known.groupBy("birthdate", "name").agg(F.count(F.lit(1)).alias("held"), F.min("cst_id").alias("lowest")).withColumn(
        "node", F.monotonically_increasing_id()))
    people = names.join(smallest_reachable(similar_names(names, edits)), "node", "left").withColumn("person", F.coalesce("first", "node"))
    sizes = people.groupBy("person").agg(F.min("lowest").alias("person_id"), F.sum("held").alias("records")).where("records > 1")
    members = people.select("birthdate", "name", "person").join(sizes, "person")
    return known.join(members, ["birthdate", "name"]).select(*records.columns, "person_id", "records")
