"""What a load would change, found through hashes instead of whole rows.

A load is kept as a small tree: its rows fall into groups by key, every group
has a digest of its rows, and below it lie the hashes of single rows.  Two
loads are compared by the digests of their groups, and only groups that differ
are opened.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.modeling import materialize

# Groups of rows per load.
GROUPS = 64


def _digest() -> Column:
    """Number of rows and sums of both halves of their hashes: equal for equal rows in any order, repeats counted."""
    return F.struct(
        F.count(F.lit(1)).alias("rows"), F.sum(F.shiftrightunsigned("row_hash", 32)).alias("high"), F.sum(F.col("row_hash").bitwiseAND(0xFFFFFFFF)).alias("low"))


@dataclass
class LoadDigest:
    """A load's row hashes by group, and the digest of each group."""

    rows: DataFrame
    groups: dict[int, tuple]

    @classmethod
    def of(cls, df: DataFrame, key: str, groups: int = GROUPS) -> LoadDigest:
        """Read a table once and store its hashes, in a folder per group.  ``key`` may be null and repeat."""
        # Nulls are told from values, since they leave a hash as it is.
        row_hash = F.xxhash64(*(value for c in df.columns for value in (F.col(c).isNull(), F.col(c))))
        hashed = df.select(F.col(key).cast("string").alias("record_key"), row_hash.alias("row_hash"))
        grouped = hashed.withColumn("row_group", F.pmod(F.xxhash64("record_key"), F.lit(groups)).cast("int"))
        # Few files per group, but a large group isn't left to one task.
        stored = materialize(grouped.hint("rebalance", "row_group"), ["row_group"])
        return cls(stored, {r[0]: tuple(r[1]) for r in stored.groupBy("row_group").agg(_digest()).collect()})

    def opened(self, groups: list[int]) -> DataFrame:
        """Digest of every key in some groups; the others' files aren't read."""
        return self.rows.where(F.col("row_group").isin(groups)).groupBy("record_key").agg(_digest().alias("digest"))


def changed_records(old: LoadDigest, new: LoadDigest) -> DataFrame:
    """Keys whose rows differ between two loads: record_key, change, rows_before and rows_after."""
    differing = sorted(g for g in old.groups.keys() | new.groups.keys() if old.groups.get(g) != new.groups.get(g))
    before, after = (load.opened(differing).select(F.col("record_key").alias(side), F.col("digest").alias(f"{side}_rows")) for load, side in ((old, "before"), (new, "after")))
    both = before.join(after, F.col("before").eqNullSafe(F.col("after")), "full").where(~F.col("before_rows").eqNullSafe(F.col("after_rows")))
    change = F.when(F.col("before_rows").isNull(), "added").when(F.col("after_rows").isNull(), "removed").otherwise("changed")
    return both.select(
        F.coalesce("before", "after").alias("record_key"), change.alias("change"),
        F.coalesce("before_rows.rows", F.lit(0)).cast("long").alias("rows_before"), F.coalesce("after_rows.rows", F.lit(0)).cast("long").alias("rows_after"))
