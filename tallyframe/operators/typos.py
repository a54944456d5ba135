"""Names that differ by one or two characters, found by what they share instead of comparing all pairs."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from tallyframe.functions import names, policy
from tallyframe.operators.ingest import document_lines

#: Names are cut into this many parts, of which two changes can spoil two.  More parts make keys longer and more.
PARTS = 5
MIN_LENGTH, MOST_CHANGES = 6, 2
#: By how much the longer name is longer, and how far its middle stands to the right of that of the other.
_SHIFTS = [(0, -1), (0, 0), (0, 1), (1, 0), (1, 1), (2, 0), (2, 1), (2, 2)]


def _keys(name: Column, shifts: list[tuple[int, int]]) -> Column:
    """A key for each pair of parts that may be spoilt and each shift: the rest of the name, as the shorter one has it."""
    variants = F.array(*[F.struct(*[F.lit(v).alias(k) for k, v in zip(("first", "second", "longer", "moved"), (i, j, *shift))])
                         for i, j in combinations(range(PARTS), 2) for shift in shifts if j > i + 1 or shift[1] == 0])

    def key(v: Column) -> Column:
        length = F.length(name) - v["longer"]

        def cut(part: Column) -> Column:
            return F.floor(length * part / PARTS).cast("int")
        middle, after = cut(v["first"] + 1), cut(v["second"] + 1)
        return F.xxhash64(length, v["first"], v["second"], F.substring(name, F.lit(1), cut(v["first"])),
                          F.substring(name, middle + v["moved"] + 1, cut(v["second"]) - middle),
                          F.substring(name, after + v["longer"] + 1, length - after))
    return F.array_distinct(F.transform(variants, key))


def similar_names(uses: DataFrame) -> DataFrame:
    """``(kind, name_a, name_b, distance, uses_a, uses_b)`` for all names of one kind that are one or two changes apart.

    ``uses`` has one row ``(kind, name, uses)`` per different name.  A change is one inserted, deleted or replaced
    character.  ``name_a`` comes first in code-point order.
    """
    short = uses.select("kind", F.col("name").alias("one"), F.col("uses").alias("one_uses"), F.explode(_keys(F.col("name"), [(0, 0)])).alias("key"))
    long = uses.select("kind", F.col("name").alias("other"), F.col("uses").alias("other_uses"), F.explode(_keys(F.col("name"), _SHIFTS)).alias("key"))
    met = short.join(long, ["kind", "key"]).filter(F.col("one") != F.col("other"))
    close = met.withColumn("distance", F.levenshtein("one", "other", MOST_CHANGES)).filter("distance > 0")
    swap = F.col("other") < F.col("one")
    sides = {f"{column}_{end}": F.when(swap if end == "a" else ~swap, F.col(f"other{suffix}")).otherwise(F.col(f"one{suffix}"))
             for column, suffix in (("name", ""), ("uses", "_uses")) for end in "ab"}
    pairs = close.select("kind", "distance", *[value.alias(name) for name, value in sides.items()])
    return pairs.dropDuplicates(["kind", "name_a", "name_b"]).select("kind", "name_a", "name_b", "distance", "uses_a", "uses_b")


def name_uses(log: DataFrame) -> DataFrame:
    """``(kind, name, uses)``: folded counterparty names per parsed document, and folded item names per stored line."""
    parties = log.filter(F.col("outcome") == policy.PARSED).select(F.lit("counterparty").alias("kind"), F.col("entity_name").alias("name"))
    items = document_lines(log, policy.DOC_TYPES).select(F.lit("item").alias("kind"), F.col("item_name").alias("name"))
    exact = parties.union(items).filter("name IS NOT NULL").groupBy("kind", "name").agg(F.count("*").alias("n"))
    return exact.groupBy("kind", names.folded_name(F.col("name")).alias("name")).agg(F.sum("n").alias("uses"))


def name_typos(log: DataFrame) -> DataFrame:
    """Counterparty and item names that one or two misread characters may have split."""
    return similar_names(name_uses(log).filter(F.length("name") >= MIN_LENGTH))
