"""Exact grouped median without gathering a group into one task.

``percentile``/``median`` keep every distinct value of a group in one aggregation
buffer, and a window over the group sorts all of its rows in one task; both break
when one group holds a large share of the table. This operator finds the two middle
ranks by counting instead:

1. count each distinct (group, value) pair — a map-side-combined aggregate, so a
   hot group is spread over many keys;
2. place every distinct value in an order-preserving logarithmic bucket (64 per
   doubling) and count rows per (group, bucket): at most a few thousand rows per
   group, whose running sums locate the one or two buckets holding the middle ranks;
3. split only those buckets into 4096 equal-width sub-buckets and locate the middle
   ranks again, so even a bucket with very many distinct values (prices per square
   foot, say) is cut down before anything is sorted;
4. rank the distinct values of the one or two target sub-buckets, partitioned by
   (group, bucket, sub-bucket).

Every window runs over bucket counts or one narrow sub-bucket, never over a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per doubling of magnitude; 64 gives buckets about 1.1% wide.
BUCKETS_PER_OCTAVE = 64
# log2 of the smallest positive double is about -1074.
_LOG_FLOOR = 1075 * BUCKETS_PER_OCTAVE
_TOP = 1 << 40


def value_bucket(v: Column) -> Column:
    """An integer that never decreases as ``v`` increases (NaN sorts last, as in Spark)."""
    mag = F.floor(F.log2(F.abs(v)) * F.lit(BUCKETS_PER_OCTAVE)) + F.lit(_LOG_FLOOR + 1)
    return (
        F.when(F.isnan(v), F.lit(_TOP + 1))
        .when(v == F.lit(float("inf")), F.lit(_TOP))
        .when(v == F.lit(float("-inf")), F.lit(-_TOP))
        .when(v == 0, F.lit(0))
        .when(v > 0, mag)
        .otherwise(-mag)
        .cast("long")
    )


def _on(keys: Sequence[str], left: DataFrame, right: DataFrame) -> list[Column]:
    return [left[k].eqNullSafe(right[k]) for k in keys]


SUB_BUCKETS = 4096


def sub_bucket(v: Column, lo: Column, hi: Column, parts: int = SUB_BUCKETS) -> Column:
    """Equal-width position of ``v`` in ``[lo, hi]`` as 0..parts-1; never decreases as ``v`` grows."""
    pos = F.floor((v - lo) / (hi - lo) * F.lit(float(parts)))
    return F.when(hi > lo, F.least(pos, F.lit(parts - 1))).otherwise(F.lit(0)).cast("long")


def _hits(before: str, upto: str) -> Column:
    def hit(k: str) -> Column:
        return (F.col(before) < F.col(k)) & (F.col(upto) >= F.col(k))

    return hit("__k1") | hit("__k2")


def _join(left: DataFrame, right: DataFrame, on: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Inner join on ``on`` with null-safe equality; ``left``'s key columns and ``keep`` from ``right``."""
    lj, rj = left.alias("__l"), right.alias("__r")
    cond = [F.col(f"__l.{k}").eqNullSafe(F.col(f"__r.{k}")) for k in on]
    return lj.join(rj, on=cond, how="inner").select(
        *[F.col(f"__l.{c}").alias(c) for c in left.columns], *[F.col(f"__r.{c}").alias(c) for c in keep]
    )


def grouped_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    alias: str = "median",
    with_totals: bool = False,
    count_alias: str = "count",
    sum_alias: str = "total",
    weight: str | None = None,
) -> DataFrame:
    """One row per group of ``keys`` with the exact median of non-null ``value``.

    The median is the middle value in ascending order, or the mean of the two middle
    values for an even count. Null keys form their own groups. With ``with_totals``
    the count and sum of the values are added, taken from the same bucket counts so
    that the input is scanned and shuffled once. With ``weight``, each input row
    stands for that many occurrences of its value (pre-aggregated counts).
    """
    keys = list(keys)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    vc = (
        df.select(*keys, F.col(value).cast("double").alias("__v"), w.alias("__w"))
        .where(F.col("__v").isNotNull() & (F.col("__w") > 0))
        .groupBy(*keys, "__v")
        .agg(F.sum("__w").alias("__c"))
        .withColumn("__b", value_bucket(F.col("__v")))
    )
    per_group = Window.partitionBy(*keys)
    upto = Window.unboundedPreceding
    level1 = (
        vc.groupBy(*keys, "__b")
        .agg(
            F.sum("__c").alias("__bc"),
            F.sum(F.col("__v") * F.col("__c")).alias("__bs"),
            F.min("__v").alias("__lo"),
            F.max("__v").alias("__hi"),
        )
        .withColumn("__cum", F.sum("__bc").over(per_group.orderBy("__b").rowsBetween(upto, 0)))
        .withColumn("__n", F.sum("__bc").over(per_group))
        .withColumn("__tot", F.sum("__bs").over(per_group))
        .withColumn("__before", F.col("__cum") - F.col("__bc"))
        .withColumn("__k1", F.floor((F.col("__n") + 1) / 2))
        .withColumn("__k2", F.floor(F.col("__n") / 2) + 1)
    )
    targets1 = level1.where(_hits("__before", "__cum")).select(
        *keys, "__b", "__before", "__k1", "__k2", "__n", "__tot", "__lo", "__hi"
    )
    in_bucket = _join(vc, targets1, [*keys, "__b"], ["__before", "__k1", "__k2", "__n", "__tot", "__lo", "__hi"])
    in_bucket = in_bucket.withColumn("__s", sub_bucket(F.col("__v"), F.col("__lo"), F.col("__hi")))
    level2 = (
        in_bucket.groupBy(*keys, "__b", "__s")
        .agg(
            F.sum("__c").alias("__sc"),
            F.max("__before").alias("__before"),
            F.max("__k1").alias("__k1"),
            F.max("__k2").alias("__k2"),
        )
        .withColumn(
            "__cum2",
            F.col("__before")
            + F.sum("__sc").over(Window.partitionBy(*keys, "__b").orderBy("__s").rowsBetween(upto, 0)),
        )
        .withColumn("__before2", F.col("__cum2") - F.col("__sc"))
    )
    targets2 = level2.where(_hits("__before2", "__cum2")).select(*keys, "__b", "__s", "__before2")
    cand = _join(
        in_bucket.select(*keys, "__b", "__s", "__v", "__c", "__k1", "__k2", "__n", "__tot"),
        targets2,
        [*keys, "__b", "__s"],
        ["__before2"],
    )
    in_sub = Window.partitionBy(*keys, "__b", "__s").orderBy("__v").rowsBetween(upto, 0)
    ranked = cand.withColumn("__upto", F.col("__before2") + F.sum("__c").over(in_sub)).withColumn(
        "__from", F.col("__upto") - F.col("__c")
    )

    def hit(k: str) -> Column:
        return (F.col("__from") < F.col(k)) & (F.col("__upto") >= F.col(k))

    lower = F.max(F.when(hit("__k1"), F.col("__v")))
    upper = F.max(F.when(hit("__k2"), F.col("__v")))
    median = (lower + upper) / F.lit(2.0)
    aggs = [median.alias(alias)]
    if with_totals:
        aggs += [F.max("__n").alias(count_alias), F.max("__tot").alias(sum_alias)]
    return ranked.groupBy(*keys).agg(*aggs)


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join two group-level tables on ``keys`` with null-safe equality, keeping one copy of the keys."""
    keys = list(keys)
    l_ = left.alias("l")
    r_ = right.alias("r")
    cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in keys]
    rest = [c for c in right.columns if c not in keys]
    key_cols = [F.coalesce(F.col(f"l.{k}"), F.col(f"r.{k}")).alias(k) for k in keys] if how in ("full", "outer", "full_outer") else [F.col(f"l.{k}").alias(k) for k in keys]
    return l_.join(r_, on=cond, how=how).select(
        *key_cols, *[F.col(f"l.{c}") for c in left.columns if c not in keys], *[F.col(f"r.{c}") for c in rest]
    )
