"""Values that differ in a single typing error.

Comparing all values with each other is out of the question, so every value is filed under
what is left of it when one character is taken out. Two values that differ by one replaced
character leave the same rest at the same place; a value with a character too many leaves
the other itself; and swapped neighbours are found by swapping them back. Each of the three
is an equi-join whose matches are exactly the pairs wanted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.functions.text import null_token_of, strip_whitespace
from deedflow.rules import WHITESPACE

FIELDS = ("building_class_category", "neighborhood", "address")
GAPS = "[" + "".join(f"\\x{{{ord(c):x}}}" for c in WHITESPACE) + "]+"


def plain(text: Column) -> Column:
    """Lower case, no whitespace at the ends and one space for each gap within."""
    return F.lower(F.regexp_replace(strip_whitespace(text), GAPS, " "))


def spelled_values(lines: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Distinct plain values per field with their number of lines; addresses end at their first comma."""
    texts = {f: null_token_of(f, strip_leading=True) for f in fields}
    if "address" in texts:
        texts["address"] = F.substring_index(texts["address"], ",", 1)
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), plain(t).alias("value")) for f, t in texts.items()])
    return lines.select(F.explode(pairs).alias("v")).select("v.*").where("value <> ''").groupBy("field", "value").agg(F.count(F.lit(1)).alias("lines"))


def misspelled_names(lines: DataFrame, fields: tuple[str, ...] = FIELDS) -> DataFrame:
    """Pairs of values one insertion, removal, replacement or swap of neighbours apart, the rarer as ``value``.

    ``suggestion`` is the one on more lines, at equal numbers the first. Values with
    different numbers in them never pair up.
    """
    values = spelled_values(lines, fields).withColumn("numbers", F.regexp_extract_all("value", F.lit("[0-9]+"), F.lit(0)))
    values = values.withColumn("v", F.struct("value", "lines")).select("field", "numbers", "value", "v")
    places = F.sequence(F.lit(1), F.char_length("value"))
    by_place = values.select("*", F.explode(places).alias("at"))
    before, here = F.expr("substring(value, 1, at - 1)"), F.expr("substring(value, at, 1)")
    after, follower = F.expr("substring(value, at + 1)"), F.expr("substring(value, at + 1, 1)")
    # Taking out or replacing a digit would change the numbers.
    cut = by_place.where(~here.rlike("[0-9]")).select("field", "numbers", "at", F.concat(before, after).alias("rest"), "v")
    other = cut.withColumnRenamed("v", "w")
    replaced = cut.join(other, ["field", "numbers", "at", "rest"]).where("v.value < w.value")
    whole = values.select("field", "numbers", F.col("value").alias("rest"), F.col("v").alias("w"))
    removed = cut.select("field", "numbers", "rest", "v").distinct().join(whole, ["field", "numbers", "rest"])
    swapped = by_place.where(here < follower).select("field", "numbers", F.concat(before, follower, here, F.expr("substring(value, at + 2)")).alias("rest"), "v")
    swapped = swapped.join(whole, ["field", "numbers", "rest"])
    pairs = replaced.select("field", "v", "w").union(removed.select("field", "v", "w")).union(swapped.select("field", "v", "w"))
    first = (F.col("v.lines") > F.col("w.lines")) | ((F.col("v.lines") == F.col("w.lines")) & (F.col("v.value") < F.col("w.value")))
    common, rare = F.when(first, F.col("v")).otherwise(F.col("w")), F.when(first, F.col("w")).otherwise(F.col("v"))
    return pairs.select("field", common.alias("common"), rare.alias("rare")).select(
        "field", F.col("rare.value").alias("value"), F.col("common.value").alias("suggestion"),
        F.col("rare.lines").alias("value_lines"), F.col("common.lines").alias("suggestion_lines"),
    )
