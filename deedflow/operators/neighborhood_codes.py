"""Names for neighborhoods that some lines give as a four-digit code only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.numbers import to_number
from deedflow.functions.text import null_token_of, rstrip_whitespace

CODE = r"\A[0-9]{4}\z"


def name_neighborhood_codes(lines: DataFrame) -> DataFrame:
    """What neighborhoods the lines with a code lie in, judged by the named lines on the nearest block of the borough.

    That is the line's own block if it has named lines, else the one with the smallest
    difference in number, or both sides if equally near. The line gets the most frequent
    name there, at equal numbers the first. One row per borough, code and name: ``lines``
    and their ``share`` of the code's named lines.

    All lines are first counted per borough, block and name; the search for the nearest
    block runs over block numbers, of which a borough has at most 65,536.
    """
    name = F.upper(rstrip_whitespace(null_token_of("neighborhood", strip_leading=True)))
    placed = lines.select(to_number(F.col("borough"), "tinyint").alias("borough"), to_number(F.col("block"), "smallint").cast("int").alias("block"), name.alias("name"))
    counts = placed.where("borough is not null and block is not null and name <> ''").groupBy("borough", "block", "name").agg(F.count(F.lit(1)).alias("lines"))
    is_code = F.col("name").rlike(CODE)
    named = counts.where(~is_code)
    blocks = counts.groupBy("borough", "block").agg(F.max(F.when(~is_code, F.col("block"))).alias("named"), F.max(is_code).alias("coded"))

    def nearest(order) -> F.Column:
        return F.last("named", ignorenulls=True).over(Window.partitionBy("borough").orderBy(order))

    below, above = F.col("block") - F.col("below"), F.col("above") - F.col("block")
    near = F.when(below.isNull() | (above < below), F.array("above")).when(above.isNull() | (below < above), F.array("below")).otherwise(F.array_distinct(F.array("below", "above")))
    looked = blocks.select("*", nearest(F.asc("block")).alias("below"), nearest(F.desc("block")).alias("above")).where("coded and coalesce(below, above) is not null")
    votes = looked.select("borough", "block", F.explode(near).alias("near")).join(named.withColumnRenamed("block", "near"), ["borough", "near"])
    votes = votes.groupBy("borough", "block", "name").agg(F.sum("lines").alias("votes"))
    chosen = votes.groupBy("borough", "block").agg(F.min(F.struct(-F.col("votes"), F.col("name"))).alias("best")).select("borough", "block", F.col("best.name").alias("neighborhood"))
    coded = counts.where(is_code).withColumnRenamed("name", "code").join(chosen, ["borough", "block"])
    found = coded.groupBy("borough", "code", "neighborhood").agg(F.sum("lines").alias("lines"))
    return found.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("borough", "code")))
