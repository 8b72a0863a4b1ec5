"""One value per lot where files disagree, and trust in files by how often they are right.

Files and values judge each other: a value is as good as the trust in the files that state
it, and a file is trusted by the share of its statements that win. Each lot and field is one
row with its values and the files behind them, so that a round is a pass over the rows that
moves nothing but the number of wins of each file. Lots on which all files agree have their
winner from the start and only add constants to the trust of their files, so the rounds run
over the contested ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedflow.workspace import stored

LOT = ("borough", "block", "lot")
FACTS = ("year_built", "zip_code")
ROUNDS = 10


def stated_facts(full: DataFrame, facts: Sequence[str] = FACTS) -> tuple[DataFrame, list[str]]:
    """Per lot and ``field`` the ``options``: distinct values, each with the files that state it; and the names of the files.

    Taken from cleaned lines with a complete lot number; null and '0' state nothing. Files
    are given by their place among the names, which are few beside the lines. ``contested`` tells facts with several options.
    """
    whole = full.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in LOT]))
    lines = stored(whole.select(*LOT, "source_file", *facts).distinct(), "lot_lines")
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    places = full.sparkSession.createDataFrame(list(enumerate(names)), "file int, source_file string")
    pairs = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")) for f in facts])
    # Dealt out by lot once, the lines stay where they are in all of the grouping that follows.
    by_lot = lines.join(F.broadcast(places), "source_file").select(*LOT, "file", *facts).repartition(*LOT)
    stated = by_lot.select(*LOT, "file", F.explode(pairs).alias("fact")).select(*LOT, "fact.field", "fact.value", "file").where("value <> '0'")
    options = stated.groupBy(*LOT, "field", "value").agg(F.collect_set("file").alias("files")).groupBy(*LOT, "field").agg(F.collect_list(F.struct("value", "files")).alias("options"))
    return stored(options.withColumn("contested", F.size("options") > 1), "lot_facts", ["contested"]), names


def best_option(trust: Sequence[float]) -> Column:
    """The option with most support, the first by value where several have it, as ``support`` (negative), ``value``, ``files``; and ``total`` support."""
    of = F.lit(list(trust)).cast("array<double>")

    def support(option: Column) -> Column:
        return F.round(F.aggregate(option["files"], F.lit(0.0), lambda total, file: total + F.get(of, file)), 6)

    judged = F.transform("options", lambda o: F.struct((-support(o)).alias("support"), o["value"].alias("value"), o["files"].alias("files")))
    return F.transform(F.array(judged), lambda all_: F.struct(F.array_min(all_).alias("best"), F.aggregate(all_, F.lit(0.0), lambda total, o: total - o["support"]).alias("total")))[0]


def settle_lot_facts(full: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """The best supported value per lot and field, with its share of all support and the number of candidates.

    Every file starts with trust 1. In each round a value's support is the trust of its files,
    the value with most support wins (at equal support the first), and a file's trust becomes
    ``(statements that won + 1) / (statements + 2)``. Lines repeated within a file change nothing.
    """
    facts, names = stated_facts(full)

    def per_file(files: DataFrame) -> list[int]:
        """How often each file occurs in ``files``."""
        counts = dict(files.select(F.explode("files").alias("file")).groupBy("file").count().collect())
        return [counts.get(i, 0) for i in range(len(names))]

    contested = facts.where("contested")
    agreed = per_file(facts.where("not contested").select(F.col("options")[0]["files"].alias("files")))
    disputed = per_file(contested.select(F.explode("options.files").alias("files")))
    trust = [1.0] * len(names)
    for _ in range(rounds - 1):
        won = per_file(contested.select(best_option(trust)["best"]["files"].alias("files")))
        trust = [(a + w + 1) / (a + d + 2) for a, d, w in zip(agreed, disputed, won, strict=True)]
    found = facts.select(*LOT, "field", "contested", F.size("options").cast("long").alias("candidates"), best_option(trust).alias("found"))
    share = F.when(F.col("contested"), -F.col("found.best.support") / F.col("found.total")).otherwise(1.0)
    return found.select(*LOT, "field", "found.best.value", share.alias("confidence"), "candidates")
