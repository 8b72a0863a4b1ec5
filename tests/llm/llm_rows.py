"""Small document tables that the tests of this folder build."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def documents(spark: SparkSession, texts: dict[int, str | None] | Iterable[tuple], **more: str) -> DataFrame:
    """A table with the columns of ``documents`` and constant further ones, over three partitions."""
    rows = [(i, t, "en", "made", None) for i, t in (texts.items() if isinstance(texts, dict) else texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return table.withColumns({k: F.lit(v) for k, v in more.items()}).repartition(3)


def rows_by_id(df: DataFrame, column: str) -> list[tuple]:
    """``(doc_id, column)`` in order of id, nulls first."""
    return sorted(((r["doc_id"], r[column]) for r in df.collect()), key=lambda x: (x[0] is not None, x[0] or 0, str(x[1])))
