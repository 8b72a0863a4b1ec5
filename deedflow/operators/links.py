"""Index-page links, fetch history and landing of fetched workbooks.

Pages are parsed by a per-page helper inside ``mapInArrow`` tasks; link filtering,
numbering, URL building and matching to fetches are DataFrame operations. Choosing
one body per file name is a ``max_by`` aggregate, which combines map-side, so a
file fetched many times never gathers its fetches in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from deedflow.functions.paths import file_name, prefix_url, stem, suffix
from deedflow.rules import DECODERS, DEFAULT_HOST
from deedflow.sources.html_links import table_links

LINK_SCHEMA = "page_id bigint, table_idx int, doc_order int, href string"


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("page_id").to_pylist()
        pages = batch.column("html").to_pylist()
        out_id, out_t, out_o, out_h = [], [], [], []
        for pid, html in zip(ids, pages):
            for t, o, h in table_links(html):
                out_id.append(pid)
                out_t.append(t)
                out_o.append(o)
                out_h.append(h)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out_id, pa.int64()),
                pa.array(out_t, pa.int32()),
                pa.array(out_o, pa.int32()),
                pa.array(out_h, pa.string()),
            ],
            names=["page_id", "table_idx", "doc_order", "href"],
        )


def page_table_links(pages: DataFrame) -> DataFrame:
    """Every link inside a table cell: ``page_id, table_idx, doc_order, href``."""
    return pages.select("page_id", "html").mapInArrow(_parse_batches, LINK_SCHEMA)


def extract_table_links(pages: DataFrame, skip_tables: int = 1, needle: str = ".xls") -> DataFrame:
    """Spreadsheet links of tables ``skip_tables`` and later, numbered per table in document order."""
    links = page_table_links(pages).where((F.col("table_idx") >= skip_tables) & F.col("href").contains(needle))
    w = Window.partitionBy("page_id", "table_idx").orderBy("doc_order")
    return links.select(
        "page_id", "table_idx", (F.row_number().over(w) - 1).cast("int").alias("link_idx"), "href"
    )


def extract_first_table_links(pages: DataFrame, needle: str = ".xlsx") -> DataFrame:
    """Links of each page's first table whose href contains ``needle``, numbered per page."""
    links = page_table_links(pages).where((F.col("table_idx") == 0) & F.col("href").contains(needle))
    w = Window.partitionBy("page_id").orderBy("doc_order")
    return links.select("page_id", (F.row_number().over(w) - 1).cast("int").alias("link_idx"), "href")


def prefix_urls(links: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Replace ``href`` by ``url``: the host put in front by plain concatenation."""
    cols = [c for c in links.columns if c != "href"]
    return links.select(*cols, prefix_url(F.col("href"), host).alias("url"))


def path_parts(responses: DataFrame) -> DataFrame:
    """File name, suffix and stem of each fetched URL."""
    name = file_name(F.col("url"))
    return responses.select("seq", name.alias("file_name")).select(
        "seq", "file_name", suffix(F.col("file_name")).alias("suffix"), stem(F.col("file_name")).alias("stem")
    )


def landing_winners(responses: DataFrame, require_ok: bool = False) -> DataFrame:
    """Per file name, the counted fetch with the largest seq: file_name, seq, url, status.

    A map-side-combined ``max_by`` over small columns; bodies are not carried through
    the aggregation.
    """
    rows = responses.withColumn("file_name", file_name(F.col("url")))
    if require_ok:
        rows = rows.where(F.col("status") == 200)
    win = F.max_by(F.struct("seq", "url", "status"), F.col("seq")).alias("w")
    return rows.groupBy("file_name").agg(win).select("file_name", "w.seq", "w.url", "w.status")


def with_bodies(winners: DataFrame, responses: DataFrame) -> DataFrame:
    """Attach each winning fetch's body by its unique seq.

    The winners are one row per file name, so adaptive execution broadcasts them
    when small and the bodies are read in place instead of shuffled.
    """
    bodies = responses.select("seq", "content")
    return winners.join(bodies, on="seq", how="left").select("file_name", "seq", "url", "status", "content")


def land_responses(responses: DataFrame, require_ok: bool = False) -> DataFrame:
    """One winning fetch per file name: the counted fetch with the largest seq.

    With ``require_ok`` only status-200 fetches count. Output: file_name, seq, url,
    status, content (null when the winning body is null).
    """
    return with_bodies(landing_winners(responses, require_ok), responses)


def fetch_audit(responses: DataFrame) -> DataFrame:
    """Per URL: attempts, successes and the latest attempt's seq, status, time and landing."""
    last = F.max_by(
        F.struct("seq", "status", "fetched_at", F.col("content").isNotNull().alias("has_body")), F.col("seq")
    ).alias("l")
    out = responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 200).alias("successes"), last
    )
    return out.select(
        "url",
        "attempts",
        "successes",
        F.col("l.seq").alias("last_seq"),
        F.col("l.status").alias("last_status"),
        F.col("l.fetched_at").alias("last_fetched_at"),
        ((F.col("l.status") == 200) & F.col("l.has_body")).alias("landed"),
    )


def unfetched_links(pages: DataFrame, responses: DataFrame, host: str = DEFAULT_HOST, skip_tables: int = 1) -> DataFrame:
    """Absolute links never fetched with status 200, with the number of fetch attempts of their URL.

    Attempts and successes per URL come from one aggregate, joined once to the links.
    """
    links = prefix_urls(extract_table_links(pages, skip_tables), host)
    per_url = responses.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(F.col("status") == 200).alias("successes")
    )
    return (
        links.join(per_url, on="url", how="left")
        .where(F.coalesce(F.col("successes"), F.lit(0)) == 0)
        .select("page_id", "table_idx", "link_idx", "url", F.coalesce(F.col("attempts"), F.lit(0)).alias("attempts"))
    )


def list_source_files(raw_files: DataFrame, folder: str = "/landing/raw") -> DataFrame:
    """Entries directly inside ``folder``, not in its subfolders.

    Empty files and names starting with '_', '.' or '~$' are listed too.
    """
    prefix = folder.rstrip("/") + "/"
    path = F.col("path")
    rest = F.substring(path, len(prefix) + 1, 1 << 30)
    return raw_files.where(path.startswith(prefix) & (F.char_length(rest) > 0) & ~rest.contains("/")).select(
        rest.alias("file_name"), "size_bytes"
    )


def route_by_extension(files: DataFrame) -> DataFrame:
    """Decoder per listed file by its exact suffix; other files are marked skipped."""
    sfx = suffix(F.col("file_name"))
    dec = None
    for s, d in DECODERS.items():
        dec = F.when(sfx == s, F.lit(d)) if dec is None else dec.when(sfx == s, F.lit(d))
    return files.select("file_name", dec.alias("decoder")).withColumn("skipped", F.col("decoder").isNull())


def landing_inventory(responses: DataFrame, raw_files: DataFrame, folder: str = "/landing/raw") -> DataFrame:
    """Names the landing job would write against names listed in the landing folder."""
    landed = responses.select(file_name(F.col("url")).alias("file_name")).distinct().withColumn("landed", F.lit(True))
    listed = list_source_files(raw_files, folder).select("file_name", "size_bytes", F.lit(True).alias("listed"))
    out = landed.join(listed, on="file_name", how="full_outer")
    return out.select(
        "file_name",
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        "size_bytes",
    )


def annual_fetches(pages: DataFrame, responses: DataFrame, host: str = DEFAULT_HOST, skip_tables: int = 1) -> DataFrame:
    """Fetches whose URL equals an absolute link of the index pages' later tables."""
    urls = prefix_urls(extract_table_links(pages, skip_tables), host).select("url").distinct()
    return responses.join(urls, on="url", how="left_semi")


def rolling_fetches(pages: DataFrame, responses: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Status-200 fetches whose URL equals an absolute .xlsx link of a page's first table."""
    urls = prefix_urls(extract_first_table_links(pages), host).select("url").distinct()
    return responses.where(F.col("status") == 200).join(urls, on="url", how="left_semi")
