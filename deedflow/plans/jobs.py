"""Whole jobs: read raw inputs, clean, write outputs and report what happened.

Every job takes its output folders as arguments, writes with Spark's writers (or
from the executors for raw bodies), and logs its report through the ``deedflow``
logger. Counts reported alongside a write are collected with ``observe`` during
that same write, so reporting adds no pass over the data.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from deedflow.operators import links as L
from deedflow.operators import sheets as S
from deedflow.operators.cleaning import null_tokens
from deedflow.operators.reconcile import each_sale, sale_identity, without_known
from deedflow.operators.reports import cardinality_report, conversion_failures, table_shape
from deedflow.plans.presets import FULL_COLUMNS, MARKET_COLUMNS, clean_full, clean_market, exported_years
from deedflow.rules import DEFAULT_HOST, FIRST_EXPORT_YEAR, LAST_EXPORT_YEAR
from deedflow.schema import SALE_FIELDS, SHEET_LINEAGE, STAGED_LINEAGE
from deedflow.sources.csv_io import WRITE_OPTIONS, read_csv_positional, rows_differing, write_csv
from deedflow.sources.landing import land
from deedflow.sources.versions import publish
from deedflow.sources.workbooks import decode_workbooks, sheet_rows_of
from deedflow.workspace import stored

log = logging.getLogger("deedflow")


def _count_observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_report(report: DataFrame, out_dir: str, name: str) -> str:
    """Write a small report table as Parquet under ``out_dir/name`` and log where it is; returns the path."""
    path = f"{out_dir.rstrip('/')}/{name}"
    observed, obs = _count_observed(report, name)
    observed.write.mode("overwrite").parquet(path)
    log.info("%s: %d rows written to %s", name, obs.get["rows"], path)
    return path


def write_cleaned(cleaned: DataFrame, out_dir: str, name: str) -> int:
    """Write a cleaned table as one headed CSV file set, replacing the previous output; returns its rows."""
    observed, obs = _count_observed(cleaned, name)
    write_csv(observed, out_dir)
    rows = int(obs.get["rows"])
    log.info("%s: wrote %d rows x %d columns to %s", name, rows, len(cleaned.columns), out_dir)
    return rows


def clean_full_job(raw: DataFrame, out_dir: str, lineage: Sequence[str] = STAGED_LINEAGE) -> DataFrame:
    """Full preset: clean, write headed CSV to ``out_dir``, report shape and category counts.

    The lines are cleaned once; the returned table is a stored copy, as CSV does not tell empty text from null.
    """
    cleaned = stored(clean_full(raw, lineage), "cleaned")
    rows = write_cleaned(cleaned, out_dir, "clean_full")
    card = cardinality_report(raw).where((F.col("preset") == "full") & (F.col("column_name") == "building_class_category"))
    for r in card.collect():
        log.info("clean_full: %d building class categories before normalizing, %d after", r["before"], r["after"])
    log.info("clean_full: shape (%d, %d)", rows, len(FULL_COLUMNS))
    return cleaned


def strict_clean_full(raw: DataFrame, out_dir: str, lineage: Sequence[str] = STAGED_LINEAGE) -> DataFrame:
    """Full preset that tolerates no failed conversion.

    Returns one row per column with values that do not convert. Only when there is
    none is the cleaned table published under ``out_dir`` as its next version; otherwise,
    and if the run dies while writing, readers keep the version they had (``read_published``).
    """
    # At most one row per converted column.
    report = conversion_failures(raw, lineage)
    failures = report.collect()
    for r in failures:
        log.warning("strict_clean_full: %d values of %s do not convert; nothing is published", r["failures"], r["column_name"])
    if not failures:
        publish(clean_full(raw, lineage), out_dir)
    return raw.sparkSession.createDataFrame(failures, report.schema)


def clean_market_job(raw: DataFrame, lineage: Sequence[str] = STAGED_LINEAGE) -> DataFrame:
    """Market preset with its report: row counts after each step and distinct counts before and after."""
    shape = table_shape(raw).where(F.col("preset") == "market")
    for r in shape.collect():
        log.info("clean_market: %s stage has %d rows", r["stage"], r["rows"])
    for r in cardinality_report(raw).where(F.col("preset") == "market").collect():
        log.info("clean_market: %s has %d distinct values before cleaning, %d after", r["column_name"], r["before"], r["after"])
    return clean_market(raw, lineage)


def export_by_year(
    market: DataFrame,
    out_dir: str,
    first: int = FIRST_EXPORT_YEAR,
    last: int = LAST_EXPORT_YEAR,
) -> DataFrame:
    """Write market rows of years ``first..last`` as one CSV part folder per year, replacing the export.

    Rows are rebalanced on the year before the write: adaptive execution groups each
    year's rows and splits a year larger than the advisory partition size over
    several tasks, so each task writes one year's files and no task writes a huge
    year alone. Returns the rows written per year, counted during the write.
    """
    years = [f"{y:04d}" for y in range(first, last + 1)]
    written = Observation("export_by_year")
    rows = exported_years(market, first, last).hint("rebalance", "year")
    write_csv(rows.observe(written, *[F.count_if(F.col("year") == y).alias(y) for y in years]), out_dir, partition_by=["year"])
    return market.sparkSession.createDataFrame([(y, written.get[y]) for y in years if written.get[y]], "year string, rows long")


def export_reconciled(merged: DataFrame, out_dir: str) -> DataFrame:
    """Write reconciled sales, each as often as it counts, in place of the exported years they touch.

    Other years of the export stay as they are. Returns the rows per year of the whole export.
    """
    rows = each_sale(merged)
    rows.hint("rebalance", "year").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**WRITE_OPTIONS).partitionBy("year").csv(out_dir)
    return read_export(merged.sparkSession, out_dir, rows.columns).groupBy("year").agg(F.count(F.lit(1)).alias("rows"))


def read_export(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> DataFrame:
    """Read a yearly export back as text; ``year`` comes from the folder names.

    The schema is given, so an export without any year folder reads as an empty table.
    """
    names = [*[c for c in columns if c != "year"], "year"]
    return read_csv_positional(spark, out_dir, names)


def csv_round_trip(raw: DataFrame, folder: str, verify: bool = True) -> DataFrame:
    """Write lineage and the 21 fields as headed CSV to ``folder``, read them back and apply the null tokens.

    With ``verify`` the read-back rows are compared with the null-token rows of the
    source, counting copies, and a mismatch raises.
    """
    spark = raw.sparkSession
    cols = [*STAGED_LINEAGE, *SALE_FIELDS]
    write_csv(raw.select(*cols), folder)
    back = read_csv_positional(spark, folder, cols).withColumn("line_no", F.col("line_no").cast("long"))
    back = null_tokens(back, "full")
    if verify:
        expected = null_tokens(raw.select(*cols), "full")
        bad = rows_differing(expected, back).limit(1).count()
        if bad:
            raise AssertionError(f"CSV round trip through {folder} changed at least one row")
        log.info("csv_round_trip: every row read back unchanged from %s", folder)
    return back


def full_from_workbooks(rows: DataFrame, stage_dir: str, out_dir: str, report_dir: str | None = None) -> DataFrame:
    """The script's job over decoded sheets: detect headers, stage, stack, clean with the full preset, write.

    The decoder, header row and skip reason of every workbook are written as one
    report table (under ``report_dir``, by default beside the stage area). Files with
    no decoder for their suffix or no header row are skipped; two workbooks with the
    same stem fail the job. The staged rows are written once as Parquet
    partitioned by stem and the cleaning reads them back.
    """
    spark = rows.sparkSession
    from deedflow.workspace import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # One row per workbook, reused by the report, the skip list and the staging join.
    headers = S.locate_header_row(rows).checkpoint(eager=True)
    reports = report_dir or f"{stage_dir.rstrip('/')}_reports"
    decoder = S.decoder_for(F.col("source_file"))
    reason = F.when(decoder.isNull(), F.lit("no decoder")).when(F.col("header_idx").isNull(), F.lit("no header"))
    write_report(
        headers.select("source_file", decoder.alias("decoder"), "header_idx", reason.alias("skipped")), reports, "workbooks"
    )
    staged = S.stage_rows(rows, headers)
    stage_workbooks(staged, stage_dir, S.staged_stems(headers))
    data = spark.read.schema(staged.schema).parquet(stage_dir).where(F.col("kind") == "data")
    bound = S.bind_columns(data, SHEET_LINEAGE)
    cleaned = clean_full(bound, SHEET_LINEAGE)
    write_cleaned(cleaned, out_dir, "full_from_workbooks")
    return cleaned


def clean_workbook_folder(files: DataFrame, work_dir: str, out_dir: str) -> DataFrame:
    """From workbook bodies ``(source_file, content)`` to the cleaned full-preset table in ``out_dir``.

    Every body is decoded once, into ``work_dir``. Files that are damaged, have no
    decoder for their suffix or hold no header row are skipped and listed by name, with
    the reason, in ``work_dir/reports/skipped_files``. See ``full_from_workbooks`` for the rest.
    """
    spark = files.sparkSession
    decode_workbooks(files).write.mode("overwrite").parquet(f"{work_dir}/decoded")
    decoded = spark.read.parquet(f"{work_dir}/decoded")
    rows = sheet_rows_of(decoded)
    errors = decoded.where(F.col("error").isNotNull()).select("source_file", "error")
    headers = S.locate_header_row(rows).where(F.col("header_idx").isNotNull())
    reason = F.when(S.decoder_for(F.col("source_file")).isNull(), F.lit("no decoder")).otherwise(
        F.coalesce(F.col("error"), F.lit("no header"))
    )
    skipped = files.select("source_file").join(headers, on="source_file", how="left_anti").join(errors, on="source_file", how="left")
    write_report(skipped.select("source_file", reason.alias("reason")), f"{work_dir}/reports", "skipped_files")
    return full_from_workbooks(rows, f"{work_dir}/stage", out_dir, f"{work_dir}/reports")


def stage_workbooks(staged: DataFrame, stage_dir: str, stems: DataFrame | None = None) -> None:
    """Write staged rows under one folder per stem, replacing the stage area; equal stems fail.

    ``stems`` (one row per staged file, see ``staged_stems``) lets the check run on
    the small per-file table instead of the staged rows.
    """
    clash = S.stem_conflicts(staged if stems is None else stems).limit(5).collect()
    if clash:
        raise ValueError(f"workbooks share a stem and would overwrite each other: {[r['stem'] for r in clash]}")
    staged.hint("rebalance", "stem").write.mode("overwrite").partitionBy("stem").parquet(stage_dir)
    log.info("stage_workbooks: staged workbooks under %s", stage_dir)


def market_from_workbooks(rows: DataFrame, layouts: DataFrame, stage_dir: str, out_dir: str) -> DataFrame:
    """The notebook's job: fixed preambles by era, stack, market preset, export by sale year.

    Workbooks missing from the layout list are written by name as a report table beside
    the stage area. The stacked rows are
    staged once as Parquet; the cleaning and the yearly export read them back.
    """
    spark = rows.sparkSession
    write_report(S.missing_layouts(rows, layouts), f"{stage_dir.rstrip('/')}_reports", "missing_layouts")
    bound = S.bind_columns(S.read_fixed_layouts(rows, layouts), SHEET_LINEAGE)
    observed, obs = _count_observed(bound, "stacked")
    observed.write.mode("overwrite").parquet(stage_dir)
    log.info("market_from_workbooks: stacked %d rows", obs.get["rows"])
    stacked = spark.read.schema(bound.schema).parquet(stage_dir)
    cleaned = clean_market(stacked, SHEET_LINEAGE)
    exported = exported_years(cleaned)
    counts = export_by_year(cleaned, out_dir)
    for r in counts.orderBy("year").collect():
        log.info("market_from_workbooks: year %s has %d rows", r["year"], r["rows"])
    return exported


def land_annual(pages: DataFrame, responses: DataFrame, landing_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Find workbook links, make them absolute, and land the latest fetch per file name, whatever its status."""
    fetches = L.annual_fetches(pages, responses, host)
    winners = L.landing_winners(fetches)
    n = land(L.with_bodies(winners, fetches), landing_dir)
    log.info("land_annual: landed %d files in %s", n, landing_dir)
    return winners.select("file_name", "url", "seq", "status")


def land_rolling(pages: DataFrame, responses: DataFrame, rolling_dir: str, host: str = DEFAULT_HOST) -> DataFrame:
    """Land the latest successful fetch per file name of the first-table .xlsx links."""
    fetches = L.rolling_fetches(pages, responses, host)
    landed = L.land_responses(fetches)
    n = land(landed, rolling_dir)
    log.info("land_rolling: landed %d files in %s", n, rolling_dir)
    return landed.select("file_name", "url", "seq", F.length("content").cast("long").alias("content_bytes"))


def land_responses_job(responses: DataFrame, landing_dir: str, require_ok: bool = False) -> DataFrame:
    """One body per file name, the latest counted fetch winning, written to ``landing_dir``."""
    winners = L.land_responses(responses, require_ok)
    n = land(winners, landing_dir)
    log.info("land_responses: landed %d files in %s", n, landing_dir)
    return winners


def etl_entry(
    pages: DataFrame, responses: DataFrame, rows: DataFrame, work_dir: str, out_dir: str, host: str = DEFAULT_HOST
) -> DataFrame:
    """The script end to end: discover and land workbooks, stage the landed ones, clean, write, report shape.

    ``rows`` are the decoded first sheets; only workbooks that were landed are staged.
    """
    landed = land_annual(pages, responses, f"{work_dir}/raw", host)
    names = landed.select(F.col("file_name").alias("source_file"))
    workbooks = rows.join(names, on="source_file", how="left_semi")
    return full_from_workbooks(workbooks, f"{work_dir}/stage", out_dir)


def refresh_year_partitions(
    rows: DataFrame, layouts: DataFrame, export_dir: str, prefix: str = "rollingsales_"
) -> DataFrame:
    """Fold rolling workbook rows into a yearly market export, rewriting only the years they touch.

    The annual workbooks (names not starting with ``prefix``) are exported first
    when ``export_dir`` holds no export yet. The rolling rows are cleaned with the
    market preset; for every sale year they touch, that year's folder is rewritten
    as its previous rows, minus the sale months of a rolling file that its new copy
    covers, plus the new rows. A sale that the annual workbooks already report is not
    added again (see ``without_known``). A rolling file covers twelve months, so months that have
    left its window stay as they were. Other years are left untouched (dynamic partition overwrite). The
    refreshed rows are checkpointed before the overwrite, since a path cannot be
    read and replaced by the same job.
    """
    spark = rows.sparkSession
    from deedflow.workspace import ensure_checkpoint_dir, path_exists

    ensure_checkpoint_dir(spark)
    columns = [*SHEET_LINEAGE, *MARKET_COLUMNS]
    is_rolling = F.col("source_file").startswith(prefix)
    if not path_exists(spark, export_dir):
        annual = clean_market(S.bind_columns(S.read_fixed_layouts(rows.where(~is_rolling), layouts), SHEET_LINEAGE), SHEET_LINEAGE)
        export_by_year(annual, export_dir)
    current = read_export(spark, export_dir, columns)
    fresh = exported_years(
        clean_market(S.bind_columns(S.read_fixed_layouts(rows.where(is_rolling), layouts), SHEET_LINEAGE), SHEET_LINEAGE)
    )
    fresh_text = fresh.select(*[F.col(c).cast("string").alias(c) for c in columns])
    touched = fresh_text.select("year").distinct()
    month = F.substring("sale_date", 1, 7)
    covered = fresh_text.select("source_file", month.alias("month")).distinct()
    kept = (
        current.select(*[F.col(c).cast("string").alias(c) for c in columns])
        .join(touched, on="year", how="left_semi")
        .withColumn("month", month)
        .join(covered, on=["source_file", "month"], how="left_anti")
        .drop("month")
    )
    # Exported dates carry a 'T' between day and time.
    both = kept.unionByName(fresh_text).withColumn("sale_date", F.substring(F.translate("sale_date", "T", " "), 1, 19))
    # The rows are read several times; the checkpoint keeps the cleaning out of that.
    both = both.checkpoint()
    refreshed = without_known(both, is_rolling, sale_identity(MARKET_COLUMNS), SHEET_LINEAGE).checkpoint(eager=True)
    (
        refreshed.hint("rebalance", "year")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**WRITE_OPTIONS)
        .partitionBy("year")
        .csv(export_dir)
    )
    after = read_export(spark, export_dir, columns)
    return after.groupBy("year").agg(F.count(F.lit(1)).alias("rows")).join(
        touched.withColumn("refreshed", F.lit(True)), on="year", how="left"
    ).select("year", "rows", F.coalesce(F.col("refreshed"), F.lit(False)).alias("refreshed"))
