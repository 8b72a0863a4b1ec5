"""DuckDB SQL stating what the dashboard figures return, over a ``sale_records`` view."""

from __future__ import annotations

from deedflow.plans.presets import MARKET_COLUMNS
from deedflow.plans.preset_sql import CLEAN_FULL_SQL, EXPORTED_MARKET_SQL

SALES_TRENDS_SQL = (
    "SELECT year, borough, count(*) AS sales, sum(sale_price) AS total_price, median(sale_price) AS median_price "
    f"FROM ({EXPORTED_MARKET_SQL}) m GROUP BY year, borough"
)

TRENDS_BY_NEIGHBORHOOD_SQL = (
    "SELECT year, borough, neighborhood, count(*) AS sales, sum(sale_price) AS total_price, "
    f"median(sale_price) AS median_price FROM ({EXPORTED_MARKET_SQL}) m GROUP BY year, borough, neighborhood"
)

TRENDS_BY_CATEGORY_SQL = (
    "SELECT year, borough, building_class_category, count(*) AS sales, sum(sale_price) AS total_price, "
    f"median(sale_price) AS median_price FROM ({EXPORTED_MARKET_SQL}) m GROUP BY year, borough, building_class_category"
)

TOP_NEIGHBORHOODS_SQL = (
    "SELECT year, borough, CAST(rank AS INTEGER) AS rank, neighborhood, sales, median_price FROM ("
    "SELECT *, row_number() OVER (PARTITION BY year, borough ORDER BY sales DESC, neighborhood ASC) AS rank "
    f"FROM ({TRENDS_BY_NEIGHBORHOOD_SQL}) t WHERE borough IS NOT NULL AND neighborhood IS NOT NULL) r WHERE rank <= 5"
)

YEARLY_MEDIAN_CHANGE_SQL = (
    "WITH s AS (" + SALES_TRENDS_SQL + ") "
    "SELECT c.borough, c.year, c.median_price, p.median_price AS prev_median, "
    "CASE WHEN p.median_price IS NOT NULL AND p.median_price <> 0 "
    "THEN (c.median_price - p.median_price) / p.median_price END AS change "
    "FROM s c LEFT JOIN s p ON p.borough = c.borough AND CAST(p.year AS INTEGER) = CAST(c.year AS INTEGER) - 1 "
    "WHERE c.borough IS NOT NULL"
)

PRICE_PER_SQFT_TRENDS_SQL = (
    "SELECT year, borough, count(*) AS sales, median(sale_price / gross_square_feet) AS median_ppsf "
    f"FROM ({EXPORTED_MARKET_SQL}) m WHERE gross_square_feet > 0 GROUP BY year, borough"
)

SALES_VOLUME_ALL_SQL = (
    "SELECT strftime(sale_date, '%Y') AS year, borough, count(*) AS lines, "
    "count(*) FILTER (WHERE sale_price = 0) AS zero_price, count(*) FILTER (WHERE sale_price IS NULL) AS no_price, "
    f"count(*) FILTER (WHERE sale_price >= 125000) AS market FROM ({CLEAN_FULL_SQL}) f GROUP BY ALL"
)

MONTHLY_SALES_SQL = (
    "SELECT year, CAST(month(sale_date) AS INTEGER) AS month, borough, count(*) AS sales, sum(sale_price) AS total_price, "
    f"median(sale_price) AS median_price FROM ({EXPORTED_MARKET_SQL}) m GROUP BY ALL"
)

PRICE_BANDS_SQL = (
    "SELECT year, borough, CAST(CASE WHEN sale_price >= 5000000 THEN 5000000 WHEN sale_price >= 1000000 THEN 1000000 "
    "WHEN sale_price >= 500000 THEN 500000 WHEN sale_price >= 250000 THEN 250000 WHEN sale_price >= 125000 THEN 125000 END AS DOUBLE) "
    f"AS band_floor, count(*) AS sales, sum(sale_price) AS total_price FROM ({EXPORTED_MARKET_SQL}) m GROUP BY ALL"
)

PRICE_AGAINST_COMPARABLES_SQL = f"""
WITH sales AS (
    SELECT *, date_trunc('month', sale_date) AS month FROM ({EXPORTED_MARKET_SQL}) m
), figures AS (
    SELECT a.borough, a.neighborhood, a.building_class_category, a.month,
           count(*) AS comparables, median(b.sale_price) AS median_price
    FROM (SELECT DISTINCT borough, neighborhood, building_class_category, month FROM sales) a
    JOIN sales b ON a.borough = b.borough AND a.neighborhood = b.neighborhood
        AND a.building_class_category = b.building_class_category
        AND b.month < a.month AND b.month >= a.month - INTERVAL 12 MONTH
    GROUP BY ALL
)
SELECT s.source_file, s.line_no, s.sale_price, coalesce(f.comparables, 0) AS comparables, f.median_price,
       s.sale_price / f.median_price AS ratio
FROM sales s LEFT JOIN figures f ON s.borough = f.borough AND s.neighborhood = f.neighborhood
    AND s.building_class_category = f.building_class_category AND s.month = f.month
"""

# Growth is rounded: the power function of two engines may differ in the last digit.
WHERE_TO_BUY_SQL = f"""
WITH homes AS (
    SELECT * FROM ({EXPORTED_MARKET_SQL}) m
    WHERE building_class_category IN ('01 ONE FAMILY HOMES', '02 TWO FAMILY HOMES', '03 THREE FAMILY HOMES')
        AND borough IS NOT NULL AND neighborhood IS NOT NULL
), places AS (
    SELECT borough, neighborhood, count(*) FILTER (WHERE year = '2022') AS sales,
           median(sale_price) FILTER (WHERE year = '2022') AS median_price,
           median(sale_price) FILTER (WHERE year = '2017') AS earlier_median
    FROM homes GROUP BY ALL
)
SELECT *, round(pow(median_price / earlier_median, 1.0 / 5) - 1, 9) AS yearly_growth,
       CAST(rank() OVER (ORDER BY median_price) AS INTEGER) AS price_rank
FROM places WHERE sales > 0
"""

REPEAT_SALES_SQL = (
    "SELECT borough, block, lot, count(*) AS sales, "
    "arg_min(sale_date, (sale_date, source_file COLLATE C, line_no)) AS first_date, "
    "arg_min(sale_price, (sale_date, source_file COLLATE C, line_no)) AS first_price, "
    "arg_max(sale_date, (sale_date, source_file COLLATE C, line_no)) AS last_date, "
    "arg_max(sale_price, (sale_date, source_file COLLATE C, line_no)) AS last_price, "
    "CASE WHEN arg_min(sale_price, (sale_date, source_file COLLATE C, line_no)) <> 0 THEN "
    "(arg_max(sale_price, (sale_date, source_file COLLATE C, line_no)) - arg_min(sale_price, (sale_date, source_file COLLATE C, line_no))) "
    "/ arg_min(sale_price, (sale_date, source_file COLLATE C, line_no)) END AS change "
    "FROM (SELECT " + ", ".join(MARKET_COLUMNS) + ", arg_min(source_file, (source_file COLLATE C, line_no)) AS source_file, "
    "arg_min(line_no, (source_file COLLATE C, line_no)) AS line_no "
    f"FROM ({EXPORTED_MARKET_SQL}) m WHERE borough IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL "
    "GROUP BY ALL) sales GROUP BY borough, block, lot HAVING count(*) >= 2"
)
