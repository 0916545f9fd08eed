"""Parse filing records from the HTML of fetched index pages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    posexplode,
    size,
    struct,
    substring_index,
    transform,
    when,
)

from tickerlake.functions import html_text as html
from tickerlake.functions.binding import let, evaluate_once

DEFAULT_BASE_URL = "https://filings.example"

# Index page layout: the CSS classes to select and the zero-based cell indexes within a row.
FILING_TABLE_CLASS = "tableFile2"
COMPANY_CLASS = "companyName"
FORM_CELL, LINK_CELL, DATE_CELL = 0, 1, 3

FILING_FIELDS = ("company_name", "filing_type", "filing_date", "filing_url")


def company_name(page_html: Column) -> Column:
    """Extract the company span's text before its bracketed number, or null if the span is missing."""
    return html.strip(
        substring_index(
            html.text(html.find_first_element(page_html, "span", COMPANY_CLASS)), "[", 1
        )
    )


def data_rows(page_html: Column) -> Column:
    """Extract the cells of each filing row, skipping each table's header row and rows with too few cells."""

    def extract_data_rows(table: Column) -> Column:
        body_rows = F.filter(html.extract_table_rows(table), lambda _, index: index > 0)
        return F.filter(
            transform(body_rows, html.row_cells), lambda cells: size(cells) > DATE_CELL
        )

    return flatten(
        transform(html.tables(page_html, FILING_TABLE_CLASS), extract_data_rows)
    )


def row_fields(cells: Column, base_url: str = DEFAULT_BASE_URL) -> Column:
    """Extract a data row's form type, date and URL. The link is appended to ``base_url`` even if it is absolute."""
    # Decode both cells in one transform, because each ``html.text`` call embeds the HTML entity map in the query plan.
    cell_texts = transform(array(cells[FORM_CELL], cells[DATE_CELL]), html.text)
    return let(
        struct(
            cell_texts.alias("texts"),
            html.find_first_tag(cells[LINK_CELL], "a").alias("link"),
        ),
        lambda row: struct(
            row.texts[0].alias("filing_type"),
            row.texts[1].alias("filing_date"),
            concat(lit(base_url), html.get_attribute(row.link, "href")).alias(
                "filing_url"
            ),
            row.link.isNotNull().alias("has_link"),
        ),
    )


def parse_pages(pages: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Replace each page's ``html`` with its parsed ``filings`` in page order. Supports streaming DataFrames.

    Parsing is all-or-nothing per page: a rejected page has a ``reason`` and no filings.
    ``data_rows`` is the number of filing rows on the page, or null if the fetch failed.
    """
    page_html = when(col("fetch_error").isNull(), coalesce("html", lit("")))
    rows = col("page.rows")
    company = col("page.company")
    parsed_page = struct(
        company_name(page_html).alias("company"),
        transform(
            data_rows(page_html), lambda cells: row_fields(cells, base_url)
        ).alias("rows"),
    )
    rejection_reason = (
        when(col("fetch_error").isNotNull(), "fetch_failed")
        .when((array_size(rows) > 0) & company.isNull(), "no_company")
        .when(exists(rows, lambda row: ~row.has_link), "no_link")
        .when(exists(rows, lambda row: row.filing_url.isNull()), "no_href")
    )
    filings = transform(
        rows,
        lambda row: struct(
            company.alias("company_name"),
            *[row[name].alias(name) for name in FILING_FIELDS[1:]]
        ),
    )
    return (
        pages.withColumn("page", evaluate_once(parsed_page))
        .withColumns(
            {"reason": rejection_reason, "data_rows": array_size(rows).cast("bigint")}
        )
        .withColumn("filings", when(col("reason").isNull(), filings).otherwise(array()))
        .drop("html", "page")
    )


def filter_pages_with_filings(parsed_pages: DataFrame) -> DataFrame:
    """Keep the parsed pages that contain at least one filing."""
    return parsed_pages.filter(size("filings") > 0)


def page_filings(parsed_pages: DataFrame) -> DataFrame:
    """Deduplicate parsed pages and explode them into one row per filing, with its ``filing_pos`` on the page."""
    distinct_pages = (
        filter_pages_with_filings(parsed_pages)
        .select("page_id", "symbol", "fetched_at", "filings")
        .distinct()
    )
    return distinct_pages.select(
        "*", posexplode("filings").alias("filing_pos", "filing")
    ).select("page_id", "filing_pos", "symbol", "filing.*", "fetched_at")


def rejected_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the distinct rejected pages, with the rejection reason and the number of rows dropped."""
    rejected = parsed_pages.filter(col("reason").isNotNull())
    return rejected.select(
        "page_id", "symbol", "reason", col("data_rows").alias("rows_lost")
    ).distinct()
