"""Spreadsheet jobs over the row table ``(book, sheet, row_no, cells)``.

A landed workbook is kept as one row per sheet row with its cell texts. Header
rows are joined back to the data cells by position, so a sheet of any width is
reshaped without knowing its columns in advance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.functions import (decimal_number, first_line_label, month_from_abbreviation,
                                month_floor, parse_date_strict, relabel_containing)


def book_sheet(rows: DataFrame, book: str, sheet: str | None = None) -> DataFrame:
    """Rows of ``book``, limited to one ``sheet`` when it is named.

    The row table does not record sheet order, so without a name every sheet of
    the book is read with the same layout; the jobs join header and data rows
    per (book, sheet), and a sheet without the expected header yields no rows.
    """
    rows = rows.filter(F.col("book") == book)
    return rows if sheet is None else rows.filter(F.col("sheet") == sheet)


def cells_long(rows: DataFrame) -> DataFrame:
    """One row per cell: (book, sheet, row_no, pos, cell) with zero-based pos."""
    return rows.select("book", "sheet", "row_no",
                       F.posexplode_outer("cells").alias("pos", "cell"))


def header_cells(rows: DataFrame, header_row: int) -> DataFrame:
    """(book, sheet, pos, header) of the header row of each sheet."""
    return (cells_long(rows.filter(F.col("row_no") == header_row))
            .select("book", "sheet", "pos", F.col("cell").alias("header")))


def hpi_series_labels(rows: DataFrame, header_row: int = 3, date_header: str = "Month",
                      national_tag: str = "USA") -> DataFrame:
    """The series captions of a price-index sheet and the label each yields.

    label = caption before the first line break, trimmed; a label containing the
    national tag becomes that tag.
    """
    head = header_cells(rows, header_row).filter(
        F.col("header").isNotNull() & (F.col("header") != date_header))
    return head.withColumn(
        "label", relabel_containing(first_line_label("header"), national_tag, national_tag))


def melt_series_sheet(rows: DataFrame, header_row: int = 3, date_header: str = "Month",
                      value_name: str = "hpi", national_tag: str = "USA",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """(date, division, value) from a sheet with a date column and one column per series.

    ``keep`` adds ``book`` or ``sheet`` in front, to tell several sheets apart.

    Blank or non-numeric cells give no row; a date cell that is not a date fails
    the job; two series with one label both give rows.
    """
    head = header_cells(rows, header_row)
    date_pos = (head.filter(F.col("header") == date_header)
                .select("book", "sheet", F.col("pos").alias("date_pos")))
    labels = hpi_series_labels(rows, header_row, date_header, national_tag).select(
        "book", "sheet", "pos", "label")
    data = (rows.filter(F.col("row_no") > header_row)
            .join(date_pos, ["book", "sheet"])
            .withColumn("date_cell", F.try_element_at("cells", F.col("date_pos") + 1))
            .filter(F.col("date_cell").isNotNull())
            .withColumn("date", month_floor(parse_date_strict("date_cell", "month")))
            .select("book", "sheet", "date", F.posexplode("cells").alias("pos", "cell")))
    return (data.join(labels, ["book", "sheet", "pos"])
            .withColumn(value_name, decimal_number("cell"))
            .filter(F.col(value_name).isNotNull())
            .select(*keep, "date", F.col("label").alias("division"), value_name))


def melt_month_grid(rows: DataFrame, header_row: int = 11, year_header: str = "Year",
                    value_name: str = "unemployment_rate") -> DataFrame:
    """(date, value) from a year-by-month grid captioned 'Year', 'Jan' ... 'Dec'.

    Each numeric cell gives the first day of its month; blank cells give no row.
    """
    head = header_cells(rows, header_row)
    year_pos = (head.filter(F.col("header") == year_header)
                .select("book", "sheet", F.col("pos").alias("year_pos")))
    months = (head.withColumn("month", month_from_abbreviation("header"))
              .filter(F.col("month").isNotNull()).select("book", "sheet", "pos", "month"))
    data = (rows.filter(F.col("row_no") > header_row)
            .join(year_pos, ["book", "sheet"])
            .withColumn("year", decimal_number(
                F.try_element_at("cells", F.col("year_pos") + 1)).cast("int"))
            .filter(F.col("year").isNotNull())
            .select("book", "sheet", "year", F.posexplode("cells").alias("pos", "cell")))
    return (data.join(months, ["book", "sheet", "pos"])
            .withColumn(value_name, decimal_number("cell"))
            .filter(F.col(value_name).isNotNull())
            .select(F.make_date("year", "month", F.lit(1)).alias("date"), value_name))


def positional_extract(rows: DataFrame, key_pos: int, value_pos: int, lo: int, hi: int,
                       key_name: str = "year", value_name: str = "value",
                       keep: tuple[str, ...] = ("book", "sheet")) -> DataFrame:
    """Rows whose zero-based cell ``key_pos`` is a number in [lo, hi] and cell
    ``value_pos`` is a number: keep columns, key as an integer, value."""
    key = decimal_number(F.try_element_at("cells", F.lit(key_pos + 1)))
    value = decimal_number(F.try_element_at("cells", F.lit(value_pos + 1)))
    return (rows.select(*keep, key.alias("_k"), value.alias(value_name))
            .filter(F.col("_k").between(lo, hi) & F.col(value_name).isNotNull())
            .select(*keep, F.col("_k").cast("int").alias(key_name), value_name))
