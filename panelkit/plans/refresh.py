"""Refresh the model-ready panel from raw files as they land.

The folder holds delimited home values (``home_values/``), spreadsheets (``workbooks/``), survey
payloads (``payloads/``) and zipped survey extracts (``archives/``). Each file is unpacked once
into a table; the clean, annual and feature jobs then run on those tables as usual.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.plans import annual, clean, enrich
from panelkit.session import run_dir
from panelkit.sources.files import landed_files, read_archives, read_payloads, read_workbooks
from panelkit.sources.sinks import publish, read_published
from panelkit.sources.tables import read_home_value_text, table_path


def unpack_landed_files(spark: SparkSession, landing: str, geo: DataFrame) -> str:
    """Write the landed files and the states as source tables; returns their new folder."""
    landed_files(f"{landing}/home_values", "*.csv")
    tables = {"home_values": read_home_value_text(spark, f"{landing}/home_values"),
              "workbook_rows": read_workbooks(spark, f"{landing}/workbooks"),
              "census_payloads": read_payloads(spark, f"{landing}/payloads"),
              "survey_lines": read_archives(spark, f"{landing}/archives"), "geo_states": geo}
    folder = run_dir(spark, "unpacked")
    for name, rows in tables.items():
        rows.write.parquet(table_path(folder, name))
    return folder


def refresh_panel(spark: SparkSession, landing: str, geo: DataFrame, output_dir: str) -> DataFrame:
    """Publish the panel built from the landed files at ``output_dir``/panel and return it.

    The base panel and the annual tables go to new folders of their own. A missing, cut-off or
    damaged file fails the job by its name and leaves the panel published before.
    """
    tables, stages = unpack_landed_files(spark, landing, geo), run_dir(spark, "refresh")
    clean.build_base_panel(spark, tables, f"{stages}/base")
    annual.division_permits(spark, tables, f"{stages}/construction_permits")
    annual.division_vacancy(spark, tables, f"{stages}/rental_vacancy_rate")
    annual.division_households(spark, tables, f"{stages}/total_households")
    written = {c: f"{stages}/{c}" for c in enrich.FEATURE_COLUMNS if c not in annual.SURVEY_FEATURES}
    panel = enrich.enrich_panel_df(spark, tables, f"{stages}/base", written)
    publish(panel, f"{output_dir}/panel", ["division", "date"])
    return read_published(spark, f"{output_dir}/panel", enrich.PANEL_SCHEMA)
