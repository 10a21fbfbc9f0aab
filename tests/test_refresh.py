"""Published tables and the refresh from landed files."""

import pytest
from pyspark.sql import functions as F

from panelkit.plans import refresh
from panelkit.sources.sinks import publish, read_published
from panelkit.sources.tables import read_home_value_text


def test_a_job_that_dies_leaves_the_earlier_table(spark, tmp_path):
    table = str(tmp_path / "t")
    with pytest.raises(FileNotFoundError, match="no table has been published"):
        read_published(spark, table, spark.range(0).schema)
    for last in (3, 5):
        publish(spark.range(last), table, ["id"])
    with pytest.raises(Exception, match="stopped"):
        publish(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(
            F.raise_error(F.lit("stopped"))).alias("id")), table, ["id"])
    assert sorted(r.id for r in read_published(spark, table, spark.range(0).schema).collect()) == [0, 1, 2, 3, 4]


def test_home_value_text_names_a_cut_off_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("region_id,region_name,m_2008_01_31\n1,\"Oakridge, TX\",5.5\n2,Elm\n")
    with pytest.raises(Exception, match="a.csv"):
        read_home_value_text(spark, str(tmp_path)).collect()
    (tmp_path / "a.csv").write_text("region_id,region_name,m_2008_01_31\n1,\"Oakridge, TX\",5.5\n2,Elm,\n")
    assert [tuple(r) for r in read_home_value_text(spark, str(tmp_path)).collect()] == [
        (1, "Oakridge, TX", 5.5), (2, "Elm", None)]


def test_a_missing_source_fails_by_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="home_values"):
        refresh.refresh_panel(spark, str(tmp_path), spark.range(0), str(tmp_path / "out"))
