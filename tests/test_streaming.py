"""The incremental rollups: landing order and restarts never change the result."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, data_root
from panelkit.plans import annual
from panelkit.sources.tables import SURVEY_LINES, read_table
from panelkit.streaming.features import survey_feature_stream
from panelkit.streaming.incremental import committed, read_current


def _land(df, key, folder, keys, start):
    os.makedirs(folder, exist_ok=True)
    for i, k in enumerate(keys):
        part = df.filter(F.col(key) == F.lit(k)).toArrow()
        path = os.path.join(folder, f"f{start + i:04d}.parquet")
        pq.write_table(pa.Table.from_batches(part.to_batches(), part.schema), path)
        os.utime(path, (1_600_000_000 + start + i,) * 2)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_survey_stream_late_members_and_restart(spark, tmp_path, folder):
    src = os.path.join(data_root(), folder)
    lines = read_table(spark, src, "survey_lines")
    geo = read_table(spark, src, "geo_states")
    keys = [r[0] for r in lines.select("landed_at").distinct().orderBy(F.desc("landed_at")).collect()]
    landing, state, out = (str(tmp_path / n) for n in ("landing", "state", "out"))
    # Newest landing first, so an old survey year arrives after newer ones.
    _land(lines, "landed_at", landing, keys[:3], 0)
    survey_feature_stream(spark, landing, geo, state, out, files_per_batch=1)
    first = len(committed(spark, state))
    _land(lines, "landed_at", landing, keys[3:], 3)
    survey_feature_stream(spark, landing, geo, state, out, files_per_batch=1)
    survey_feature_stream(spark, landing, geo, state, out, files_per_batch=1)
    assert len(committed(spark, state)) == first + len(keys) - 3
    cols = ["division", "year", "total_population", "median_income", "bachelors_pct"]
    assert_same_rows(read_current(spark, state).select(*cols).collect(),
                     annual.acs_features(spark, src).select(*cols).collect())


def test_member_split_over_files_with_its_header_last(spark, tmp_path):
    """Made-up survey lines: records land first, the header after a restart."""
    geo = spark.createDataFrame([("06", "CA", "California", "Pacific")],
                                "fips string, abbr string, state_name string, division string")
    header = "GEO_ID,NAME,S0201_006E,S0201_099E,S0201_214E"
    records = [f'"16000000600{i}","Town {i} city, California","{n}","{share}","{income}"'
               for i, n, share, income in ((1, 100, 10, 50), (2, 300, 30, 90), (3, 400, 20, 70))]
    landing, state, out = (str(tmp_path / n) for n in ("landing", "state", "out"))

    def land(numbered):
        rows = [("a.zip", "ACSSPP1Y2015.S0201-Data.csv", n, line, dt.datetime(2016, 1, 1))
                for n, line in numbered]
        spark.createDataFrame(rows, SURVEY_LINES).coalesce(1).write.mode("append").parquet(landing)
        survey_feature_stream(spark, landing, geo, state, out)

    land([(1, records[0])])
    assert read_current(spark, state).count() == 0
    land([(0, header)])
    land([(2, records[1]), (3, records[2])])
    got = read_current(spark, state).collect()
    assert [(r.division, r.year, r.total_population, r.median_income, r.bachelors_pct) for r in got] == [
        ("Pacific", 2015, 800.0, 75.0, 22.5)]
