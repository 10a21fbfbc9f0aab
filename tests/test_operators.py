"""Small hand-built cases for the building blocks, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from panelkit.functions import (csv_fields, decimal_number, first_line_label, last_token,
                                parse_date_strict, zero_pad)
from panelkit.operators.features import (chronological_cutoff, decode_indicators,
                                         drop_first_indicators, fit_scaler, vocabulary)
from panelkit.operators.models import ModelConfig, assemble, fit, regression_metrics
from panelkit.operators.panel import forward_fill, group_lag
from panelkit.operators.rollup import weighted_mean
from panelkit.plans import annual, model
from panelkit.sources import survey
from panelkit.sources.payloads import payload_records, typed_state_records
from panelkit.sources.wide import canonical_headers, melt_months

D = dt.date


def test_decimal_literals(spark):
    df = spark.createDataFrame(
        [("41302.0",), ("-666666666",), ("(NA)",), ("N",), ("(X)",), ("-",), ("250,000+",),
         ("NaN",), ("1d",), (None,), (".5",), ("12.",), ("1e5",)], "v string")
    got = [r[0] for r in df.select(decimal_number("v")).collect()]
    assert got == [41302.0, -666666666.0, None, None, None, None, None, None, None, None,
                   0.5, 12.0, None]


def test_text_helpers(spark):
    df = spark.createDataFrame(
        [("6", "East South Central  \n(Not Seasonally Adjusted)", "Oak city, Ohio"),
         ("36", "USA\n(SA)", "A, B,  Texas "), ("123", None, "Nocomma"), (None, "x", None)],
        "code string, caption string, name string")
    got = df.select(zero_pad("code"), first_line_label("caption"), last_token("name")).collect()
    assert [tuple(r) for r in got] == [("06", "East South Central", "Ohio"),
                                       ("36", "USA", "Texas"), ("123", None, "Nocomma"),
                                       (None, "x", None)]


def test_csv_fields(spark):
    # Made-up CSV records for the test: quoted commas, doubled quotes, empty and trailing fields.
    df = spark.createDataFrame(
        [('"a","b, c","d ""q"""',), ('"x","",',), ('plain,"1",2',)], "line string")
    got = [r[0] for r in df.select(csv_fields("line")).collect()]
    assert got == [["a", "b, c", 'd "q"'], ["x", None, None], ["plain", "1", "2"]]


def test_weighted_mean_skips_null_values(spark):
    df = spark.createDataFrame([(10.0, 1.0), (20.0, 3.0), (None, 6.0)], "x double, w double")
    row = df.agg(weighted_mean("x", "w").alias("m"),
                 F.sum("w").alias("tw")).first()
    assert row["m"] == pytest.approx(17.5) and row["tw"] == 10.0
    zero = spark.createDataFrame([(5.0, 0.0)], "x double, w double")
    assert zero.agg(weighted_mean("x", "w")).first()[0] is None


def test_forward_fill_and_lag(spark):
    vals = [None, 1.0, None, None, 2.0, None]
    df = spark.createDataFrame([("A", D(2020, i + 1, 1), v) for i, v in enumerate(vals)],
                               "division string, date date, v double")
    got = [r["v"] for r in forward_fill(df, ["v"]).orderBy("date").collect()]
    assert got == [None, 1.0, 1.0, 1.0, 2.0, 2.0]
    gaps = spark.createDataFrame([("A", D(2020, 1, 1), 1.0), ("A", D(2020, 3, 1), 3.0)],
                                 "division string, date date, v double")
    lagged = group_lag(gaps, {"v_lag1": "v"}).orderBy("date").collect()
    assert [r["v_lag1"] for r in lagged] == [None, 1.0]


def test_split_at_eighty_percent_of_months(spark):
    dates = [D(2010 + m // 12, m % 12 + 1, 1) for m in range(180)]
    df = spark.createDataFrame([(d,) for d in dates], "date date")
    assert chronological_cutoff(df, 0.8).cutoff == D(2022, 1, 1)
    with pytest.raises(ValueError):
        chronological_cutoff(df, 1.0)
    with pytest.raises(ValueError):
        chronological_cutoff(df, 0.0)


def test_scaler_uses_train_population_deviation(spark):
    train = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, c double")
    scaler = fit_scaler(train, ["a", "c"])
    assert scaler.means == (2.0, 7.0) and scaler.stds == (1.0, 0.0)
    assert scaler.divisors == (1.0, 1.0)
    test = spark.createDataFrame([(5.0, 9.0)], "a double, c double")
    assert tuple(test.select(scaler.scaled("a"), scaler.scaled("c")).first()) == (3.0, 2.0)


def test_ridge_small_case(spark):
    df = spark.createDataFrame([(-1.0, 0.0), (1.0, 6.0)], "x double, y double")
    m = fit(assemble(df, ["x"]), "y", ModelConfig("Ridge", "ridge", 1.0))
    assert m.coefficients[0] == pytest.approx(2.0, abs=1e-9)
    assert m.intercept == pytest.approx(3.0, abs=1e-9)
    with pytest.raises(ValueError):
        fit(assemble(df, ["x"]), "y", ModelConfig("Other", "lasso"))


def test_regression_metrics_small_case(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)],
                               "actual_zhvi double, predicted_zhvi double")
    r = regression_metrics(df).first()
    assert r["mae"] == pytest.approx(2 / 3) and r["rmse"] == pytest.approx((4 / 3) ** 0.5)
    assert r["r2"] == pytest.approx(-1.0)
    flat = spark.createDataFrame([(4.0, 4.0), (4.0, 5.0)], "actual_zhvi double, predicted_zhvi double")
    assert regression_metrics(flat).first()["r2"] == 0.0


def test_indicators_drop_first_and_decode(spark):
    df = spark.createDataFrame([("New England",), ("Pacific",), ("East South Central",)], "d string")
    vocab = vocabulary(df, "d")
    assert vocab == ["East South Central", "New England", "Pacific"]
    inds = drop_first_indicators("d", vocab, "division")
    assert [i.name for i in inds] == ["division_New England", "division_Pacific"]
    coded = df.select("d", *[i.expr().alias(i.name) for i in inds])
    back = coded.select("d", decode_indicators(inds, "East South Central").alias("x")).collect()
    assert all(r["d"] == r["x"] for r in back)
    months = spark.createDataFrame([(str(m),) for m in range(1, 13)], "m string")
    assert vocabulary(months, "m")[:5] == ["1", "10", "11", "12", "2"]


def test_small_panel_split_and_ridge(spark):
    """Three divisions over ten months from November: counter, indicators, split, ridge."""
    months = [D(2014, 11, 1), D(2014, 12, 1), *[D(2015, m, 1) for m in range(1, 9)]]
    rows = [(div, day, level + 3.0 * i * i, 120.0 - i, 7.5, 9e5, 48e3 + 10 * i, 28.0, 3e5, 700.0 * (i % 3), 8.25)
            for div, level in (("Mountain", 310.0), ("South Atlantic", 275.0), ("East North Central", 190.0))
            for i, day in enumerate(months)]
    schema = ("division string, date date, zhvi double, hpi double, unemployment_rate double, "
              "total_population double, median_income double, bachelors_pct double, "
              "total_households double, construction_permits double, rental_vacancy_rate double")
    pre = model.preprocess_df(spark.createDataFrame(rows, schema))
    assert {(r["date"], r["time_index"]) for r in pre.collect()} == set(zip(months, range(10)))
    names, _, _ = model.feature_list(pre)
    assert names[9:] == ["division_Mountain", "division_South Atlantic", "month_11", "month_12",
                         *[f"month_{m}" for m in range(2, 9)]]
    design = model.build_design(pre, ratio=0.8)
    assert design.split.cutoff == D(2015, 7, 1)
    assert (design.train.count(), design.test.count()) == (24, 6)
    preds = model.predictions_df(design, fit(design.train, "zhvi", model.DEFAULT_MODELS[1])).collect()
    assert {r["division_name"] for r in preds} == {"Mountain", "South Atlantic", model.BASELINE_DIVISION_LABEL}


def test_first_row_in_file_order_stays(spark, tmp_path):
    """A repeated month keeps the row of the first file, though the second file is larger."""
    measures = ["hpi", "unemployment_rate", "total_population", "median_income", "bachelors_pct",
                "total_households", "construction_permits", "rental_vacancy_rate"]
    line = lambda day, zhvi: f"Pacific,{day},{zhvi}" + ",1.0" * 8
    head = ",".join(["division", "date", "zhvi", *measures])
    (tmp_path / "part-0.csv").write_text("\n".join([head, line("2020-01-01", 111.0)]))
    (tmp_path / "part-1.csv").write_text("\n".join(
        [head, line("2020-01-01", 999.0), *[line(f"20{y}-01-01", 5.0) for y in range(21, 60)]]))
    schema = "division string, date date, zhvi double, " + ", ".join(f"{m} double" for m in measures)
    panel = spark.read.schema(schema).option("header", True).csv(str(tmp_path))
    kept = model.preprocess_df(panel).where("date = '2020-01-01'").collect()
    assert [r["zhvi"] for r in kept] == [111.0]


def test_csv_fields_of_any_length(spark):
    long = "x" * 100_000
    lines = [(',"a","b"',), (f'"{long}",1',), ('"say ""hi"", then",2,',)]
    got = [r[0] for r in spark.createDataFrame(lines, "line string").select(csv_fields("line")).collect()]
    assert got == [[None, "a", "b"], [long, "1"], ['say "hi", then', "2", None]]


def test_unreadable_input_fails(spark):
    day = spark.createDataFrame([("39448",)], "d string").select(parse_date_strict("d", "month"))
    with pytest.raises(Exception, match="not a month: 39448"):
        day.collect()
    # A made-up payload that was cut off on its way.
    cut = spark.createDataFrame([("p/2012.json", "households", 2012, '[["NAME","state"],["Oh')],
                                "path string, dataset string, year int, body string")
    with pytest.raises(Exception, match="p/2012.json"):
        payload_records(cut).collect()


def test_wide_headers_and_melt(spark):
    df = spark.createDataFrame([(1, 2.0, None)], "`Region ID` int, m_2008_01_31 double, "
                               "m_2008_02_29 double")
    heads = canonical_headers(df)
    assert [h[2] for h in heads] == ["region_id", "m_2008_01_31", "m_2008_02_29"]
    assert heads[1][3] == D(2008, 1, 1)
    long = melt_months(df.toDF("region_id", "m_2008_01_31", "m_2008_02_29"), ["region_id"], "v")
    assert [tuple(r) for r in long.collect()] == [(1, D(2008, 1, 1), 2.0), (1, D(2008, 2, 1), None)]
    clash = spark.createDataFrame([(1, 2)], "`A b` int, `a_b` int")
    with pytest.raises(ValueError):
        canonical_headers(clash)


def test_payload_records_keep_nulls_and_pad_codes(spark):
    # Made-up payloads for the test: an unpadded code, a null value and a junk value.
    body = '[["NAME","DP02_0001E","state"],["Ohio","100","39"],["Calif","N","6"],["X",null,"72"]]'
    df = spark.createDataFrame([("p1", "households", 2015, body)],
                               "path string, dataset string, year int, body string")
    recs = payload_records(df).collect()
    assert len(recs) == 9 and sum(r["value"] is None for r in recs) == 1
    typed = typed_state_records(df, "households", {"total_households": "DP02_0001E"}).collect()
    assert [(r["state"], r["total_households"]) for r in typed] == [
        ("39", 100.0), ("06", None), ("72", None)]


def test_permits_fail_without_state_sheet(spark):
    rows = spark.createDataFrame([("building_permits_by_state.xlsx", "Notes", 0, ["x"])],
                                 "book string, sheet string, row_no int, cells array<string>")
    geo = spark.createDataFrame([("39", "OH", "Ohio", "East North Central")],
                                "fips string, abbr string, state_name string, division string")
    with pytest.raises(ValueError):
        annual.permits_state_year_df(rows, geo)


def test_survey_member_without_field_fails(spark):
    # Made-up extract lines for the test: a counted member whose header lacks the income field.
    lines = spark.createDataFrame(
        [("a.zip", "ACSSPP1Y2012.S0201-Data.csv", 0, '"GEO_ID","NAME","S0201_006E","S0201_099E"'),
         ("a.zip", "ACSSPP1Y2012.S0201-Data.csv", 1, '"1600000US3900001","Oak city, Ohio","5","1"'),
         ("a.zip", "ACSSPP1Y_latest.S0201-Data.csv", 0, '"GEO_ID"')],
        "archive string, member string, line_no int, line string")
    geo = spark.createDataFrame([("39", "OH", "Ohio", "East North Central")],
                                "fips string, abbr string, state_name string, division string")
    with pytest.raises(Exception, match="S0201_214E"):
        survey.place_records(lines, geo).collect()
    cat = {r["member"]: r for r in survey.member_catalogue(lines).collect()}
    assert cat["ACSSPP1Y_latest.S0201-Data.csv"]["counted"] is False
    assert cat["ACSSPP1Y2012.S0201-Data.csv"]["year"] == 2012


def test_annual_feature_table_round_trip(spark, tmp_path, sf_dir):
    written = annual.division_permits(spark, sf_dir, output_dir=str(tmp_path / "permits"))
    from panelkit.sources.sinks import load_annual_feature
    loaded = load_annual_feature(spark, str(tmp_path / "permits"), "construction_permits")
    expected = written.filter(F.col("year").between(2010, 2024)).select(
        "division", "year", "construction_permits")
    assert sorted(loaded.collect()) == sorted(expected.collect())


def test_annual_feature_table_drops_junk(spark, tmp_path):
    # Made-up feature rows for the test: junk years, values and an empty division.
    path = str(tmp_path / "junk")
    spark.createDataFrame(
        [("2012", "Pacific", "10.5"), ("2012.0", "Mountain", "(X)"), ("abc", "Pacific", "1"),
         ("2009", "Pacific", "3"), ("2024", "", "4"), (" 2020 ", "New England", " 7 ")],
        "year string, division string, total_households string"
    ).write.option("header", True).csv(path)
    from panelkit.sources.sinks import load_annual_feature
    got = sorted(tuple(r) for r in load_annual_feature(spark, path, "total_households").collect())
    assert got == [("New England", 2020, 7.0), ("Pacific", 2012, 10.5)]


def test_series_sheet_fails_on_bad_month_and_skips_blanks(spark):
    from panelkit.sources.workbook import melt_month_grid, melt_series_sheet

    # Made-up sheet rows for the test: a header, a good month, a blank row, a bad month.
    schema = "book string, sheet string, row_no int, cells array<string>"
    head = [("b", "s", 0, ["Month", "Pacific\n(SA)", "USA total\n(SA)", "Pacific  \n(NSA)"]),
            ("b", "s", 1, ["2020-03-15", "1.5", None, "(NA)"]), ("b", "s", 2, [None, None])]
    rows = spark.createDataFrame(head, schema)
    got = sorted(tuple(r) for r in melt_series_sheet(rows, header_row=0).collect())
    assert got == [(D(2020, 3, 1), "Pacific", 1.5)]
    bad = spark.createDataFrame(head + [("b", "s", 3, ["March", "2.0"])], schema)
    with pytest.raises(Exception, match="not a month"):
        melt_series_sheet(bad, header_row=0).collect()
    grid = spark.createDataFrame(
        [("u", "s", 0, ["Year", "Jan", "Feb", "Mar"]), ("u", "s", 1, ["2025.0", "3.8", "", None])],
        schema)
    assert [tuple(r) for r in melt_month_grid(grid, header_row=0).collect()] == [
        (D(2025, 1, 1), 3.8)]
