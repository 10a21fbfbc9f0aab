"""Annual feature jobs against their reference SQL, on the regular and the odd tables."""

import os

import pytest

from table_checks import compare_with_sql, data_root
from panelkit.plans import annual

CASES = [
    ("permits_state_year", annual.PERMITS_STATE_YEAR_SQL),
    ("division_permits", annual.DIVISION_PERMITS_SQL),
    ("payload_records", annual.PAYLOAD_RECORDS_SQL),
    ("vacancy_state_year", annual.VACANCY_STATE_YEAR_SQL),
    ("households_state_year", annual.HOUSEHOLDS_STATE_YEAR_SQL),
    ("division_vacancy", annual.DIVISION_VACANCY_SQL),
    ("division_households", annual.DIVISION_HOUSEHOLDS_SQL),
    ("survey_members", annual.SURVEY_MEMBERS_SQL),
    ("survey_place_records", annual.SURVEY_PLACE_RECORDS_SQL),
    ("survey_value_quality", annual.SURVEY_VALUE_QUALITY_SQL),
    ("acs_features", annual.ACS_FEATURES_SQL),
    ("division_year_features", annual.DIVISION_YEAR_FEATURES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, sql, folder):
    src = os.path.join(data_root(), folder)
    compare_with_sql(getattr(annual, name)(spark, src), sql, src)
