"""Row-level mapping jobs against their reference SQL, on a generated scale
and on the small table copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from conftest import assert_matches_sql
from kenshin.plans import conversions as cv

CASES = [
    (cv.convert_integer, cv.CONVERT_INTEGER_SQL),
    (cv.convert_date, cv.CONVERT_DATE_SQL),
    (cv.era_date_conversion, cv.ERA_DATE_CONVERSION_SQL),
    (cv.round_number, cv.ROUND_NUMBER_SQL),
    (cv.concat_fields, cv.CONCAT_FIELDS_SQL),
    (cv.split_field, cv.SPLIT_FIELD_SQL),
    (cv.calculate_bmi, cv.CALCULATE_BMI_SQL),
    (cv.map_missing_values, cv.MAP_MISSING_VALUES_SQL),
    (cv.condition_predicates, cv.CONDITION_PREDICATES_SQL),
    (cv.lookup_value, cv.LOOKUP_VALUE_SQL),
    (cv.lookup_multi_output, cv.LOOKUP_MULTI_OUTPUT_SQL),
    (cv.oid_catalog_lookup, cv.OID_CATALOG_LOOKUP_SQL),
    (cv.conditional_mapping, cv.CONDITIONAL_MAPPING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert_matches_sql(job(spark, d), d, sql)
