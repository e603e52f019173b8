"""Place-name jobs against their SQL statements, plus the normalisation laws."""

import pytest

from estatelens.functions.text import city_text_key, state_text_key
from estatelens.plans import places
from tests.support import assert_matches_sql

CHECKED = [
    (places.normalize_state_names, places.NORMALIZE_STATE_NAMES_SQL),
    (places.city_name_variants, places.CITY_NAME_VARIANTS_SQL),
    (places.region_price_summary, places.REGION_PRICE_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_places_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


def test_keys_ignore_case_space_and_composition():
    composed, decomposed = "New Añisico", "New Añisico"
    assert state_text_key(f"  {decomposed.upper()} ") == state_text_key(composed)
    assert city_text_key(" Lake   Thalley ") == city_text_key("lake thalley")
    assert city_text_key("Sørowmont") == city_text_key("SØROWMONT")
    assert state_text_key(None) is None and city_text_key(None) is None
