import pytest

from staylens.plans import mart
from tests.oracle import assert_same_rows

CASES = [
    (mart.model_host, mart.HOSTS_SQL),
    (mart.model_location, mart.LOCATIONS_SQL),
    (mart.model_apartment, mart.APARTMENTS_SQL),
    (mart.model_calendar, mart.CALENDAR_DAYS_SQL),
    (mart.model_review, mart.REVIEW_DAYS_SQL),
    (mart.model_longrent, mart.LONG_RENT_SQL),
    (mart.model_home_value, mart.LONG_HOME_VALUE_SQL),
    (mart.model_inventory, mart.LONG_INVENTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_model_matches_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001), sf001, sql)


def test_long_series_keep_null_values(spark, sf001):
    df = mart.model_longrent(spark, sf001)
    assert df.where("rental IS NULL").count() > 0


def test_apartment_schema(spark, sf0001):
    df = mart.model_apartment(spark, sf0001)
    assert df.columns == list(mart.APARTMENT_COLUMNS)
    assert dict(df.dtypes)["price"] == "bigint"
