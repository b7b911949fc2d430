"""CSV round trips keep every row, including titles with newlines, quotes and commas."""

import os

from staylens.sources.csv import large_files, read_csv, write_csv
from staylens.sources.tables import read_table
from tests.conftest import data_dir
from tests.oracle import assert_same_frames


def test_listings_round_trip_through_csv(spark, scratch):
    listings = read_table(spark, data_dir("odd"), "listings")
    assert listings.where("name LIKE '%\n%' OR name LIKE '%\"%'").count() > 0
    path = os.path.join(scratch, "listings_csv")
    write_csv(listings, path)
    assert_same_frames(read_csv(spark, path, "listings"), listings)


def test_calendar_round_trip_through_csv(spark, scratch):
    calendar = read_table(spark, data_dir("sf0.001"), "listing_calendar")
    path = os.path.join(scratch, "calendar_csv")
    write_csv(calendar, path)
    assert_same_frames(read_csv(spark, path, "listing_calendar"), calendar)


def test_quoted_newline_stays_in_one_row(spark, scratch):
    path = os.path.join(scratch, "one.csv")
    header = ",".join(f.name for f in read_table(spark, data_dir("sf0.001"), "listings").schema.fields)
    # Made up for the test: a title with a newline, a comma and a doubled quote.
    row = '7,"Loft, ""sunny""\nnear park",3,Ann,,Downtown,30.1,-97.7,Private room,120,2,5,2020-01-05,0.5,1,200,,Austin'
    with open(path, "w", encoding="utf-8") as f:
        f.write(header + "\n" + row + "\n")
    [r] = read_csv(spark, path, "listings").collect()
    assert r.name == 'Loft, "sunny"\nnear park' and r.price == 120 and r.market == "Austin"


def test_full_refresh_from_csv_equals_parquet(spark, scratch):
    from staylens.jobs.refresh import run_full_refresh
    from staylens.sources.tables import SCHEMAS

    root = data_dir("sf0.001")
    csv_root = os.path.join(scratch, "raw_csv")
    for name in SCHEMAS:
        write_csv(read_table(spark, root, name), os.path.join(csv_root, f"{name}.csv"))
    from_parquet = sorted(tuple(r) for r in run_full_refresh(spark, root, os.path.join(scratch, "a")).collect())
    from_csv = sorted(tuple(r) for r in run_full_refresh(spark, csv_root, os.path.join(scratch, "b"), fmt="csv").collect())
    assert from_csv == from_parquet


def test_csv_with_wrong_header_is_rejected(spark, scratch):
    import pytest

    path = os.path.join(scratch, "bad.csv")
    # Made up for the test: a reviews file whose header names a wrong column.
    with open(path, "w", encoding="utf-8") as f:
        f.write("listing_id,day,market\n1,2021-01-01,Austin\n")
    with pytest.raises(Exception):
        read_csv(spark, path, "listing_reviews").collect()


def test_csv_with_an_unreadable_value_is_rejected(spark, scratch):
    import pytest

    path = os.path.join(scratch, "bad.csv")
    # Made up for the test: a listing id that is no number.
    with open(path, "w", encoding="utf-8") as f:
        f.write("listing_id,date,market\n1,2021-01-01,Austin\nx1,2021-01-01,Austin\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_csv(spark, path, "listing_reviews").collect()


def test_large_files_are_named(spark, scratch):
    path = os.path.join(scratch, "listings_csv")
    write_csv(read_table(spark, data_dir("odd"), "listings").coalesce(1), path)
    [(file, size)] = large_files(spark, path, limit=1000)
    assert file.endswith(".csv") and size == sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".csv"))
    assert large_files(spark, path) == []
