"""Feed ingest jobs against their SQL statements, plus hand-made edge lines."""

import pytest
from estatelens.plans import ingest
from tests.support import assert_matches_sql

CHECKED = [
    (ingest.ingest_listing_files, ingest.INGEST_LISTING_FILES_SQL),
    (ingest.quarantine_listing_lines, ingest.QUARANTINE_LISTING_LINES_SQL),
    (ingest.feed_file_audit, ingest.FEED_FILE_AUDIT_SQL),
    (ingest.broker_feed_rejections, ingest.BROKER_FEED_REJECTIONS_SQL),
    (ingest.infer_listing_csv_schema, ingest.INFER_LISTING_CSV_SCHEMA_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_ingest_job_matches_sql(spark, request, scale, job, sql):
    folder = request.getfixturevalue(scale)
    assert_matches_sql(job(spark, folder), folder, sql)


# Feed lines made up for the test: headers in odd forms, quoting, bad values and short rows.
EDGE_LINES = [
    ("﻿LISTING_ID,broker_id,status,price,bed,bath,acre_lot,city,state,zip_code,house_size,prev_sold_date", "header", None),
    ("1,2,for_sale,349900,3,2.0,0.25,\"Alder, North\",South,00601,1500,2020-01-31\r", "valid", None),
    ("2,,sold,NaN,,,,\"Say \"\"Hi\"\"\",,601.0,,", "valid", None),
    ("", "empty", None),
    ("\r", "empty", None),
    ("3,2,for_sale,\"$349,900\",3,2,0.25,Alder,South,601,1500,2020-01-31", "rejected", "bad_value:price"),
    ("4,2,for_sale,349900,three,2,0.25,Alder,South,601,1500,2020-01-31", "rejected", "bad_value:bed"),
    ("5,2,for_sale,349900,3,2,0.25,Alder,South,601,1500,01/31/2020", "rejected", "bad_value:prev_sold_date"),
    ("6,2,for_sale,349900,3", "rejected", "field_count"),
    ("7,2,for_sale,349900,3,2,0.25,Alder,South,601,1500,2020-01-31,extra", "rejected", "field_count"),
    ("x8,2,for_sale,call for price,3,2,0.25,Alder,South,601,1500,2020-01-31", "rejected", "bad_value:listing_id"),
    ("9,2,for_sale,1,3,2,0.25,Alder,South,601,1500,2021-02-30", "rejected", "bad_value:prev_sold_date"),
]


def _feed_table(spark, folder, lines):
    """A listing_files table of one file with the given lines (made up for the test)."""
    rows = [("incoming/2024-01-01/feed-001-00001.csv", i + 1, line) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "file_name string, line_no int, line string").write.parquet(f"{folder}/listing_files.parquet")
    return str(folder)


def test_rejected_lines_count_for_their_broker(spark, tmp_path):
    lines = ["1,7,sold,cheap,,,,,,,,", "1,7,sold,cheap,,,,,,,,", "2,7", "x,y", "3", "4,1.5,sold,,,,,,,,,", "z,\"8\",sold,,,,,,,,,",
             "5,9,sold,1.0,,,,,,,,", "", "6,99999999999999999999,sold,,,,,,,,,"]
    rows = ingest.broker_feed_rejections(spark, _feed_table(spark, tmp_path, lines)).collect()
    assert {(r["broker_id"], r["reason"]): r["n_lines"] for r in rows} == {
        (7, "bad_value:price"): 2, (7, "field_count"): 1, (None, "field_count"): 2, (None, "bad_value:broker_id"): 2,
        (8, "bad_value:listing_id"): 1}


def test_quoted_fields_of_any_length_and_shape(spark, tmp_path):
    cities = {1: ('"' + "a, " * 60000 + 'b"', "a, " * 60000 + "b"), 2: ('"Alder" North', '"Alder" North'), 3: ('"say ""hi"", ok"', 'say "hi", ok'), 4: ('"open', '"open')}
    lines = [f"{i},7,for_sale,1.0,3,2,0.1,{raw},Ohio,601.0,900.0," for i, (raw, _) in cities.items()]
    rows = ingest.ingest_listing_files(spark, _feed_table(spark, tmp_path, lines)).collect()
    assert {r["listing_id"]: r["city"] for r in rows} == {i: text for i, (_, text) in cities.items()}


def test_feeds_without_a_valid_line(spark, tmp_path):
    for name, lines in {"rejected": ["x,y"], "empty": []}.items():
        assert ingest.ingest_listing_files(spark, _feed_table(spark, tmp_path / name, lines)).collect() == []
