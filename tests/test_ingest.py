"""Loading exports: columns by name, refused renames, both date orders, the date report."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from renewlens.plans import ingest
from renewlens.sources import TABLES, read_table

# Made-up export rows: padded ids, a comma, quotes and a line break inside fields.
ARCHIVE = '''History Expires On,Constituent ID,export_row,History Membership Category,History All Renewed On Dates
31/7/2019,\t000123456 ,1,Family,5/7/2018 0:00
30/2/2019,7,2,"Family, ""new""
line",N/A
,,3,,1/12/2017
'''


def _file(text: str) -> tuple[str, str]:
    folder = tempfile.mkdtemp(prefix="renewlens-ingest-")
    path = os.path.join(folder, "export.csv")
    with open(path, "w", encoding="utf-8") as file:
        file.write(text)
    return path, os.path.join(folder, "loaded")


def test_archive_export(spark):
    path, out = _file(ARCHIVE)
    loaded = ingest.load_archive_export(spark, path, out)
    terms = [tuple(r) for r in loaded["terms"].orderBy("export_row").collect()]
    assert terms == [
        (1, "000123456", dt.date(2018, 7, 5), dt.date(2019, 7, 31), "Family"),
        (2, "7", None, None, 'Family, "new"\nline'),
        (3, None, dt.date(2017, 12, 1), None, None),
    ]
    report = {r["column_name"]: (r["null_text"], r["unparsed"], r["parsed"]) for r in loaded["date_report"].collect()}
    assert report == {"renewed_on": (0, 1, 2), "expires_on": (1, 1, 1)}


def test_current_export_is_month_first(spark):
    names = TABLES["membership_history"].names
    path, out = _file(",".join(names) + "\n" + ",".join({"export_row": "9", "expires_on": "7/5/2019"}.get(n, "NA") for n in names) + "\n")
    terms = ingest.load_csv_export(spark, path, out)["terms"].collect()
    assert [(r["export_row"], r["member_id"], r["expiration_date"]) for r in terms] == [(9, None, dt.date(2019, 7, 5))]


def test_renamed_csv_header_is_refused(spark):
    path, out = _file(ARCHIVE.replace("Constituent ID", "Constituent"))
    with pytest.raises(ValueError, match="Constituent ID"):
        ingest.load_archive_export(spark, path, out)


def test_renamed_table_column_is_refused(spark):
    folder = tempfile.mkdtemp(prefix="renewlens-ingest-")
    rows = spark.createDataFrame([("1", 2019, "full")], "member string, award_year int, award_type string")
    rows.write.parquet(f"{folder}/scholarship_awards.parquet")
    with pytest.raises(ValueError, match="member_id"):
        read_table(spark, folder, "scholarship_awards")
