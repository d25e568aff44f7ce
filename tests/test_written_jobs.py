"""Jobs that write files: what they write equals the tables they are made from."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os
import tempfile

from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.plans import profile as P
from renewlens.plans import report as R
from renewlens.sources.writers import REPORT_HEADERS

AS_OF = dt.date(2019, 11, 16)


def _out() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="renewlens-written-"), "out")


def test_detailed_report_file(spark):
    path = R.run_detailed_report(spark, tables_dir("odd"), _out(), AS_OF)
    (part,) = glob.glob(os.path.join(path, "part-*.csv"))
    with open(part, newline="") as f:
        header, *rows = csv.reader(f)
    assert header == list(REPORT_HEADERS.values())
    report = R.detailed_renewal_report(spark, tables_dir("odd"), AS_OF).select(*REPORT_HEADERS)
    expected = [tuple("" if v is None else str(v) for v in r) for r in report.collect()]
    assert len(rows) > 10
    assert_same_rows([tuple(r) for r in rows], expected)


def test_member_profile_files(spark):
    d = tables_dir("odd")
    paths = P.run_member_profile(spark, d, _out(), AS_OF)
    expected = {
        "member_profile": P.member_profile(spark, d, AS_OF),
        "address_key_audit": P.address_key_audit(spark, d),
        "postal_key_audit": P.postal_key_audit(spark, d),
    }
    assert paths.keys() == expected.keys()
    for name, df in expected.items():
        assert_same_rows(spark_rows(spark.read.parquet(paths[name])), spark_rows(df), name)


def test_donation_validation_files(spark):
    d = tables_dir("odd")
    paths = P.run_donation_validation(spark, d, _out())
    checks = spark.read.parquet(paths["donation_validation"])
    assert_same_rows(spark_rows(checks), spark_rows(P.donation_validation(spark, d)))
    donations = spark.read.parquet(os.path.join(d, "donations.parquet"))
    without_id = [r for r in donations.collect() if not (r["member_id"] or "").strip()]
    assert without_id
    assert spark.read.parquet(paths["donation_quarantine"]).count() == len(without_id)
