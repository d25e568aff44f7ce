"""Jobs that look ahead, against plain loops over the same rows and on small made-up terms."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.operators import completion, engagement, links, scoring
from renewlens.operators.rates import mature_terms
from renewlens.plans import outlook, report
from renewlens.plans.history import cleaned_history
from renewlens.sources import read_table

AS_OF = dt.date(2020, 1, 15)


def _id(text):
    return (text or "").strip(" \t\n\r\f\v") or None


def _short_date(text):
    found = re.match(r"(\d{1,2})/(\d{1,2})/(\d\d)(?!\d)", _id(text) or "")
    try:
        return dt.date(2000 + int(found[3]), int(found[1]), int(found[2])) if found else None
    except ValueError:
        return None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_engagement_is_what_was_known_at_expiry(spark, scale):
    d = tables_dir(scale)
    gifts, programmes, households = defaultdict(dict), defaultdict(list), defaultdict(lambda: defaultdict(list))
    for r in read_table(spark, d, "donations").collect():
        gifts[_id(r.member_id)][r.gift_id] = (r.gift_date, r.amount)
    for r in read_table(spark, d, "program_attendance").collect():
        programmes[_id(r.member_id)].append(r.recorded_at.date())
    for r in read_table(spark, d, "household_children").collect():
        households[_id(r.member_id)][_short_date(r.expires_on)].append((r.child_seq, r.child_age))
    want = []
    for t in mature_terms(report.eligible_terms(spark, d, AS_OF), AS_OF).collect():
        known = [a for day, a in gifts[t.member_id].values() if day <= t.expiration_date]
        listed = [x for x in households[t.member_id] if x and x <= t.expiration_date]
        rows = households[t.member_id][max(listed)] if listed else []
        given = sum((a for a in known if a is not None), Decimal(0))
        went = sum(x <= t.expiration_date for x in programmes[t.member_id])
        youngest = min((a for _, a in rows if a is not None), default=None)
        own = (t.row_id, t.member_id, t.expiration_date.isoformat(), t.member_category, t.membership_year, t.renewed)
        want.append((*own, len(known), format(given.normalize(), "f"), went, len({c for c, _ in rows}), youngest))
    assert any(w[6] for w in want) and any(w[8] for w in want) and any(w[9] for w in want)
    assert_same_rows(spark_rows(outlook.term_engagement_features(spark, d, AS_OF)), want, scale)


def test_later_records_change_no_earlier_term(spark):
    terms = spark.createDataFrame(
        [(i, "7", dt.date(2019, m, 28), "Family", i, 0) for i, m in enumerate((1, 3, 5))],
        "row_id long, member_id string, expiration_date date, member_category string, membership_year long, renewed int",
    )
    gifts = [(i, " 7", dt.date(2019, 2, 1 + i % 20), Decimal(1)) for i in range(3000)]
    visits = [("7", dt.datetime(2019, 3, 28, 23, 59)), ("7", dt.datetime(2019, 3, 29))]
    children = [("7", "2/28/19", 1, None), ("7", "2/28/19", 2, 3.5), ("7", "x", 9, 0.5)]
    late = ([(9000, "7", dt.date(2019, 6, 1), Decimal(5))], [("7", dt.datetime(2019, 6, 1))], [("7", "6/1/19", 5, 0.5)])
    schemas = "gift_id long, member_id string, gift_date date, amount decimal(18,2)", "member_id string, recorded_at timestamp"
    schemas += ("member_id string, expires_on string, child_seq int, child_age double",)

    def known(*extra):
        rows = (a + b for a, b in zip((gifts, visits, children), extra or ([], [], []), strict=True))
        tables = (spark.createDataFrame(r, s) for r, s in zip(rows, schemas, strict=True))
        found = engagement.term_engagement(terms, *tables).orderBy("row_id")
        return [tuple(r[c] for c in engagement.ENGAGEMENT_COLUMNS) for r in found.collect()]

    assert known() == known(*late) == [(0, 0, 0, 0, None), (3000, 3000, 1, 2, 3.5), (3000, 3000, 2, 2, 3.5)]
    days = engagement.gift_days(spark.createDataFrame(gifts, schemas[0]))
    assert days.count() == 20  # a member with very many gifts is a row per day before any window


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_censored_curve(spark, scale):
    terms = report.eligible_terms(spark, tables_dir(scale), AS_OF).collect()
    by_category = defaultdict(list)
    for t in terms:
        renewed = t.renewal_timing is not None and t.renewal_timing <= 183 and t.next_renewal <= AS_OF
        by_category[t.member_category].append((max(t.renewal_timing, 0) if renewed else None, (AS_OF - t.expiration_date).days))
    want = []
    for category, found in by_category.items():
        stayed = 1.0
        for day in sorted({d for d, _ in found if d is not None}):
            risk = sum(seen >= day and (d is None or d >= day) for d, seen in found)
            now = sum(d == day for d, _ in found)
            stayed *= 1 - now / risk
            want.append((category, day, risk, now, round(1 - stayed, 9)))
    assert_same_rows(spark_rows(outlook.censored_renewal_curve(spark, tables_dir(scale), AS_OF)), want, scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_late_entries(spark, scale):
    clean = cleaned_history(spark, tables_dir(scale))
    exports = sorted({r[0].date() for r in clean.select("exported_at").distinct().collect()})
    bought = [(r.renewal_date, r.known_on) for r in completion.entered_terms(clean).collect() if r.renewal_date]

    def weeks(since, on):
        return (on - since).days // 7 if since <= on else None

    then, later = Counter(), Counter()
    for day, following in zip(exports, exports[1:], strict=False):
        for purchase, known in bought:
            then[weeks(purchase, day)] += known <= day
            later[weeks(purchase, day)] += known <= following
    factor = {a: math.prod(later[b] / then[b] if then[b] else 1 for b in range(a, 26)) for a in range(26)}
    want = defaultdict(lambda: [0, 0, 0.0])
    for t in report.eligible_terms(spark, tables_dir(scale), exports[-1]).collect():
        row = want[t.member_category, t.expiration_date.isoformat()]
        age = (weeks(t.next_renewal, exports[-1]) or 0) if t.renewed else None
        row[0], row[1], row[2] = row[0] + 1, row[1] + t.renewed, row[2] + (factor.get(age, 1) if t.renewed else 0)
    assert any(r[2] > r[1] for r in want.values()) and all(r[2] >= r[1] for r in want.values())
    got = spark_rows(outlook.late_entry_correction(spark, tables_dir(scale)))
    assert_same_rows([(*r[:4], round(r[4], 6)) for r in got], [(*k, *v[:2], round(v[2], 6)) for k, v in want.items()], scale)


def test_hidden_ids_are_linked(spark, tmp_path):
    clean = cleaned_history(spark, tables_dir("odd"))
    hidden = clean.withColumn("member_id", F.when(F.col("export_row") % 20 != 0, F.col("member_id")))
    rows = hidden.collect()
    members = defaultdict(set)
    for r in rows:
        members[r.joined_date, r.curr_expiration_date, r.curr_member_category].add(r.member_id)
    want = []
    for r in rows:
        key = r.joined_date, r.curr_expiration_date, r.curr_member_category
        found = members[key] - {None} if None not in key else set()
        if r.member_id is None:
            want.append((r.export_row, len(found), min(found) if len(found) == 1 else None))
    got = outlook.run_missing_id_links(hidden, str(tmp_path), clean)
    assert_same_rows(spark_rows(got), want)
    accuracy = spark.read.parquet(f"{tmp_path}/accuracy").first()
    assert accuracy.linked_share > 0.3 and accuracy.right_share > 0.8
    assert links.propose_members(clean.limit(0)).count() == 0


def test_backtest_counts_every_pair(spark):
    rng = np.random.default_rng(1)
    rows = [(dt.date(2019, int(m), 28), float(p), int(y)) for m, p, y in zip(rng.integers(3, 6, 400), rng.integers(0, 9, 400) / 8, rng.integers(0, 2, 400), strict=True)]
    rows += [(dt.date(2019, 7, 1), 0.5, 1), (dt.date(2019, 7, 31), None, 0)]
    found = scoring.backtest(spark.createDataFrame(rows, "expiration_date date, renewal_probability double, renewed int")).collect()
    assert len(found) == 4
    for r in found:
        own = [(p, y) for day, p, y in rows if day.month == r.exp_month.month and p is not None]
        pairs = [(p > q) + (p == q) / 2 for p, y in own for q, z in own if y and not z]
        assert (r.terms, r.renewed_count) == (len(own), sum(y for _, y in own))
        assert r.expected_renewals == pytest.approx(sum(p for p, _ in own))
        assert r.brier_score == pytest.approx(sum((y - p) ** 2 for p, y in own) / len(own))
        assert r.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
