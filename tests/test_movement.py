"""Membership movement against loops over each member's terms."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.operators.movement import membership_roll_forward as roll_forward
from renewlens.operators.rates import mature_terms
from renewlens.plans import movement, report

AS_OF = dt.date(2020, 1, 15)


def _month(n: int) -> dt.date:
    return dt.date(n // 12, n % 12 + 1, 1)


def _number(d: dt.date) -> int:
    return d.year * 12 + d.month - 1


def _members(spark, scale):
    members = defaultdict(list)
    for r in report.term_sequence(spark, tables_dir(scale), AS_OF).collect():
        members[r["member_id"]].append(r)
    return members


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_roll_forward(spark, scale):
    paid = {}
    for member, terms in _members(spark, scale).items():
        months = set()
        for t in terms:
            if member is not None and t["renewal_date"] and t["expiration_date"]:
                for n in range(_number(t["renewal_date"]), _number(t["expiration_date"]) + 1):
                    end = _month(n + 1) - dt.timedelta(days=1)
                    if t["renewal_date"] <= end <= t["expiration_date"] and n < _number(AS_OF):
                        months.add(n)
        if months:
            paid[member] = months
    want = []
    for n in range(min(map(min, paid.values())), _number(AS_OF)):
        now, last = ({m for m, months in paid.items() if x in months} for x in (n, n - 1))
        new = now - last
        joined = sum(min(paid[m]) == n for m in new)
        end = _month(n + 1) - dt.timedelta(days=1)
        want.append((end.isoformat(), len(last), joined, len(new) - joined, len(last - now), len(now)))
    assert_same_rows(spark_rows(movement.membership_roll_forward(spark, tables_dir(scale), AS_OF)), want, scale)


def test_roll_forward_counts_runs_of_months_from_one_reading(spark):
    terms = [
        ("a", "2019-01-31", "2019-06-30"),  # covers the next two
        ("a", "2019-02-01", "2019-03-31"),
        ("a", "2019-02-01", "2019-02-27"),
        ("a", "2019-07-31", "2019-07-31"),  # goes on without a gap
        ("a", "2019-09-30", "2019-10-30"),  # returns for one month-end
        ("b", "2019-03-15", "2030-12-31"),
        ("c", "2019-05-01", "2019-05-30"),  # never paid up on a month-end
        ("c", None, "2019-05-31"),
        ("c", "2019-05-01", None),
        (None, "2018-01-01", "2019-12-31"),
    ]
    schema = "member_id string, renewal_date string, expiration_date string"
    typed = spark.createDataFrame(terms * 2, schema).selectExpr("member_id", "date(renewal_date)", "date(expiration_date)")
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    moves = roll_forward(typed.mapInArrow(counted, typed.schema), AS_OF)
    found = [(r.month_end.month, *r[1:]) for r in moves.orderBy("month_end").collect()]
    assert found == [
        (1, 0, 1, 0, 0, 1),
        (2, 1, 0, 0, 0, 1),
        (3, 1, 1, 0, 0, 2),
        *((month, 2, 0, 0, 0, 2) for month in (4, 5, 6, 7)),
        (8, 2, 0, 0, 1, 1),
        (9, 1, 0, 1, 0, 2),
        (10, 2, 0, 0, 1, 1),
        (11, 1, 0, 0, 0, 1),
        (12, 1, 0, 0, 0, 1),
    ]
    assert read.value == len(terms) * 2
    assert roll_forward(typed.filter("member_id is null"), AS_OF).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cohort_survival(spark, scale):
    size, current = Counter(), Counter()
    for member, terms in _members(spark, scale).items():
        joined = [t["joined_date"] for t in terms if t["joined_date"]]
        if member is None or not joined:
            continue
        cohort = _number(min(joined))
        size[cohort] += 1
        for k in range(1, 60):
            day = _month(cohort + 12 * k + 1)
            current[cohort, k] += any(
                t["renewal_date"]
                and t["renewal_date"] <= day
                and ((t["expiration_date"] and t["expiration_date"] >= day) or (t["renewed"] == 1 and t["next_renewal"] > day))
                for t in terms
            )
    want = [
        (_month(c).isoformat(), k, size[c], n, round(n / size[c], 9))
        for (c, k), n in current.items()
        if _month(c + 12 * k + 1) <= AS_OF - dt.timedelta(days=183)
    ]
    assert_same_rows(spark_rows(movement.cohort_survival(spark, tables_dir(scale), AS_OF)), want, scale)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_category_transitions(spark, scale):
    following = {(m, t["membership_year"]): t["member_category"] for m, terms in _members(spark, scale).items() for t in terms}
    counts, whole = Counter(), Counter()
    for t in mature_terms(report.eligible_terms(spark, tables_dir(scale), AS_OF), AS_OF).collect():
        to = following[t["member_id"], t["membership_year"] + 1] if t["renewed"] else None
        counts[t["member_category"], t["renewed"], to] += 1
        whole[t["member_category"]] += 1
    want = [(*key, n, round(n / whole[key[0]], 9)) for key, n in counts.items()]
    assert_same_rows(spark_rows(movement.category_transitions(spark, tables_dir(scale), AS_OF)), want, scale)
