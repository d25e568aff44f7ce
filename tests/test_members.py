"""Spells, mended addresses, shared profiles and segments against plain loops."""

from __future__ import annotations

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from table_checks import assert_same_rows, spark_rows, tables_dir

from renewlens.operators import addresses, sharing
from renewlens.operators import movement as moves
from renewlens.plans import movement, profile, report
from renewlens.sources import read_table

AS_OF = dt.date(2020, 1, 15)
TRAITS = ["county", "member_category", "membership_year", "total_kids"]


@pytest.mark.parametrize("block", [100_000, 3])
def test_spells(spark, monkeypatch, block):
    monkeypatch.setattr(moves, "SPELL_BLOCK", block)
    members = defaultdict(list)
    for r in report.term_sequence(spark, tables_dir("odd"), AS_OF).collect():
        members[r.member_id].append(r)
    want = []
    for member, terms in members.items():
        spells = [[]]
        for t in sorted(terms, key=lambda t: t.membership_year):
            spells[-1].append(t)
            if not t.renewed:
                spells.append([])
        for number, spell in enumerate(spells[:-1] if member is not None else [], 1):
            start = min((t.renewal_date for t in spell if t.renewal_date), default=None)
            end = max((t.expiration_date for t in spell if t.expiration_date), default=None)
            lapsed = int(number < len(spells) - 1 or (end is not None and (AS_OF - end).days > 183))
            days = (end - start).days if start and end else None
            want.append((member, number, len(spell), start and start.isoformat(), end and end.isoformat(), days, lapsed))
    assert_same_rows(spark_rows(movement.membership_spells(spark, tables_dir("odd"), AS_OF)), want)


def _text(x):
    return (x or "").strip(" \t\n\r\f\v") or None


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_addresses_are_mended(spark, scale):
    counties, spellings, by_city = defaultdict(set), defaultdict(Counter), defaultdict(Counter)
    for r in read_table(spark, tables_dir(scale), "postal_areas").collect():
        counties[_text(r.zip)].add(_text(r.county))
    rows = []
    for r in read_table(spark, tables_dir(scale), "member_addresses").collect():
        code = _text(r.zip)
        if code and re.fullmatch(r"[0-9]{5}-[0-9]{4}", code):
            code = code[:5]
        elif code and re.fullmatch(r"[0-9]{3,4}", code):
            code = code.zfill(5)
        rows.append([_text(r.member_id), _text(r.city), _text(r.state), code])
        spellings[(rows[-1][1] or "").lower()][rows[-1][1]] += 1

    def top(counts):
        return min(counts, key=lambda x: (-counts[x], x)) if counts else None

    for r in rows:
        r[1] = top(spellings[r[1].lower()]) if r[1] else None
        r.append(min(counties[r[3]]) if r[3] and len(counties[r[3]]) == 1 else None)
        if r[1] and r[2] and r[4]:
            by_city[r[1], r[2]][r[4]] += 1
    want = []
    for member, city, state, code, county in rows:
        guess = top(by_city[city, state]) if city and state else None
        want.append((member, city, state, code, county or guess, "zip" if county else "city" if guess else None))
    assert {w[5] for w in want} == {"zip", "city", None} or scale == "sf0.001"
    assert_same_rows(spark_rows(profile.address_repair(spark, tables_dir(scale))), want, scale)


def test_codes_are_mended_only_where_the_digits_say_so(spark):
    codes = {"48823-1234": "48823", "823": "00823", "1234": "01234", "12": "12", "488231234": "488231234", "K1A 0B1": "K1A 0B1"}
    found = spark.createDataFrame([(c,) for c in codes], "zip string").select("zip", addresses.mended_zip(addresses.F.col("zip")).alias("new"))
    assert {r.zip: r.new for r in found.collect()} == codes


def test_shared_profiles_hide_rare_combinations(spark, tmp_path):
    members = defaultdict(list)
    for r in profile.member_profile(spark, tables_dir("odd"), AS_OF).collect():
        members[r.member_id].append(r)
    rows = []
    for found in members.values():
        r = found[0]
        year = None if r.membership_year is None else min(r.membership_year, 10)
        county = min((x.county for x in found if x.county), default=None)
        flags = (r.birthday_party, r.labs, r.preschool_prog, r.homeschool_prog, round(r.percent_ontime, 9))
        rows.append((county, r.member_category, year, min(r.total_kids, 5), int(r.number_of_donations > 0), *flags))
    sizes = Counter(r[:4] for r in rows)
    rows = [r if sizes[r[:4]] >= 5 else (None, *r[1:]) for r in rows]
    sizes = Counter(r[:4] for r in rows)
    path = profile.run_deidentified_profile(spark, tables_dir("odd"), str(tmp_path), AS_OF)
    shared = spark.read.parquet(path)
    assert_same_rows(spark_rows(shared.drop("share_id")), [r for r in rows if sizes[r[:4]] >= 5])
    ids = {r.share_id for r in shared.select("share_id").collect()}
    assert len(ids) == shared.count() and None not in ids
    again = profile.deidentified_profile(spark, tables_dir("odd"), AS_OF).select("share_id").collect()
    assert not ids & {r.share_id for r in again}


def _profiles(spark, points):
    """Made-up profiles: tenure, gifts, children and punctuality."""
    rows = [(str(i), "x", *p, 0, 0, 0, 0) for i, p in enumerate(points)]
    schema = "member_id string, county string, membership_year long, total_lifetime_donations decimal(28,2), total_kids long"
    return spark.createDataFrame(rows, schema + ", percent_ontime double, birthday_party int, labs int, preschool_prog int, homeschool_prog int")


def test_segments_find_separate_groups(spark):
    rng = np.random.default_rng(3)
    kinds = [(1, 0, 0, 0.0), (9, 0, 3, 1.0), (30, 5000, 0, 1.0)]
    from decimal import Decimal

    truth = [k for k, n in enumerate((60, 40, 20)) for _ in range(n)]
    points = [(kinds[k][0] + int(rng.integers(0, 2)), Decimal(kinds[k][1]), kinds[k][2], kinds[k][3]) for k in truth]
    table = _profiles(spark, points)
    found = {int(r.member_id): r.segment for r in sharing.member_segments(table.union(table.limit(5)), 3).collect()}
    assert [found[i] for i in range(len(truth))] == [k + 1 for k in truth]
    few = sharing.member_segments(_profiles(spark, [points[0]] * 3 + [points[-1]]), 5).collect()
    assert sorted(r.segment for r in few) == [1, 1, 1, 2]


def _counted(table):
    """The table, and a counter of the rows that are read from it."""
    read = table.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return table.mapInArrow(count, table.schema), read


def test_segments_work_profiles_out_once(spark):
    table, read = _counted(_profiles(spark, [(n % 9, None, n % 3, 0.5) for n in range(60)]))
    assert len(sharing.member_segments(table, 3).collect()) == 60
    assert read.value == 60


def test_shared_profiles_are_worked_out_once(spark):
    groups = [("A", "Family", 12, 5), ("B", "Family", 10, 4), (None, "Family", 11, 1), ("A", None, None, 6), ("A", "Gift", 1, 4)]
    rows = [(i, *g[:3]) for i, g in enumerate(g for g in groups for _ in range(g[3]))]
    traits = spark.createDataFrame(rows, "i int, county string, member_category string, membership_year long")
    points = _profiles(spark, [(0, None, 7, 0.5)] * len(rows)).drop("county", "membership_year")
    profiles = points.join(traits, points.member_id == traits.i).drop("i").selectExpr("*", "0L as number_of_donations")
    table, read = _counted(profiles.union(profiles))
    found = Counter((r.county, r.member_category, r.membership_year, r.total_kids) for r in sharing.deidentified_profile(table, "x").collect())
    assert found == {("A", "Family", 10, 5): 5, (None, "Family", 10, 5): 5, ("A", None, None, 5): 6}
    assert read.value == 2 * len(rows)
