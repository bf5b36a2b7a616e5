"""The equipment history by usage date, against a walk through the days in plain Python."""

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal

from builders import make_rows, usage_row
from strata import jobs
from strata.operators import dated_history, history
from strata.sources import layouts
from strata.sources.extracts import EQUIPMENT, stage


def staged(spark, rows):
    return stage(make_rows(spark, layouts.EQUIPMENT_USAGE_LOG, rows), EQUIPMENT)[0]


def known_versions(spark, rows=()):
    names = layouts.column_names(layouts.DIM_EQUIPMENT)
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], layouts.schema(layouts.DIM_EQUIPMENT))


def spans(days):
    return [(str(r["day"]), str(r["valid_from"]), r["manufacture"], r["capacity"] and int(r["capacity"]))
            for r in days.orderBy("equipment_nk", "day").collect()]


def test_late_row_falls_into_place_and_gaps_keep_the_last_value(spark):
    rows = [usage_row(1, "20240110", "EX-1", "K1", 10, manufacture="Acme"),
            usage_row(2, "20240120", "EX-1", "K1", None, manufacture=" ACME "),  # no capacity: still 10
            usage_row(3, "20240115", "EX-1", "K1", 12, batch=9),  # late: a version between the two
            usage_row(4, "not a date", "EX-1", "K1", 99)]
    days = dated_history.unit_days(dated_history.observations(staged(spark, rows), known_versions(spark)))
    assert spans(days) == [("2024-01-10", "2024-01-10", "acme", 10), ("2024-01-15", "2024-01-15", "acme", 12),
                           ("2024-01-20", "2024-01-15", "acme", 12)]


def test_known_version_opens_the_history(spark):
    rows = staged(spark, [usage_row(1, "20240110", "EX-1", "K1", 10)])
    nk = history.run_units(rows).first()["equipment_nk"]
    known = known_versions(spark, [dict(equipment_sk=1, equipment_nk=nk, equipment_name="EX-1", model="K1", manufacture="Old",
                                        capacity=Decimal(8), effective_from=dt.datetime(2023, 5, 1, 9), is_current=True)])
    assert spans(dated_history.unit_days(dated_history.observations(rows, known))) == [
        ("2023-05-01", "2023-05-01", "old", 8), ("2024-01-10", "2024-01-10", "acme", 10)]
    assert dated_history.unit_days(dated_history.observations(staged(spark, []), known_versions(spark))).count() == 0


def test_random_days_match_a_walk(spark):
    rng = random.Random(3)
    rows = [usage_row(i, f"202401{rng.randrange(1, 29):02d}", f"EX-{rng.randrange(3)}", "K", rng.choice([None, 10, 12]),
                      manufacture=rng.choice(["Acme", "acme", "Borg", None])) for i in range(150)]
    seen = defaultdict(lambda: defaultdict(list))
    for r in rows:
        seen[r["equipment_name"]][r["date"]].append(((r["manufacture"] or "").lower() or None, r["capacity"]))
    want = []
    for by_day in seen.values():
        now, start = None, None
        for day in sorted(by_day):
            value = []
            for i in range(2):
                counts = Counter(v[i] for v in by_day[day] if v[i] is not None)
                value.append(min(counts, key=lambda v: (-counts[v], v)) if counts else now and now[i])
            if value != now:
                now, start = value, day
            want.append((day, start, now[0], now[1] and int(now[1])))
    days = dated_history.unit_days(dated_history.observations(staged(spark, rows), known_versions(spark)))
    got = Counter((d.replace("-", ""), s.replace("-", ""), *v) for d, s, *v in spans(days))
    assert got == Counter(want)


def test_versions_cover_every_fact_without_gaps(spark, data_root):
    for folder in ("sf0.001", "odd"):
        tables = f"{data_root}/{folder}"
        by_unit = defaultdict(list)
        rows = jobs.equipment_history_by_date(spark, tables).collect()
        for r in sorted(rows, key=lambda r: r["valid_from"]):
            by_unit[r["equipment_nk"]].append(r)
        for versions in by_unit.values():
            for a, b in zip(versions, versions[1:]):
                assert a["valid_to"] + dt.timedelta(days=1) == b["valid_from"]
                assert [a[c] for c in history.TRACKED] != [b[c] for c in history.TRACKED]
            assert versions[-1]["valid_to"] is None
        assert sum(r["usage_facts"] for r in rows) == jobs.fact_equipment_usage(spark, tables).count()
