"""Journeys, delay levels and airport sequences against brute-force searches."""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import pytest

from punctuality.plans import journeys, levels, sequences
from punctuality.plans.journeys import earliest_arrival_journeys, useful_legs
from punctuality.sources.tables import read_flight_legs, read_table
from tests.conftest import sf_dir

DAY = dt.date(2024, 5, 1)


def clock(minutes):
    return f"{minutes // 60:02d}{minutes % 60:02d}"


def test_journeys_match_a_search_over_all_paths(spark):
    """Made-up legs between six airports on two days."""
    rng = random.Random(4)
    legs = []
    for _ in range(120):
        a, b = rng.sample("ABCDEF", 2)
        start = rng.randrange(300, 1380)
        legs.append((rng.randrange(2), a, b, start, min(start + rng.choice([30, 45, 90, 200]), 1440)))
    best = {}

    def fly(day, origin, at, ready, changes):
        for d, a, b, dep, arr in legs:
            if d == day and a == at and dep >= ready and changes < 6:
                if b != origin and arr < min((v for (k, c), v in best.items() if k == (day, origin, b) and c <= changes), default=math.inf):
                    best[(day, origin, b), changes] = arr
                fly(day, origin, b, arr + 45, changes + 1)

    for day, origin in itertools.product(range(2), "ABCDEF"):
        fly(day, origin, origin, 0, 0)
    want = {(*k, c, v) for (k, c), v in best.items() if all(v < w for (k2, c2), w in best.items() if k2 == k and c2 < c)}
    rows = [(DAY + dt.timedelta(d), a, b, clock(x), clock(y), 0.0, 0.0, 0.0, 0.0) for d, a, b, x, y in legs]
    table = spark.createDataFrame(
        rows, "Date date, Origin string, Dest string, CRSDepTime string, CRSArrTime string, DepDelay double, ArrDelay double, Cancelled double, Diverted double"
    )
    got = {((r.flight_date - DAY).days, r.origin, r.dest, r.changes, r.arrival) for r in earliest_arrival_journeys(table).collect()}
    assert got == want and max(r[3] for r in got) >= 2


def test_journeys_of_the_given_tables_improve_with_every_change(spark):
    rows = journeys.earliest_arrival_journeys_job(spark, sf_dir("sf0.001")).collect()
    by_pair = defaultdict(dict)
    for r in rows:
        assert r.origin != r.dest and r.changes not in by_pair[r.flight_date, r.origin, r.dest]
        by_pair[r.flight_date, r.origin, r.dest][r.changes] = r.arrival
    assert all([v for _, v in sorted(p.items())] == sorted(set(p.values()), reverse=True) for p in by_pair.values())
    direct = {(r.flight_date, r.via, r.dest) for r in useful_legs(read_flight_legs(spark, sf_dir("sf0.001"))).collect()}
    assert {k for k, p in by_pair.items() if 0 in p} == direct


def plain_starts(months):
    """The cheapest division of a short series among all that there are."""
    values = [x for m in months for x in m]
    mean = sum(values) / len(values)
    level = 3 * sum((x - mean) ** 2 for x in values) / len(values) * math.log(len(values))
    found = []
    for size in range(len(months)):
        for cuts in itertools.combinations(range(1, len(months)), size):
            cost = level * (size + 1)
            for a, b in zip((0, *cuts), (*cuts, len(months))):
                part = [x for m in months[a:b] for x in m]
                cost += sum((x - sum(part) / len(part)) ** 2 for x in part)
            found.append((cost, size, [0, *cuts]))
    least = min(found)[0]
    return min(f[1:] for f in found if f[0] <= least * (1 + 1e-9))[1]


@pytest.mark.parametrize("seed", range(12))
def test_levels_are_the_cheapest_division(seed):
    rng = random.Random(seed)
    shift = [0, 0, 40, 5][seed % 4]
    months = [[float(rng.randint(-5, 5) + shift * (i >= 4) + shift * (i >= 7)) for _ in range(rng.randint(1, 6))] for i in range(9)]
    if seed == 0:
        months = [[3.0]] * 9
    sums = [[len(m) for m in months], [sum(m) for m in months], [sum(x * x for x in m) for m in months]]
    assert levels.cheapest_levels(*[levels.np.array(s, float) for s in sums]) == plain_starts(months)


def test_levels_cover_all_qualifying_legs(spark):
    legs = read_flight_legs(spark, sf_dir("sf0.001"))
    want = legs.where("Cancelled <> 1 AND Diverted <> 1 AND ArrDelay IS NOT NULL AND Date IS NOT NULL AND Origin IS NOT NULL AND Dest IS NOT NULL").count()
    rows = levels.route_delay_shifts(legs).collect()
    assert sum(r.legs for r in rows) == want
    assert all((r.change is None) == (r.level == 1) for r in rows)


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_sequences_match_all_subsequences(spark, sf):
    days = defaultdict(list)
    for r in read_table(spark, sf_dir(sf), "aircraft_legs").collect():
        if None not in (r.Cancelled, r.Diverted, r.ArrDelay, r.DepDelay, r.TailNumber, r.Date, r.CRSDepTime) and 1 not in (r.Cancelled, r.Diverted):
            days[r.TailNumber, r.Date].append((r.CRSDepTime, r.leg_id, r.Origin, r.Dest, r.ArrDelay))
    late = [sorted(d, key=lambda leg: leg[:2]) for d in days.values() if max(leg[4] for leg in d) >= 15]
    counts = Counter()
    for day in late:
        stops = [s for leg in day for s in leg[2:4] if s is not None]
        path = [s for i, s in enumerate(stops) if i == 0 or s != stops[i - 1]]
        counts.update({p for n in range(2, len(path) + 1) for p in itertools.combinations(path, n)})
    want = {(">".join(p), len(p), n, n / len(late)) for p, n in counts.items() if n >= 2 and 1000 * n >= len(late)}
    got = {tuple(r) for r in sequences.late_airport_sequences_job(spark, sf_dir(sf)).collect()}
    assert got == want
