"""The flagship ranking on a hand-built table of edge cases.

All legs are made up for the test; each group of rows pins one rule.
"""

from __future__ import annotations

import datetime as dt

from punctuality.plans import ranking

# (copies, date, airline, number, origin, dest, arr_delay, cancelled, diverted)
CASES = [
    (10, "2025-03-01", "AA", "1", "JFK", "LAX", -5, 0, 0),     # exactly 10 legs, negative mean: ranked
    (9, "2025-03-01", "AA", "2", "JFK", "LAX", -9, 0, 0),      # only 9 legs qualify
    (1, "2025-03-02", "AA", "2", "JFK", "LAX", -9, 1, 0),
    (10, "2024-12-31", "AA", "3", "JFK", "LAX", -9, 0, 0),     # one day before the cutoff
    (10, "2025-01-01", "AA", "4", "JFK", "LAX", 0, 0, 0),      # the cutoff is inclusive
    (10, "2025-02-01", "AA", "5", "JFK", "LAX", -9, 0, 0),     # a later leg elsewhere, though cancelled
    (1, "2025-02-02", "AA", "5", "JFK", "SEA", None, 1, 0),
    (10, "2025-02-01", "AA", "6", "JFK", "LAX", -9, 0, 0),     # latest leg is the reverse direction
    (1, "2025-02-02", "AA", "6", "LAX", "JFK", 0, 0, 0),
    (10, "2020-06-01", "DL", "7", "JFK", "LAX", 3, 0, 0),      # old legs count; a cancelled leg keeps it active
    (1, "2025-05-01", "DL", "7", "JFK", "LAX", 999, 1, 0),
    (5, "2025-04-01", "DL", "8", "JFK", "LAX", 1, 0, 0),       # diverted and null-delay legs left out
    (5, "2025-04-02", "DL", "8", "JFK", "LAX", 2, 0, 0),
    (1, "2025-04-03", "DL", "8", "JFK", "LAX", 999, 0, 1),
    (1, "2025-04-04", "DL", "8", "JFK", "LAX", None, 0, 0),
    (10, "2025-04-01", "DL", "9", "JFK", "LAX", 3, 0, 0),      # same-day tie with the reverse route
    (1, "2025-04-01", "DL", "9", "LAX", "JFK", 999, 0, 0),
    (10, "2025-04-01", "UA", "10", "JFK", "LAX", -9, None, 0),  # null flags never qualify
    (10, "2025-04-01", "UA", "10", "JFK", "LAX", -9, 0, None),
    (10, "2025-04-01", None, "11", "JFK", "LAX", -9, 0, 0),    # null airline: no code
    (9, "2025-04-01", "UA", "12", "JFK", "LAX", 7, 0, 0),      # undated legs count but do not decide activity
    (1, None, "UA", "12", "JFK", "LAX", 7, 0, 0),
    (1, None, "UA", "12", "JFK", "SEA", 999, 0, 0),
    (10, "2025-04-01", "UA", "13", "JFK", "LAX", 8, 2, 0),     # only the value 1 means cancelled
    (10, "2025-04-01", "UA", "14", "JFK", "LAX", -9, 0, 0),    # latest leg has a null origin
    (1, "2025-04-02", "UA", "14", None, "LAX", 0, 0, 0),
]

EXPECTED = [
    ("AA1", -5.0, 10), ("AA4", 0.0, 10), ("DL8", 1.5, 10), ("DL7", 3.0, 10),
    ("DL9", 3.0, 10), ("UA12", 7.0, 10), ("UA13", 8.0, 10),
]


def _num(v):
    return None if v is None else float(v)


def _legs(spark):
    rows = []
    for n, date, airline, number, origin, dest, delay, cancelled, diverted in CASES:
        d = dt.date.fromisoformat(date) if date else None
        f = _num
        rows += [(d, airline, number, origin, dest, f(delay), f(cancelled), f(diverted))] * n
    schema = (
        "Date date, AirlineCode string, FlightNumber string, Origin string, Dest string, "
        "ArrDelay double, Cancelled double, Diverted double"
    )
    return spark.createDataFrame(rows, schema)


def test_edge_cases_ranked_in_order(spark):
    got = ranking.best_flights(_legs(spark), "JFK", "LAX").orderBy("rank").collect()
    assert [(r.flight_code, r.avg_delay, r.number_of_flights) for r in got] == EXPECTED
    assert [r.rank for r in got] == list(range(1, len(EXPECTED) + 1))


def test_unknown_or_lower_case_route_is_empty(spark):
    legs = _legs(spark)
    for origin, dest in [("ZZZ", "LAX"), ("jfk", "lax")]:
        df = ranking.best_flights(legs, origin, dest)
        assert df.count() == 0 and df.columns == ["rank", "flight_code", "avg_delay", "number_of_flights"]


def test_multi_route_ranking_agrees_on_edge_cases(spark):
    legs = _legs(spark)
    routes = spark.createDataFrame([("JFK", "LAX"), ("JFK", "LAX")], "origin string, dest string")
    got = ranking.rank_active_routes(legs, routes).orderBy("rank").collect()
    assert [(r.flight_code, r.avg_delay, r.number_of_flights) for r in got] == EXPECTED
