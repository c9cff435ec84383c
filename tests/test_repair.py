"""Keys restored from the trip."""

from punctuality.plans.repair import with_repaired_keys
from tests.star_builder import fact, make_star


def test_keys_are_taken_from_an_agreeing_trip(spark):
    users = [(1, "Doe, J", "1001", "North", 1), (2, "Roe, R", "1002", "North", 1)]  # made-up operators
    rows = [
        fact(dep_id=1), fact(dep_id=2, route=None, date_key=-1), fact(dep_id=3, user=99), fact(dep_id=4, v=None, pattern=None),
        # The operator changes on the way, and no row knows the route.
        fact(dep_id=5, trip=2, user=1, route=77), fact(dep_id=6, trip=2, user=2, route=None), fact(dep_id=7, trip=2, user=None, route=77),
    ]
    star = make_star(spark, [*rows, rows[1]], users=users)
    repaired = with_repaired_keys(star)
    assert repaired.columns == [*star.fact.columns, "repaired"] and repaired.count() == len(rows) + 1
    found = {r.DepartureId: (r.RouteKey, r.UserKey, r.repaired) for r in repaired.collect()}
    assert found == {
        1: (1, 1, []), 2: (1, 1, ["DateKey", "RouteKey"]), 3: (1, 1, ["UserKey"]), 4: (1, 1, ["PatternKey"]),
        5: (77, 1, []), 6: (None, 2, []), 7: (77, None, []),
    }
    again = with_repaired_keys(star.with_fact(repaired.drop("repaired")))
    assert again.where("size(repaired) > 0").count() == 0
