"""Neighbours against all pairs, and every rule for typed values, on made-up establishments."""

import math
import random
from datetime import date

from regsnap.operators.proximity import EARTH_RADIUS, nearby_competitors
from regsnap.operators.typed import typed_registry
from regsnap.plans import record_jobs


def metres(a, b):
    (y1, x1), (y2, x2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((y1 - y2) / 2) ** 2 + math.cos(y1) * math.cos(y2) * math.sin((x1 - x2) / 2) ** 2
    return 2 * EARTH_RADIUS * math.asin(math.sqrt(h))


def test_neighbours_equal_all_pairs(spark):
    rng = random.Random(2)
    places = [(round(base + rng.uniform(-.02, .02), 4), round(-100 + rng.uniform(-.02, .02), 4)) for base in (14.1, 32.9) for _ in range(150)]
    rows = [(f"{i}", rng.choice(["461110", "461110.0", "722511"]), *rng.choice(places)) for i in range(700)]
    odd = [("a", None, "20", "-100"), ("b", "461110", "20,5", "-100"), ("c", "461110", None, "-100"), ("d", "999999", "20", "-100"), ("e", "461110", "-100", "20")]
    table = spark.createDataFrame([(i, c, str(y), str(x)) for i, c, y, x in rows] + odd, "id string, codigo_act string, latitud string, longitud string")
    got = {r["id"]: tuple(r) for r in nearby_competitors(table).collect()}
    assert set(got) == {r[0] for r in rows} | {"d"} and got["d"] == ("d", "999999", 0, None, None)
    for i, code, y, x in rows:
        code = code.removesuffix(".0")
        near = sorted((round(metres((y, x), (v, u)), 6), j) for j, c, v, u in rows if j != i and c.removesuffix(".0") == code and metres((y, x), (v, u)) <= 500)
        _, got_code, n, nearest, m = got[i]
        assert (got_code, n) == (code, len(near))
        if near:
            assert abs(m - near[0][0]) < 1e-5 and nearest in {j for d, j in near if d - near[0][0] < 1e-5}
            if m == 0:
                assert nearest == min(j for d, j in near if d == 0)


def test_every_rule_for_typed_values(spark):
    cols = ["id", "nom_estab", "codigo_act", "cve_ent", "fecha_alta", "latitud", "longitud", "per_ocu"]
    rows = [("1", " El  Ni\xc3\xb1o\n", "461110.0", "09", "2019 07", "19.5", "-99.25", "6 a 10 personas"),
            ("2", "Niño", "46111", "99", "2019-07", "-99,25", "19,5", "251 y m\xc3\xa1s personas"),
            ("3", " ", " ", None, "2019 13", "19.5", "99.25", "muchas"),
            ("4", None, None, "15", None, "1", None, "251 y más personas"),
            ("5", "A", "461110", "15 ", "", "x", "-99", None)]
    states = spark.createDataFrame([("09", "Ciudad de México"), ("15", "México")], "cve_ent string, entidad string")
    got = {r["id"]: tuple(r)[1:] for r in typed_registry(spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols)), states).collect()}
    assert got == {
        "1": ("El Niño", "461110", "Ciudad de México", 19.5, -99.25, date(2019, 7, 1), 6, 10, []),
        "2": ("Niño", None, None, 19.5, -99.25, None, 251, None, ["codigo_act", "cve_ent", "fecha_alta"]),
        "3": (None, None, None, 19.5, -99.25, None, None, None, ["codigo_act", "fecha_alta", "per_ocu"]),
        "4": (None, None, "México", None, None, None, 251, None, ["latitud"]),
        "5": ("A", "461110", "México", None, None, None, None, None, ["fecha_alta", "latitud", "longitud"])}


def test_one_row_for_each_current_establishment(spark, folder):
    current = record_jobs.current_registry(spark, folder).count()
    assert record_jobs.typed_registry(spark, folder).count() == current
    near = record_jobs.nearby_competitors(spark, folder)
    assert 0 < near.count() <= current and near.where("competitors > 0 AND nearest_m > 500").count() == 0
