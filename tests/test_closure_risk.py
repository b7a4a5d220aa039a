"""Closure probabilities: outcomes by a plain count, and how good they are on held-out establishments."""

import os
import random

from pyspark.sql import functions as F

from regsnap.operators.closure_risk import closure_risk, yearly_panel
from regsnap.operators.history import period_chain
from regsnap.plans import record_jobs

YEARLY = "federation string, id string, snapshot_period string, codigo_act string, per_ocu string, tipounieco string, fecha_alta string, source_file string, record_no long"


def ranking(rows) -> float:
    """Share of pairs of a closed and an open row in which the closed one has the higher value."""
    closed, still = ([r.probability for r in rows if r.closed is x] for x in (True, False))
    return sum((c > o) + (c == o) / 2 for c in closed for o in still) / (len(closed) * len(still))


def panel_of(spark, listed: dict[str, list[str]], chain: dict[str, list[str]], per_ocu=lambda i: "0 a 5 personas"):
    rows = [(i[:2], i, year, "461110", per_ocu(i), "Fijo", "2010-07", "a.zip", 1) for i, years in listed.items() for year in years]
    periods = spark.createDataFrame([(f, y) for f, years in chain.items() for y in years], "federation string, snapshot_period string")
    return yearly_panel(spark.createDataFrame(rows, YEARLY), period_chain(periods))


def test_closed_means_absent_from_the_next_release_of_the_state(spark):
    # Made-up ids; the first two digits are the state's.
    panel = panel_of(spark, {"01a": ["2016", "2018", "2019"], "01b": ["2016", "2019"], "02a": ["2016", "2019"]}, {"01": ["2016", "2018", "2019"], "02": ["2016", "2019"]})
    assert {(r.id, r.snapshot_period): r.closed for r in panel.collect()} == {
        ("01a", "2016"): False, ("01a", "2018"): False, ("01a", "2019"): None, ("01b", "2016"): True, ("01b", "2019"): None,
        ("02a", "2016"): False, ("02a", "2019"): None}


def test_learns_which_establishments_close(spark):
    # Made up: small establishments close in half of all cases, large ones in a tenth.
    draw = random.Random(5)
    listed = {f"01{i:05}": ["2016"] + ["2017"] * (draw.random() > (0.5 if i % 3 else 0.1)) for i in range(4000)}
    panel = panel_of(spark, listed, {"01": ["2016", "2017"]}, lambda i: "0 a 5 personas" if int(i[2:]) % 3 else "251 y más personas").cache()
    got = closure_risk(panel).collect()
    assert len(got) == 400 + sum(len(years) == 2 for years in listed.values())
    held = [r for r in got if r.closed is not None]
    assert all(r.id.endswith("0") for r in held)
    for small, share in ((True, 0.5), (False, 0.1)):
        assert all(abs(r.probability - share) < 0.06 for r in held if bool(int(r.id[2:]) % 3) == small)


def test_outcomes_that_are_all_alike_or_missing(spark):
    alike = panel_of(spark, {f"01{i}": ["2016", "2017"] for i in range(1, 9)}, {"01": ["2016", "2017"]})
    assert {r.probability for r in closure_risk(alike).collect()} == {0.1}
    assert {r.probability for r in closure_risk(alike.where(F.col("closed").isNull())).collect()} == {0.5}
    assert closure_risk(alike.limit(0)).count() == 0


def test_probabilities_hold_on_held_out_establishments(spark, data_dir):
    rows = record_jobs.closure_risk(spark, os.path.join(data_dir, "sf0.1")).collect()
    keys = {(r.federation, r.id, r.snapshot_period) for r in rows}
    held = [r for r in rows if r.closed is not None]
    assert len(keys) == len(rows) and len(held) >= 1000 and all(0 <= r.probability <= 1 for r in rows)
    assert abs(sum(r.probability for r in held) - sum(r.closed for r in held)) < 0.03 * len(held)
    assert ranking(held) > 0.65
