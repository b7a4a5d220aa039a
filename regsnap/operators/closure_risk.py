"""How likely an establishment is to be gone from the next yearly release.

Each yearly appearance of an establishment is one row, with what its records
up to then tell: state, sector, staff range, kind of premises, how long ago it
was registered and how often it was listed before.  A logistic regression over
these learns from the appearances whose next year is known.  Its mean agrees
with the share of closures learned from, so the values can be read as
probabilities and summed up to expected closures.
"""

from __future__ import annotations

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regsnap.operators.analytics import sector_col
from regsnap.operators.classifier import holdout_flag
from regsnap.operators.history import one_record_per_period

KEYS = ("federation", "id", "snapshot_period")
TRAITS = ("federation", "snapshot_period", "sector", "staff", "premises", "years_registered", "times_listed", "staff_and_premises")


def yearly_panel(yearly: DataFrame, chain: DataFrame) -> DataFrame:
    """One row per state, establishment and year period: its traits, and
    ``closed``, whether the state's next release lacks it.  That is NULL in
    the state's last period."""
    listed = one_record_per_period(yearly, cols=("id", "codigo_act", "per_ocu", "tipounieco", "fecha_alta"))
    through_time = Window.partitionBy("federation", "id").orderBy("snapshot_period")
    # ranges of staff differ in spelling and encoding, not in their first number
    staff = F.regexp_extract("per_ocu", r"\d+", 0)
    registered = F.regexp_extract("fecha_alta", r"(?:19|20)\d\d", 0).try_cast("int")
    years = F.col("snapshot_period").cast("int") - registered
    return (listed.join(F.broadcast(chain.select("federation", "snapshot_period", "next_period")), ["federation", "snapshot_period"])
            .withColumn("next_seen", F.lead("snapshot_period").over(through_time))
            .withColumn("times_listed", F.least(F.row_number().over(through_time), F.lit(10)).cast("string"))
            .select(*KEYS, sector_col(F.col("codigo_act")).alias("sector"), staff.alias("staff"),
                    F.lower(F.trim("tipounieco")).alias("premises"), F.greatest(F.lit(-1), F.least(years, F.lit(15))).cast("string").alias("years_registered"),
                    "times_listed", F.concat_ws("|", staff, F.lower(F.trim("tipounieco"))).alias("staff_and_premises"),
                    F.when(F.col("next_period").isNotNull(), ~F.col("next_seen").eqNullSafe(F.col("next_period"))).alias("closed")))


def closure_risk(panel: DataFrame, n_features: int = 1 << 14, shrinkage: float = 0.003) -> DataFrame:
    """``probability`` of closing for the held-out establishments (ids that end
    in 0) and for all that are listed in their state's last period.

    ``panel`` is read several times and should be a stored table.  Where all known
    outcomes are alike, or there are none, every row gets their smoothed share."""
    known = panel.where(F.col("closed").isNotNull() & ~holdout_flag(F.col("id")))
    wanted = panel.where(F.col("closed").isNull() | holdout_flag(F.col("id")))
    n, closures = known.agg(F.count("*"), F.count_if("closed")).first()
    if closures in (0, n):
        return wanted.select(*KEYS, "closed", F.lit((closures + 1) / (n + 2)).alias("probability"))
    hasher = FeatureHasher(inputCols=list(TRAITS), outputCol="features", numFeatures=n_features)
    learner = LogisticRegression(featuresCol="features", labelCol="label", regParam=shrinkage, standardization=False, maxIter=50)
    model = learner.fit(hasher.transform(known.withColumn("label", F.col("closed").cast("double"))).select("features", "label"))
    scored = model.transform(hasher.transform(wanted))
    return scored.select(*KEYS, "closed", vector_to_array("probability")[1].alias("probability"))
