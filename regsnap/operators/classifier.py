"""Economic sector from an establishment's name.

Names carry the business type (``TALLER DE TORNO ...``, ``FARMACIA ...``),
so a multinomial Naive Bayes over hashed word and word-pair counts predicts
the two-digit sector of the activity code well.  Training and scoring are
Spark ML stages: counts are aggregated across the cluster, and only the
model (features x sectors) reaches the driver.  A prediction depends on the
name alone, so equal names get equal sectors.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIX_DIGITS = r"^[0-9]{6}\z"


def labelled(records: DataFrame) -> DataFrame:
    """Records with a name and a six-digit activity code, with their sector."""
    return (records.where(F.col("nom_estab").isNotNull() & F.col("codigo_act").rlike(SIX_DIGITS))
            .withColumn("sector", F.substring("codigo_act", 1, 2)))


def holdout_flag(id_col: Column) -> Column:
    """Records whose id ends in 0 are held out from training."""
    return id_col.endswith("0")


def sector_pipeline(num_features: int = 1 << 18, smoothing: float = 0.1) -> Pipeline:
    tokens = RegexTokenizer(inputCol="nom_estab", outputCol="words", pattern=r"[^\p{L}\p{N}]+",
                            toLowercase=True)
    pairs = NGram(n=2, inputCol="words", outputCol="pairs")
    both = SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")
    counts = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    label = StringIndexer(inputCol="sector", outputCol="label", handleInvalid="keep")
    model = NaiveBayes(featuresCol="features", labelCol="label", smoothing=smoothing,
                       modelType="multinomial")
    return Pipeline(stages=[tokens, pairs, both, counts, label, model])


def train_sector_model(training: DataFrame, **params) -> PipelineModel:
    return sector_pipeline(**params).fit(training.select("nom_estab", "sector"))


def predict_sector(model: PipelineModel, records: DataFrame) -> DataFrame:
    """Adds predicted_sector to records that have a name."""
    indexer = model.stages[4]
    back = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=indexer.labels)
    scored = model.transform(records)
    return back.transform(scored).drop("words", "pairs", "terms", "features", "label", "rawPrediction",
                                       "probability", "prediction")


def activity_sector_classifier(records: DataFrame) -> DataFrame:
    """Train on records whose id does not end in 0; predict the held-out ones."""
    data = labelled(records)
    train = data.where(F.col("id").isNull() | ~holdout_flag(F.col("id")))
    test = data.where(holdout_flag(F.col("id"))).select("id", "source_file", "nom_estab", "sector")
    model = train_sector_model(train)
    return predict_sector(model, test).select("id", "source_file", "nom_estab", "sector", "predicted_sector")
