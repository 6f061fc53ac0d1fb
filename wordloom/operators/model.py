"""A survival model: logistic regression on age, sex and ticket class (Spark ML).

Features are built with ML transformers, so training and scoring run as distributed
Spark jobs: a missing age is replaced by the training mean and flagged, sex is indexed,
class is one-hot encoded, and sex-by-class interactions let the model separate, for
example, women in third class from women in first.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, Interaction, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def survival_pipeline() -> Pipeline:
    prepare = SQLTransformer(
        statement=(
            "SELECT *, CAST(Age IS NULL OR isnan(Age) AS DOUBLE) AS age_missing, "
            "CAST(Pclass AS DOUBLE) AS pclass_d, CAST(Survived AS DOUBLE) AS label FROM __THIS__"
        )
    )
    impute = Imputer(inputCols=["Age"], outputCols=["age_filled"], strategy="mean")
    sex = StringIndexer(inputCol="Sex", outputCol="sex_idx", handleInvalid="keep")
    onehot = OneHotEncoder(
        inputCols=["sex_idx", "pclass_d"], outputCols=["sex_vec", "pclass_vec"], handleInvalid="keep"
    )
    cross = Interaction(inputCols=["sex_vec", "pclass_vec"], outputCol="sex_x_class")
    assemble = VectorAssembler(
        inputCols=["age_filled", "age_missing", "sex_vec", "pclass_vec", "sex_x_class"], outputCol="features"
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001)
    return Pipeline(stages=[prepare, impute, sex, onehot, cross, assemble, model])


def split_held_out(passengers: DataFrame, modulus: int = 5) -> tuple[DataFrame, DataFrame]:
    """``(train, held_out)``: passengers whose id is divisible by ``modulus`` are held out."""
    held = F.col("PassengerId") % modulus == 0
    return passengers.where(~held), passengers.where(held)


def fit(train: DataFrame) -> PipelineModel:
    return survival_pipeline().fit(train.select("PassengerId", "Age", "Sex", "Pclass", "Survived"))


def score(model: PipelineModel, passengers: DataFrame) -> DataFrame:
    """``(PassengerId, probability, Survived)``: the predicted chance of survival."""
    scored = model.transform(passengers.select("PassengerId", "Age", "Sex", "Pclass", "Survived"))
    return scored.select(
        "PassengerId", vector_to_array("probability")[1].alias("probability"), "Survived"
    )


def quality(scored: DataFrame) -> DataFrame:
    """One row: held-out count, ROC AUC, mean probability and observed survival rate."""
    auc = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol="label", metricName="areaUnderROC"
    ).evaluate(scored.withColumn("label", F.col("Survived").cast("double")))
    stats = scored.agg(
        F.count(F.lit(1)).alias("held_out"),
        F.avg("probability").alias("mean_probability"),
        F.avg(F.col("Survived").cast("double")).alias("survival_rate"),
    )
    return stats.withColumn("auc", F.lit(float(auc)))
