"""Learned models of segment movement, trained with Spark ML.

Both models learn from (customer, month) examples of earlier months and
score October 2024: ``next_segment_model`` predicts the November segment,
``churn_propensity`` the chance of being absent in November.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators.features import CATEGORICAL, NUMERIC, customer_months, with_features
from cohortflow.operators.markov import MAIN_STATES
from cohortflow.operators import monthly as M
from cohortflow.plans.monthly import MONTHS
from cohortflow.session import reuse
from cohortflow.sources.tables import read_table

OCTOBER = 9  # month index of 2024-10-01
# Months whose snapshots the models may read: January to October 2024.
SEEN_MONTHS = MONTHS[:OCTOBER + 1]


def _examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer-month rows with features, from snapshots up to October only."""
    wide = M.month_state_wide(read_table(spark, data_dir, "segment_snapshots")
                              .where(F.col("reporting_date") <= F.lit(SEEN_MONTHS[-1])),
                              read_table(spark, data_dir, "recode_rules"), SEEN_MONTHS)
    rows = customer_months(wide, SEEN_MONTHS)
    act = read_table(spark, data_dir, "activity_log").where(F.col("event_ts") < F.lit("2024-11-01").cast("timestamp_ntz"))
    return with_features(rows, act, read_table(spark, data_dir, "entities"))


def _november_main(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers with a main state on 2024-11-01 (defines the scored set only)."""
    nov = M.month_state_wide(read_table(spark, data_dir, "segment_snapshots"),
                             read_table(spark, data_dir, "recode_rules"), [MONTHS[OCTOBER + 1]])
    return nov.where(F.col("s0").isin(MAIN_STATES)).select("entity_id")


def _feature_stages() -> list:
    """Text columns as indicators beside scaled numbers; one pass over the examples learns all text columns."""
    idx = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}__i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}__i" for c in CATEGORICAL],
                        outputCols=[f"{c}__v" for c in CATEGORICAL], handleInvalid="keep")
    num = VectorAssembler(inputCols=NUMERIC, outputCol="__num", handleInvalid="keep")
    scale = StandardScaler(inputCol="__num", outputCol="__num_s")
    both = VectorAssembler(inputCols=[f"{c}__v" for c in CATEGORICAL] + ["__num_s"], outputCol="features")
    return [idx, enc, num, scale, both]


def next_segment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted November segment, with its probability, for customers in a
    main segment in both October and November 2024.

    Trained on transitions up to September -> October. The learned model is
    kept only if it does at least as well as "the segment stays the same" on
    the last training month; otherwise the unchanged segment is predicted
    with the observed rate of staying in it.
    """
    ex = reuse(_examples(spark, data_dir).where(F.col("state").isin(MAIN_STATES)))
    labelled = ex.where((F.col("m") < OCTOBER) & F.col("next_state").isin(MAIN_STATES))
    label = StringIndexer(inputCol="next_state", outputCol="label", stringOrderType="alphabetAsc")
    lr = LogisticRegression(family="multinomial", regParam=0.001, maxIter=100)

    def fit(train: DataFrame):
        return Pipeline(stages=[*_feature_stages(), label, lr]).fit(train)

    def accuracy(model, df: DataFrame) -> tuple[float, float]:
        labels = model.stages[-2].labels
        pred = model.transform(df).select(
            "state", "next_state", F.element_at(F.array(*[F.lit(s) for s in labels]),
                                                F.col("prediction").cast("int") + 1).alias("pred"))
        r = pred.agg(F.avg((F.col("pred") == F.col("next_state")).cast("double")).alias("model"),
                     F.avg((F.col("state") == F.col("next_state")).cast("double")).alias("stay")).first()
        return r["model"], r["stay"]

    check = fit(labelled.where(F.col("m") < OCTOBER - 1))
    model_acc, stay_acc = accuracy(check, labelled.where(F.col("m") == OCTOBER - 1))
    scored = ex.where(F.col("m") == OCTOBER).join(_november_main(spark, data_dir), "entity_id", "left_semi")
    if model_acc >= stay_acc:
        model = fit(labelled)
        labels = model.stages[-2].labels
        out = model.transform(scored)
        probs = vector_to_array("probability")
        return out.select("entity_id",
                          F.element_at(F.array(*[F.lit(s) for s in labels]),
                                       F.col("prediction").cast("int") + 1).alias("predicted_state"),
                          F.array_max(probs).alias("probability"))
    stay = (labelled.groupBy("state").agg(F.avg((F.col("state") == F.col("next_state")).cast("double"))
                                          .alias("probability")))
    return scored.join(F.broadcast(stay), "state", "left").select(
        "entity_id", F.col("state").alias("predicted_state"),
        F.coalesce(F.col("probability"), F.lit(1.0)).alias("probability"))


def churn_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a customer present in October 2024 is absent in November.

    Trained on customer-months January to September, labelled by absence the
    month after.
    """
    ex = reuse(_examples(spark, data_dir))
    train = ex.where(F.col("m") < OCTOBER).withColumn("label", F.col("next_state").isNull().cast("double"))
    lr = LogisticRegression(family="binomial", regParam=0.001, maxIter=100)
    model = Pipeline(stages=[*_feature_stages(), lr]).fit(train)
    scored = model.transform(ex.where(F.col("m") == OCTOBER))
    return scored.select("entity_id", vector_to_array("probability")[1].alias("churn_probability"))
