"""Risk-grade classification of funds from their sub-category and stored metrics.

A Spark ML pipeline (indexing, one-hot encoding, imputation, a decision tree)
trains on funds whose master row carries a grade and predicts a grade for every
fund, so missing grades can be filled in. Training and scoring are distributed
Spark jobs over one row per fund.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Stored metrics used as features, next to the sub-category.
FEATURE_METRICS: tuple[str, ...] = (
    "return_1yr_pct",
    "return_3yr_pct",
    "return_5yr_pct",
    "beta",
    "sharpe_ratio",
    "std_dev_ann_pct",
    "max_drawdown_pct",
)


def fund_features(fund_master: DataFrame, cleaned_performance: DataFrame, metrics: Sequence[str] = FEATURE_METRICS) -> DataFrame:
    """One row per master fund code: grade (may be null), sub-category and metrics.

    A fund's metrics come from one of its performance rows (copies are identical).
    """
    funds = fund_master.groupBy("amfi_code").agg(
        F.first("risk_category", ignorenulls=True).alias("known_grade"),
        F.first("sub_category", ignorenulls=True).alias("sub_category"),
    )
    perf = cleaned_performance.groupBy("amfi_code").agg(
        F.min_by(F.struct(*metrics), F.struct(*metrics)).alias("_m")
    )
    joined = funds.join(perf, "amfi_code", "left")
    return joined.select(
        "amfi_code",
        "known_grade",
        F.coalesce("sub_category", F.lit("unknown")).alias("sub_category"),
        *[F.col(f"_m.{m}").cast("double").alias(m) for m in metrics],
    )


def fit_risk_grade_model(
    features: DataFrame,
    metrics: Sequence[str] = FEATURE_METRICS,
    max_depth: int = 6,
    seed: int = 7,
) -> tuple[PipelineModel, list[str]]:
    """Fit the grade pipeline on rows of :func:`fund_features` that carry a known grade.

    Returns the fitted pipeline and its label list (index order).
    """
    # Metrics missing for every fund cannot be imputed; they are left out of the features.
    present = [m for m in metrics if features.agg(F.count(m)).first()[0] > 0]
    imputed = [f"{m}_i" for m in present]
    stages = [
        StringIndexer(inputCol="sub_category", outputCol="_sub_idx", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_sub_idx"], outputCols=["_sub_vec"], handleInvalid="keep"),
    ]
    if present:
        stages.append(Imputer(inputCols=present, outputCols=imputed, strategy="median"))
    stages += [
        VectorAssembler(inputCols=["_sub_vec", *imputed], outputCol="_features", handleInvalid="keep"),
        StringIndexer(inputCol="known_grade", outputCol="_label", handleInvalid="skip"),
        DecisionTreeClassifier(featuresCol="_features", labelCol="_label", maxDepth=max_depth, seed=seed),
    ]
    model = Pipeline(stages=stages).fit(features.filter(F.col("known_grade").isNotNull()))
    return model, list(model.stages[-2].labels)


def predict_risk_grade(model: PipelineModel, labels: Sequence[str], features: DataFrame) -> DataFrame:
    """amfi_code, known_grade and predicted_grade for every row of ``features``."""
    # The label indexer only matters in training; unlabelled rows get a placeholder so none is skipped.
    scoring = features.withColumn("_known", F.col("known_grade")).fillna({"known_grade": labels[0]})
    scored = IndexToString(inputCol="prediction", outputCol="predicted_grade", labels=list(labels)).transform(
        model.transform(scoring)
    )
    return scored.select("amfi_code", F.col("_known").alias("known_grade"), "predicted_grade")


def risk_grade_classifier(
    fund_master: DataFrame,
    cleaned_performance: DataFrame,
    metrics: Sequence[str] = FEATURE_METRICS,
    max_depth: int = 6,
    seed: int = 7,
) -> DataFrame:
    """Predict a risk grade for every master fund; output amfi_code, known_grade, predicted_grade."""
    features = fund_features(fund_master, cleaned_performance, metrics)
    model, labels = fit_risk_grade_model(features, metrics, max_depth, seed)
    return predict_risk_grade(model, labels, features)
