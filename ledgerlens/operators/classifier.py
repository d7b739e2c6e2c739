"""Learning the fault labels of a labelled ledger and predicting them for delivered lines.

A decision tree (Spark MLlib, trained across the cluster) learns from
features that describe how a row departs from a consistent booking: the
ratio of revenue to units x price, the ratio of cost to revenue, whether the
stored profit disagrees with revenue - cost, zero or missing units, and an
empty or missing region.  Only ledger rows with a non-NULL label train the
model; the same inputs and seed give the same model and predictions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Value given to a feature that cannot be computed (missing or zero operands).
MISSING = -1.0e6

FEATURES = [
    "f_price_ratio",
    "f_cost_ratio",
    "f_revenue_sign",
    "f_revenue_zero",
    "f_units_zero",
    "f_units_missing",
    "f_region_empty",
    "f_region_null",
    "f_profit_stale",
    "f_profit_missing",
]


def _ratio(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(MISSING))


def with_features(rows: DataFrame) -> DataFrame:
    """Rows plus the numeric features the classifier reads."""
    booked = F.col("units_sold") * F.col("unit_price")
    return rows.select(
        "*",
        _ratio(F.col("revenue"), booked).alias("f_price_ratio"),
        _ratio(F.col("cost"), F.col("revenue")).alias("f_cost_ratio"),
        F.coalesce(F.signum(F.col("revenue")), F.lit(MISSING)).alias("f_revenue_sign"),
        F.coalesce((F.col("revenue") == 0).cast("double"), F.lit(MISSING)).alias("f_revenue_zero"),
        F.coalesce((F.col("units_sold") == 0).cast("double"), F.lit(0.0)).alias("f_units_zero"),
        F.col("units_sold").isNull().cast("double").alias("f_units_missing"),
        F.coalesce((F.col("region") == "").cast("double"), F.lit(0.0)).alias("f_region_empty"),
        F.col("region").isNull().cast("double").alias("f_region_null"),
        F.coalesce(
            (F.col("profit") != F.col("revenue") - F.col("cost")).cast("double"), F.lit(MISSING)
        ).alias("f_profit_stale"),
        F.col("profit").isNull().cast("double").alias("f_profit_missing"),
    )


def train_fault_classifier(
    ledger: DataFrame, max_depth: int = 10, seed: int = 7, max_labelled: int = 200_000
) -> PipelineModel:
    """Fit a decision tree on the ledger rows that carry a label ('' meaning no fault).

    Of more than ``max_labelled`` labelled rows about as many are used, chosen by a hash of the row.
    """
    labelled = ledger.where(F.col("anomaly_type").isNotNull())
    share = min(1.0, max_labelled / max(1, labelled.count()))
    drawn = F.pmod(F.xxhash64("record_id", "posted_at", "loaded_at", "revenue", F.lit(seed)), F.lit(1_000_000))
    labelled = with_features(labelled.where(drawn < int(1_000_000 * share)) if share < 1 else labelled)
    indexer = StringIndexer(inputCol="anomaly_type", outputCol="_label", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="_features", handleInvalid="keep")
    tree = DecisionTreeClassifier(
        labelCol="_label", featuresCol="_features", predictionCol="_prediction", maxDepth=max_depth, seed=seed,
        maxBins=64, minInstancesPerNode=5,
    )
    fitted_indexer = indexer.fit(labelled)
    back = IndexToString(inputCol="_prediction", outputCol="predicted", labels=fitted_indexer.labelsArray[0])
    return Pipeline(stages=[fitted_indexer, assembler, tree, back]).fit(labelled)


def predict_fault_labels(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """(load_id, line_no, predicted) for typed feed lines."""
    scored = model.transform(with_features(lines.drop("anomaly_type")).withColumn("anomaly_type", F.lit("")))
    return scored.select("load_id", "line_no", "predicted")


def anomaly_type_classifier(ledger: DataFrame, accepted: DataFrame, seed: int = 7) -> DataFrame:
    """Train on the labelled ledger and predict a label for every accepted feed line.

    ``accepted`` should keep empty text as written: an empty region is a
    fault signal that a NULL region is not.
    """
    return predict_fault_labels(train_fault_classifier(ledger, seed=seed), accepted)
