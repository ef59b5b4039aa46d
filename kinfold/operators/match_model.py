"""A learned party matcher: address-pair features and a logistic regression.

Features compare the two parties' address rows after normalization (trigram
Jaccard of line 1, edit similarity, equal postal code, city, country, line 2)
and keep the best value over all address-row pairs of the two parties.  Every
feature is symmetric, so the order of a pair never changes its score.  Ids and
review times are never features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinfold.functions.text import normalize_address_text
from kinfold.operators.matching import jaccard, trigrams
from kinfold.session import materialize

FEATURES = ["line_jaccard", "line_edit", "line_equal", "postal_equal", "city_equal", "country_equal",
            "line2_equal", "both_have_address"]
FOLDS = 5


def _normalized(addresses: DataFrame, side: str) -> DataFrame:
    return addresses.where(F.col("party_id").isNotNull()).select(
        F.col("party_id").alias(f"party_{side}"),
        normalize_address_text(F.col("address_line_1")).alias(f"l1_{side}"),
        normalize_address_text(F.col("address_line_2")).alias(f"l2_{side}"),
        normalize_address_text(F.col("city")).alias(f"city_{side}"),
        normalize_address_text(F.col("postal_code")).alias(f"pc_{side}"),
        normalize_address_text(F.col("country_of_address")).alias(f"cty_{side}"),
    )


def pair_features(pairs: DataFrame, addresses: DataFrame) -> DataFrame:
    """``pair_id`` and the feature columns for pairs ``(pair_id, party_id_a, party_id_b)``."""
    a, b = _normalized(addresses, "a"), _normalized(addresses, "b")
    x = pairs.join(a, pairs["party_id_a"] == a["party_a"], "left").join(
        b, pairs["party_id_b"] == b["party_b"], "left")

    def eq(c: str) -> F.Column:
        return F.coalesce((F.col(f"{c}_a") == F.col(f"{c}_b")).cast("double"), F.lit(0.0))

    longest = F.greatest(F.length("l1_a"), F.length("l1_b"))
    per_row = x.select(
        "pair_id",
        F.coalesce(jaccard(trigrams(F.col("l1_a")), trigrams(F.col("l1_b"))), F.lit(0.0)).alias("line_jaccard"),
        F.coalesce(1 - F.try_divide(F.levenshtein("l1_a", "l1_b"), longest), F.lit(0.0)).alias("line_edit"),
        eq("l1").alias("line_equal"), eq("pc").alias("postal_equal"), eq("city").alias("city_equal"),
        eq("cty").alias("country_equal"), eq("l2").alias("line2_equal"),
        (F.col("party_a").isNotNull() & F.col("party_b").isNotNull()).cast("double").alias("both_have_address"),
    )
    return per_row.groupBy("pair_id").agg(*[F.max(c).alias(c) for c in FEATURES]).fillna(0.0, FEATURES)


def _pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ])


def train(labelled: DataFrame) -> PipelineModel:
    """Fit the matcher on labelled feature rows (``label`` in {0, 1})."""
    return _pipeline().fit(labelled)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``pair_id, match_probability`` for feature rows."""
    return model.transform(features).select("pair_id", vector_to_array("probability")[1].alias("match_probability"))


def cross_validated_scores(labels: DataFrame, addresses: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold match probabilities: each pair scored by a model trained without its fold."""
    feats = pair_features(labels.select("pair_id", "party_id_a", "party_id_b"), addresses)
    labelled = feats.join(labels.select("pair_id", F.col("is_match").cast("double").alias("label")), "pair_id")
    # Written once to the checkpoint folder: every fold reads it instead of recomputing features.
    labelled = materialize(labelled.withColumn("fold", F.pmod(F.col("pair_id"), F.lit(folds))))
    out = None
    for k in range(folds):
        model = train(labelled.where(F.col("fold") != k))
        part = score(model, labelled.where(F.col("fold") == k))
        out = part if out is None else out.unionByName(part)
    return out
