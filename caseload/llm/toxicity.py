"""Toxicity scores by a factorization machine over hashed terms.

Beside a weight per term, the machine learns a short vector per term; the
product of two vectors is the weight of the pair. So it can tell an insult
aimed at a group from either word on its own, which a sum of weights cannot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, UnivariateFeatureSelector
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Places of the hashed terms.
TERMS = 1 << 15
#: First letters that count as a term of their own, so that forms of a word support each other.
STEM = 4


@dataclass
class ToxicityModel:
    """The fitted stages, or only the share of toxic rows where the labels do not hold both values."""

    stages: PipelineModel | None
    share: float


def terms(text: Column) -> Column:
    """The distinct words of a text in small letters, and their distinct beginnings, each marked by ^."""
    words = F.array_distinct(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"))
    return F.concat(words, F.array_distinct(F.transform(words, lambda w: F.concat(F.lit("^"), F.left(w, F.lit(STEM))))))


def _with_flags(docs: DataFrame, text_col: str) -> DataFrame:
    hashed = HashingTF(numFeatures=TERMS, binary=True, inputCol="_terms", outputCol="_flags")
    return hashed.transform(docs.withColumn("_terms", terms(F.col(text_col)))).drop("_terms")


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic",
                       most_rows: int = 20_000, most_terms: int = 1_000) -> ToxicityModel:
    """Learn from about `most_rows` labelled texts (0 or 1), those with the smallest hashes.

    The machine uses the `most_terms` terms that depend most on the label by a
    chi-squared test. Rows without a label teach nothing.
    """
    rows = labelled.select(F.col(text_col).alias("text"), F.col(label_col).cast("double").alias("label"))
    rows = rows.where("label is not null")
    count, share = rows.agg(F.count("*"), F.avg("label")).first()
    part = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(1 << 30)) / (1 << 30)
    flags = _with_flags(rows.where(part < most_rows / max(1, count)), "text").select("label", "_flags").persist()
    try:
        if flags.select("label").distinct().count() < 2:
            return ToxicityModel(None, float(share or 0))
        selector = UnivariateFeatureSelector(featuresCol="_flags", labelCol="label", outputCol="_chosen",
                                             selectionMode="numTopFeatures")
        selector.setFeatureType("categorical").setLabelType("categorical").setSelectionThreshold(most_terms)
        chosen = selector.fit(flags)
        machine = FMClassifier(featuresCol="_chosen", probabilityCol="_chances", predictionCol="_class",
                               rawPredictionCol="_raw", factorSize=4, solver="adamW", stepSize=0.1, maxIter=40,
                               regParam=0.01, initStd=0.01, seed=1)
        return ToxicityModel(PipelineModel([chosen, machine.fit(chosen.transform(flags))]), float(share))
    finally:
        flags.unpersist()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """The documents with a column `toxicity` from 0 to 1; an older one is replaced.

    Null and empty texts get the score of a text without words.
    """
    if model.stages is None:
        return docs.withColumn("toxicity", F.lit(model.share))
    scored = model.stages.transform(_with_flags(docs, text_col))
    return (scored.withColumn("toxicity", vector_to_array("_chances")[1])
            .drop("_flags", "_chosen", "_chances", "_class", "_raw"))
