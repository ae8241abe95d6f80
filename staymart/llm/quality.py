"""Document quality scoring with an additive model trained on labelled documents.

Scores depend only on the text, so identical texts get identical scores. Null and empty texts are
both scored as all-zero feature vectors. Duplicate rows are preserved. Scoring needs no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from staymart.llm.additive_model import AdditiveModel, BoostingParams
from staymart.llm.labelled import sample_labelled_documents
from staymart.llm.tasks import to_list_array, to_matrix, apply_text_udf
from staymart.llm.text_features import FEATURES, text_features

# Set below 0.5 because dropping a good document costs more than keeping a bad one.
QUALITY_THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Train a model on at most `max_examples` rows of `labels` (`doc_id`, `quality` of 0 or 1).

    Features are computed on the executors; only the bounded feature matrix is collected to the
    driver. If there are no usable labels, the model predicts 0.5 for every text.
    """
    sample_df = sample_labelled_documents(documents, labels, "quality", max_examples)
    features = apply_text_udf(
        documents.sparkSession,
        lambda texts: to_list_array(text_features(texts)),
        "array<double>",
    )
    examples = (
        sample_df.select(
            "doc_id", col("label").cast("double"), features.alias("features")
        )
        .groupBy("doc_id", "label")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("label", "ascending")])
    )
    feature_matrix = to_matrix(examples["features"], len(FEATURES))
    return AdditiveModel.fit(feature_matrix, examples["label"].to_numpy(), boosting)


def _score_column(documents: DataFrame, model: AdditiveModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(text_features(texts)))

    return apply_text_udf(documents.sparkSession, score_batch, "double")


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score`, the predicted probability of good quality, for each row."""
    return documents.select("doc_id", _score_column(documents, model).alias("score"))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, with their columns unchanged."""
    return documents.filter(_score_column(documents, model) >= threshold)
