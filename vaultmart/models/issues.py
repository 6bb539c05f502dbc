"""Classify support issues by service based on their text."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, get, lit, lower, regexp_extract_all

from vaultmart.functions.casts import to_label
from vaultmart.session import cached
from vaultmart.sources.tables import YEAR

# Sequences of Unicode letters. Numbers are order ids and error codes with no predictive value.
WORD_PATTERN = r"\p{L}+"
# Words are hashed into this many features, so the model size does not grow with the vocabulary.
NUM_FEATURES = 2**16


def predict_services(issues: DataFrame, from_year: int) -> DataFrame:
    """Predict the service of typed issues that are unlabeled or closed in `from_year` or later.

    A naive Bayes model is trained on the full title and description of all other issues.
    Term frequencies are binary, so a pasted log cannot outweigh the request. If the training
    set is empty, the prediction is null.
    """
    text = lower(concat_ws(" ", "title", "description"))
    tokenized = issues.withColumns(
        {
            "actual_service": to_label("service"),
            "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        }
    )
    is_training_row = (col(YEAR) < from_year) & col("actual_service").isNotNull()
    train_df = tokenized.filter(is_training_row)
    scoring_df = tokenized.filter(~is_training_row)
    prediction = lit(None).cast("string")
    if not train_df.isEmpty():
        stages = [
            StringIndexer(inputCol="actual_service", outputCol="label"),
            HashingTF(
                inputCol="words",
                outputCol="features",
                numFeatures=NUM_FEATURES,
                binary=True,
            ),
            NaiveBayes(smoothing=0.01),
        ]
        with cached(train_df.select("actual_service", "words")) as examples:
            indexer, hashing_tf, classifier = (
                Pipeline(stages=stages).fit(examples).stages
            )
        scoring_df = classifier.transform(hashing_tf.transform(scoring_df))
        prediction = get(lit(list(indexer.labels)), col("prediction").cast("int"))
    return scoring_df.select(
        "user_id",
        "end_time",
        "title",
        "actual_service",
        prediction.alias("predicted_service"),
    )
