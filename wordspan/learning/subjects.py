"""Subject classification, trained on labeled documents."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from wordspan.functions import text
from wordspan.scaling.workspace import materialize


def predict_subjects(
    labeled_docs: DataFrame, documents: DataFrame, num_features: int = 1 << 17
) -> DataFrame:
    """Train on ``labeled_docs`` and replace the ``body`` of ``documents`` with a ``predicted_subject``.

    The model is naive Bayes on binary term features, hashed into ``num_features`` buckets. It trains in one
    pass, tolerates some label noise, and counts a term once per document regardless of document length.
    """
    passthrough_cols = documents.drop("body").columns
    train_df = materialize(
        _with_terms(labeled_docs.filter("subject IS NOT NULL")).select(
            "subject", "terms"
        )
    )
    if train_df.isEmpty():
        return documents.select(
            *passthrough_cols, lit(None).cast("string").alias("predicted_subject")
        )
    label_indexer = StringIndexer(inputCol="subject", outputCol="label").fit(train_df)
    model = Pipeline(
        stages=[
            HashingTF(
                inputCol="terms",
                outputCol="features",
                numFeatures=num_features,
                binary=True,
            ),
            NaiveBayes(modelType="complement"),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted_subject",
                labels=label_indexer.labels,
            ),
        ]
    ).fit(label_indexer.transform(train_df))
    return model.transform(_with_terms(documents)).select(
        *passthrough_cols, "predicted_subject"
    )


def _with_terms(documents: DataFrame) -> DataFrame:
    return documents.withColumn("terms", text.terms("body")).drop("body")
