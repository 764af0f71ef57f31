"""Text classifiers for tweet sentiment and complaint reason (Spark MLlib).

Features are hashed token and token-pair counts, so no vocabulary has to be
collected to the driver and the feature width is fixed whatever the data
size.  Training and scoring are distributed MLlib stages; labels are indexed
with ``StringIndexer`` in alphabetical order, so runs are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import (
    HashingTF, IDF, IndexToString, NGram, RegexTokenizer, SQLTransformer, StringIndexer,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN_GAPS = r"[^\p{L}\p{N}#@'_]+"


@dataclass(frozen=True)
class TextModel:
    """How text is turned into features and which learner is fitted."""
    name: str
    bigrams: bool = True
    idf: bool = False
    learner: str = "naive_bayes"  # or "logistic"
    features: int = 1 << 18


# "low": Naive Bayes on TF-IDF of words and word pairs, cheap to train.
LOW = TextModel("low", bigrams=True, idf=True, learner="naive_bayes", features=1 << 16)
# "high": multinomial logistic regression on TF-IDF of words and word pairs.
HIGH = TextModel("high", bigrams=True, idf=True, learner="logistic", features=1 << 16)
# default: logistic regression on TF-IDF of words.
DEFAULT = TextModel("default", bigrams=False, idf=True, learner="logistic", features=1 << 16)


def build_pipeline(spec: TextModel, text: str = "text", label: str = "label") -> Pipeline:
    stages = [
        StringIndexer(inputCol=label, outputCol="label_index", stringOrderType="alphabetAsc"),
        RegexTokenizer(inputCol=text, outputCol="tokens", pattern=TOKEN_GAPS, gaps=True,
                       toLowercase=True, minTokenLength=1),
    ]
    columns = ["tokens"]
    if spec.bigrams:
        stages.append(NGram(n=2, inputCol="tokens", outputCol="pairs"))
        stages.append(SQLTransformer(statement="SELECT *, concat(tokens, pairs) AS terms FROM __THIS__"))
        columns = ["terms"]
    stages.append(HashingTF(inputCol=columns[0], outputCol="tf", numFeatures=spec.features))
    feature = "tf"
    if spec.idf:
        stages.append(IDF(inputCol="tf", outputCol="tfidf", minDocFreq=2))
        feature = "tfidf"
    if spec.learner == "logistic":
        stages.append(LogisticRegression(featuresCol=feature, labelCol="label_index",
                                         maxIter=40, regParam=0.001, elasticNetParam=0.0,
                                         family="multinomial"))
    else:
        stages.append(NaiveBayes(featuresCol=feature, labelCol="label_index",
                                 smoothing=0.5, modelType="multinomial"))
    return Pipeline(stages=stages)


def fit(train: DataFrame, spec: TextModel, text: str = "text", label: str = "label") -> PipelineModel:
    return build_pipeline(spec, text, label).fit(train)


def predict(model: PipelineModel, rows: DataFrame, out: str = "predicted") -> DataFrame:
    """Add the predicted label (decoded back to text) as ``out``."""
    labels = model.stages[0].labels
    scored = model.transform(rows)
    decoded = IndexToString(inputCol="prediction", outputCol=out, labels=labels).transform(scored)
    keep = [c for c in rows.columns] + [out]
    return decoded.select(*keep)


def held_out(tweet_id: str = "tweet_id", parts: int = 5) -> F.Column:
    """Rows whose id falls in the held-out fifth (id modulo 5 = 0)."""
    return F.pmod(F.col(tweet_id), F.lit(parts)) == 0
