"""Predicting toxicity with a chain of linear classifiers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.decontamination import lower_ascii, split_words
from carelake.session import work_dir

FOLDS = 2
#: Probabilities among which the threshold is chosen.
THRESHOLDS = [k / 40 for k in range(2, 31)]


def _words(text_col: str) -> Column:
    words = split_words(lower_ascii(F.col(text_col).cast("string")))
    return F.coalesce(words, F.array().cast("array<string>")).alias("_words")


def _score(df: DataFrame, model: LogisticRegressionModel, name: str) -> DataFrame:
    """Add the category's probability, and append it to the features for the next category."""
    scored = model.transform(df).withColumn(f"_p_{name}", vector_to_array("_probability")[1])
    both = VectorAssembler(inputCols=["_features", f"_p_{name}"], outputCol="_longer").transform(scored)
    return both.drop("_features", "_raw", "_probability", "_prediction").withColumnRenamed("_longer", "_features")


@dataclass
class Chain:
    """Fitted classifiers, in order; each sees the words and the probabilities of the categories before it.

    A document belongs to the last category from the probability ``threshold`` on.
    """

    words: CountVectorizerModel
    models: dict[str, LogisticRegressionModel]
    threshold: float

    def predict(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add ``p_<category>`` for each category. A text without words gets what the classifiers expect of none.

        Columns of ``docs`` with such a name are replaced.
        """
        df = self.words.transform(docs.select(F.struct("*").alias("_row"), _words(text_col))).drop("_words")
        for name, model in self.models.items():
            df = _score(df, model, name)
        added = {f"p_{name}": F.col(f"_p_{name}").alias(f"p_{name}") for name in self.models}
        kept = [F.col("_row")[c].alias(c) for c in docs.columns if c not in added]
        return df.select(*kept, *added.values())


def choose_threshold(scored: DataFrame, probability_col: str, label_col: str) -> float:
    """The threshold with the best F2 measure, in which a missed document weighs more than a false alarm.

    Of equally good thresholds it is the middle one; without any positive label it is 0.5.
    """
    at = F.explode(F.array(*map(F.lit, THRESHOLDS))).alias("threshold")
    hit, true = F.col(probability_col) >= F.col("threshold"), F.col(label_col) == 1
    counts = scored.select("*", at).groupBy("threshold").agg(
        F.count_if(hit & true).alias("found"), F.count_if(hit | true).alias("any"), F.count_if(true).alias("all")
    )
    # Found, missed and falsely found documents count 5, 4 and 1.
    score = {r["threshold"]: 5 * r["found"] / (r["any"] + 3 * r["all"] + r["found"]) for r in counts.collect() if r["all"]}
    best = sorted(t for t, s in score.items() if s == max(score.values()))
    return best[len(best) // 2] if best else 0.5


def fit_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: tuple[str, ...],
    sample_rows: int = 20_000,
    vocabulary: int = 20_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Chain | None:
    """Fit one classifier per category on about ``sample_rows`` labelled documents; None if there are none.

    Categories are predicted in the given order. While fitting, the probabilities of earlier categories come from
    classifiers that have not seen the document (out of fold), so later ones learn how far to trust them; so do those
    from which the last category's threshold is chosen. Most words say nothing about a category, so the classifiers
    keep few of them (L1 penalty). Labels that are null, and those of documents without words, are left out.
    """
    spark = docs.sparkSession
    known = labels.select(F.col(id_col).alias("_id"), *[F.col(c).cast("double").alias(f"_y_{c}") for c in categories])
    known = known.dropna().dropDuplicates(["_id"])
    part = min(1.0, sample_rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    # The sample's bound holds for what is broadcast.
    rows = docs.select(F.col(id_col).alias("_id"), _words(text_col)).join(F.broadcast(chosen), "_id")
    folder = work_dir(spark, "chain")
    rows.where(F.size("_words") > 0).write.parquet(f"{folder}/sample")
    rows = spark.read.parquet(f"{folder}/sample")
    n = rows.count()
    if not n:
        return None
    counter = CountVectorizer(inputCol="_words", outputCol="_features", binary=True, vocabSize=vocabulary, minDF=max(1, n // 1000))
    words = counter.fit(rows)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "_id"), F.lit(FOLDS)).alias("_fold")
    rows = words.transform(rows).select("_features", fold, *[f"_y_{c}" for c in categories])
    models: dict[str, LogisticRegressionModel] = {}

    def fit(train: DataFrame, name: str, fold: int | str = "all") -> LogisticRegressionModel:
        model = LogisticRegression(
            featuresCol="_features", labelCol=f"_y_{name}", probabilityCol="_probability", rawPredictionCol="_raw",
            predictionCol="_prediction", regParam=0.002, elasticNetParam=1.0, maxIter=20,
        ).fit(train)
        # A fitted model holds on to its session, which can't be sent to tasks once it has observed metrics.
        path = f"{folder}/model-{name}-{fold}"
        model.save(path)
        return LogisticRegressionModel.load(path)

    for name in categories:
        # The features' names, one for each word, would be sent along with every task of every iteration.
        rows.withMetadata("_features", {}).write.parquet(f"{folder}/{name}")
        rows = spark.read.parquet(f"{folder}/{name}")
        models[name] = fit(rows, name)
        parts = []
        for k in range(FOLDS):
            others = rows.where(F.col("_fold") != k)
            unseen = fit(others, name, k) if others.head(1) else models[name]
            parts.append(_score(rows.where(F.col("_fold") == k), unseen, name))
        rows = parts[0].union(parts[1])
    threshold = choose_threshold(rows, f"_p_{categories[-1]}", f"_y_{categories[-1]}")
    return Chain(words, models, threshold)


def predict_toxicity(docs: DataFrame, labels: DataFrame, **fitting) -> DataFrame:
    """Add ``p_quality, p_toxic, toxic`` to the documents, in place of columns that have these names.

    The chain first predicts whether a text is prose of good quality, then whether it is toxic. Without any labelled
    document the probabilities are null and no document counts as toxic; neither does one without words.
    """
    docs = docs.drop("p_quality", "p_toxic", "toxic")
    chain = fit_chain(docs, labels, ("quality", "toxic"), **fitting)
    if chain is None:
        unknown = F.lit(None).cast("double")
        return docs.withColumns({"p_quality": unknown, "p_toxic": unknown, "toxic": F.lit(False)})
    text = fitting.get("text_col", "text")
    has_words = F.coalesce(F.col(text).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"), F.lit(False))
    return chain.predict(docs, text).withColumn("toxic", (F.col("p_toxic") >= chain.threshold) & has_words)
