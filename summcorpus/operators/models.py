"""Learned helpers: section types from headings and texts, token counts from cheap body features.

Both are Spark ML pipelines: features are built with built-in expressions and
transformers, training and scoring run distributed, and the same input gives
the same model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel, HashingTF, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from summcorpus.functions.sections import DISABLED_KEYWORDS, KEYWORDS, section_type
from summcorpus.functions.text import normalize_heading
from summcorpus.functions.tokens import led_rule

SECTION_LABELS = ["i", "m", "r", "l", "c", "d", "o"]
#: Character n-gram length of heading words; n-grams let unseen word forms
#: ("methodological", "conclusions") share evidence with seen ones.
CHAR_NGRAM = 4
#: Words of the section texts that the text model knows, and what its opinion counts beside a heading.
TEXT_WORDS, TEXT_WEIGHT = 2_000, 0.05


def heading_tokens(heading_col: str = "section_name"):
    """Tokens describing a heading: words, character n-grams, last word and keyword-rule type."""
    heading = F.coalesce(normalize_heading(heading_col), F.lit(""))
    # Numbering ("2", "iv", "1 2") carries no type; keep words with a letter.
    words = F.filter(F.split(heading, " "), lambda w: F.regexp_like(w, F.lit(r"\p{L}")))
    padded = lambda w: F.concat(F.lit("<"), w, F.lit(">"))
    grams = F.flatten(F.transform(words, lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.length(padded(w)) - (CHAR_NGRAM - 1), F.lit(1))),
        lambda i: F.concat(F.lit("g:"), F.substring(padded(w), i, CHAR_NGRAM)),
    )))
    hint = F.coalesce(section_type(heading_col, {**KEYWORDS, **DISABLED_KEYWORDS}), F.lit("none"))
    last = F.coalesce(F.try_element_at(words, F.lit(-1)), F.lit(""))
    return F.concat(words, grams, F.array(F.concat(F.lit("rule:"), hint), F.concat(F.lit("last:"), last)))


def text_words(text_col: str = "section_text"):
    """The different words of a section's sentences, in small letters."""
    text = F.coalesce(F.lower(F.array_join(text_col, " ")), F.lit(""))
    return F.array_distinct(F.filter(F.split(text, r"[^\p{L}]+"), lambda w: w != ""))


def telling_words(labelled: DataFrame, n: int = TEXT_WORDS, least_rows: int = 5) -> list[str]:
    """The n words whose presence in a section depends most on its type, by the chi-square statistic.

    labelled has section_id and _words. Words of fewer than least_rows sections say nothing yet.
    """
    shares = labelled.groupBy("section_id").agg(F.count(F.lit(1)).alias("_rows"))
    shares = shares.withColumn("_share", F.col("_rows") / F.sum("_rows").over(Window.partitionBy()))
    seen = labelled.select("section_id", F.explode("_words").alias("word")).groupBy("word", "section_id").agg(F.count(F.lit(1)).alias("n"))
    seen = seen.join(F.broadcast(shares), "section_id")
    chi2 = F.sum(F.col("n") * F.col("n") / F.col("_share")) / F.sum("n") - F.sum("n")
    words = seen.groupBy("word").agg(F.sum("n").alias("rows"), chi2.alias("chi2"))
    return [r["word"] for r in words.where(F.col("rows") >= least_rows).orderBy(F.desc("chi2"), "word").limit(n).collect()]


def section_type_pipeline(vocabulary: list[str], num_features: int = 1 << 14, smoothing: float = 0.5) -> Pipeline:
    """Two multinomial Naive Bayes models, of heading tokens (hashed) and of the vocabulary's words in the text."""
    bayes = lambda name: NaiveBayes(featuresCol=f"_{name}_features", labelCol="_label", predictionCol=f"_{name}_pred", smoothing=smoothing,
                                    rawPredictionCol=f"_{name}_raw", probabilityCol=f"_{name}", modelType="multinomial")
    return Pipeline(stages=[
        StringIndexer(inputCol="section_id", outputCol="_label", stringOrderType="alphabetAsc", handleInvalid="keep"),
        HashingTF(inputCol="_tokens", outputCol="_heading_features", numFeatures=num_features),
        CountVectorizerModel.from_vocabulary(vocabulary or [""], "_words", "_text_features"),
        bayes("heading"), bayes("text"),
    ])


def predict_section_types(section_rows: DataFrame, train_split: str = "train",
                          predict_splits: tuple[str, ...] = ("validation", "test"), text_weight: float = TEXT_WEIGHT) -> DataFrame:
    """Train on labelled rows of the train split; predict every row of the held-out splits.

    A heading says most about a section's type, and its text, with text_weight,
    decides where the heading leaves a doubt. Sections without a heading are
    judged by their text alone.
    """
    featured = section_rows.withColumns({"_tokens": heading_tokens("section_name"), "_words": text_words("section_text")})
    train = featured.where((F.col("split") == train_split) & F.col("section_id").isin(SECTION_LABELS))
    model = section_type_pipeline(telling_words(train)).fit(train)
    scored = model.transform(featured.where(F.col("split").isin(list(predict_splits))))
    # No single word's absence from the training rows may outweigh everything else.
    logs = lambda name: F.transform(vector_to_array(name), lambda p: F.log(F.greatest(p, F.lit(1e-6))))
    both = F.zip_with(logs("_heading"), logs("_text"), lambda heading, text: heading + text_weight * text)
    named = F.regexp_like(F.coalesce("section_name", F.lit("")), F.lit(r"\p{L}"))
    score = F.when(named, both).otherwise(logs("_text"))
    labels = F.array(*map(F.lit, model.stages[0].labels))
    predicted = F.element_at(labels, F.array_position(score, F.array_max(score)).cast("int"))
    return scored.select("article_id", "split", "section_name", "section_id", predicted.alias("predicted"))


#: Body features of the token-count model: the letter/digit-run rule count and code points.
COUNT_FEATURES = ["_led_rule", "_chars"]


def count_features(bodies: DataFrame) -> DataFrame:
    """Add the model's features of the body column."""
    body = F.col("body")
    return bodies.withColumns({"_led_rule": led_rule(body).cast("double"), "_chars": F.length(body).cast("double")})


def calibrate_counts(features: DataFrame, labelled: DataFrame, targets=("led_tokens", "px_tokens")) -> DataFrame:
    """Fit one least-squares model per target on labelled rows and estimate every row.

    features has article_id and COUNT_FEATURES (see count_features);
    labelled has article_id and the targets. Returns article_id with a double
    estimate per target, at least 1.
    """
    assembler = VectorAssembler(inputCols=COUNT_FEATURES, outputCol="_x")
    featured = assembler.transform(features.select("article_id", *COUNT_FEATURES))
    train = featured.join(labelled, "article_id").persist()
    out = featured
    for target in targets:
        model = LinearRegression(featuresCol="_x", labelCol=target, predictionCol=f"_est_{target}", regParam=0.0,
                                 solver="normal").fit(train)
        out = model.transform(out)
    train.unpersist()
    return out.select("article_id", *[F.greatest(F.col(f"_est_{t}"), F.lit(1.0)).alias(t) for t in targets])
