"""Forecasting: candidate checks, feature encoding and random forests.

Six categorical features are one-hot encoded over the values seen in training;
six regression forests predict the numeric targets and one classification
forest predicts the emotion. Each feature's values are numbered in code-point
order (Spark's string order), a feature's slots start after those of the
features before it, and a value never seen in training encodes as no slot.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IndexToString, OneHotEncoder, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.labels import has_language_label, language_code, language_label
from postlens.functions.text import clean_token
from postlens.operators.forests import Forest, grow_forests, with_predictions
from postlens.operators.ordering import positions
from postlens.session import cut_lineage
from postlens.schema import EMOTION_PREDICTION, FEATURES, LABEL, PREDICTION_COLUMNS, TARGETS

FEATURES_COL = "features"
FOREST_TREES = 100
FOREST_SEED = 42
# Depths and feature subsets that predicted held-out posts best; the hold-out jobs measure them.
METRIC_FOREST = {"depth": 6, "subset": "onethird"}
EMOTION_FOREST = {"depth": 5, "subset": "sqrt"}
# A leaf holds at least this share of the training rows. A one-hot slot with fewer
# rows can therefore not be split off, and forests get no such slots: at most
# 6 / LEAF_SHARE remain, however many tags there are.
LEAF_SHARE = 0.002
ROWS_PER_TASK = 100_000
SETTINGS = ("active slots", FOREST_TREES, FOREST_SEED, METRIC_FOREST, EMOTION_FOREST, LEAF_SHARE)


# --- candidates ---------------------------------------------------------------

def clean_candidates(candidates: DataFrame) -> DataFrame:
    """Decode language display names to codes and clean the two tags."""
    return candidates.withColumns(
        {
            "language": language_code("language"),
            "primary_keyword": clean_token("primary_keyword"),
            "primary_hashtag": clean_token("primary_hashtag"),
        }
    )


def training_values(training: DataFrame) -> DataFrame:
    """(feature, value): the distinct values of each feature in the training rows."""
    return feature_pairs(training).distinct()


def validate_candidates(candidates: DataFrame, training: DataFrame) -> DataFrame:
    """Flag missing features (invalid) and features never seen in training (still valid)."""
    return flag_candidates(candidates, cut_lineage(training_values(training)))


def flag_candidates(candidates: DataFrame, seen: DataFrame) -> DataFrame:
    """``validate_candidates`` with the training values at hand; ``seen`` is read once per feature, so pass a stored table."""
    flagged = clean_candidates(candidates)
    for f in FEATURES:
        values = seen.where(F.col("feature") == f).select(F.col("value").alias(f), F.lit(True).alias(f"_seen_{f}"))
        flagged = flagged.join(values, f, "left")
    missing = F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in FEATURES]))
    unseen = F.array_compact(
        F.array(*[F.when(F.col(f).isNotNull() & F.col(f"_seen_{f}").isNull(), F.lit(f)) for f in FEATURES])
    )
    return flagged.select(
        "candidate_id", *FEATURES,
        missing.alias("missing_fields"), unseen.alias("unseen_fields"),
        (F.size(missing) == 0).alias("is_valid"),
    )


def feature_domains(training: DataFrame) -> DataFrame:
    """Values a forecast form may offer per feature, with labels, selectability and order."""
    values = training_values(training)
    is_lang = F.col("feature") == "language"
    labelled = values.select(
        "feature", "value",
        F.when(is_lang, language_label("value")).otherwise(F.col("value")).alias("label"),
        (~is_lang | has_language_label("value")).alias("selectable"),
    ).withColumn("_sort", F.when(is_lang, F.col("label")).otherwise(F.col("value")))
    ranked = positions(labelled, [F.col("_sort").asc(), F.col("value").asc()], group=["feature"])
    return ranked.select("feature", "value", "label", "selectable", F.col("position").cast("long").alias("position"))


# --- encoding -----------------------------------------------------------------

def feature_pairs(df: DataFrame, *keep: str) -> DataFrame:
    """(*keep, feature, value): a row for each row and feature."""
    pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in FEATURES])
    return df.select(*keep, F.inline(pairs))


def slot_dictionary(training: DataFrame) -> DataFrame:
    """(feature, value, slot) for every value seen in training, numbered from 0 by feature and then by value."""
    order = F.array_position(F.array(*map(F.lit, FEATURES)), F.col("feature"))
    numbered = positions(training_values(training), [order, F.col("value")], pos_col="slot")
    return numbered.withColumn("slot", (F.col("slot") - 1).cast("int"))


def encode_slots(dictionary: DataFrame, candidates: DataFrame) -> DataFrame:
    """candidate_id, the active slot numbers (ascending) and the vector size.

    The dictionary stays a table that is joined to the candidates' values; only
    its size is known to the driver. A value never seen in training has no slot.
    """
    dictionary = cut_lineage(dictionary)
    found = feature_pairs(candidates, "candidate_id").join(dictionary, ["feature", "value"], "left")
    return found.groupBy("candidate_id").agg(F.array_sort(F.collect_list("slot")).alias("slots")).withColumn(
        "vector_size", F.lit(dictionary.count()).cast("int"))


def splittable_values(training: DataFrame) -> dict[str, list[str]]:
    """Per feature, in order, the values that hold LEAF_SHARE of the training rows or more, or else the most frequent one."""
    counts = cut_lineage(feature_pairs(training).groupBy("feature", "value").count())
    rows = counts.where(F.col("feature") == FEATURES[0]).agg(F.sum("count")).first()[0] or 0
    leading = counts.groupBy("feature").agg(F.max_by("value", F.struct("count", "value")).alias("value"))
    found = counts.where(F.col("count") >= LEAF_SHARE * rows).select("feature", "value").union(leading).distinct().collect()
    return {f: sorted(r["value"] for r in found if r["feature"] == f) for f in FEATURES}


# Index keys carry a one-character prefix: MLlib names one-hot slots after the
# values, and an empty value (a legitimate empty keyword) is not a valid name.
KEY_PREFIX = "="


def fit_encoder(training: DataFrame) -> PipelineModel:
    """Index each feature over its ``splittable_values``, then one-hot encode: the slots that forests can use.

    handleInvalid='keep' sends any other value to one extra index, which
    dropLast=True removes, so rare and unseen values encode as all zeros.
    """
    vocab = splittable_values(training)
    keys = ", ".join(f"concat('{KEY_PREFIX}', {f}) AS _{f}_key" for f in FEATURES)
    prefix = SQLTransformer(statement=f"SELECT *, {keys} FROM __THIS__")
    indexers = [
        StringIndexerModel.from_labels(
            [KEY_PREFIX + v for v in vocab[f]], inputCol=f"_{f}_key", outputCol=f"_{f}_idx", handleInvalid="keep"
        )
        for f in FEATURES
    ]
    encoder = OneHotEncoder(
        inputCols=[f"_{f}_idx" for f in FEATURES], outputCols=[f"_{f}_vec" for f in FEATURES], dropLast=True
    )
    assembler = VectorAssembler(inputCols=[f"_{f}_vec" for f in FEATURES], outputCol=FEATURES_COL)
    return Pipeline(stages=[prefix, *indexers, encoder, assembler]).fit(training)


def encoder_vocabulary(encoder: PipelineModel) -> dict[str, list[str]]:
    return {
        s.getInputCol()[1:-len("_key")]: [v[len(KEY_PREFIX):] for v in s.labels]
        for s in encoder.stages if isinstance(s, StringIndexerModel)
    }


def encode(encoder: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the sparse features vector; helper columns are dropped."""
    out = encoder.transform(df)
    return out.drop(*[c for c in out.columns if c.startswith("_") and c.endswith(("_idx", "_vec", "_key"))])


# --- forests ------------------------------------------------------------------

def stable_order(training: DataFrame) -> DataFrame:
    """A row placement that depends on the rows only, so a seeded fit is repeatable on any number of cores."""
    n = max(8, training.count() // ROWS_PER_TASK)
    return training.repartition(n, "post_id").sortWithinPartitions("post_id")


@dataclass
class ForecastModels:
    encoder: PipelineModel
    regressors: dict[str, Forest]
    classifier: Forest
    classes: list[str]
    training_rows: int
    trees: int = FOREST_TREES
    seed: int = FOREST_SEED
    extra: dict = field(default_factory=dict)


def _grow(encoded: DataFrame, targets: dict[str, str], trees: int, seed: int, **options) -> list[Forest]:
    return grow_forests(encoded, "post_id", targets, features=FEATURES_COL, width=len(FEATURES), trees=trees, seed=seed, leaf_share=LEAF_SHARE, **options)


def fit_metric_forests(encoded: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED, targets=TARGETS) -> dict[str, Forest]:
    """One regression forest per target; all of them share each pass over the rows."""
    return dict(zip(targets, _grow(encoded, {t: PREDICTION_COLUMNS[t] for t in targets}, trees, seed, **METRIC_FOREST)))


def fit_emotion_forest(encoded: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> tuple[Forest, list[str]]:
    """A classification forest of emotion_type; classes in code-point order."""
    classes = [r[0] for r in encoded.select(LABEL).distinct().orderBy(LABEL).collect()]
    labelled = StringIndexerModel.from_labels(classes, inputCol=LABEL, outputCol="_label").transform(encoded)
    return _grow(labelled, {"_label": "_emotion_index"}, trees, seed, classes=len(classes), **EMOTION_FOREST)[0], classes


def fit_forecast_models(training: DataFrame, trees: int = FOREST_TREES, seed: int = FOREST_SEED) -> ForecastModels:
    """Fit the shared encoder once, then the six metric forests and the emotion forest together."""
    encoder = fit_encoder(training)
    encoded = encode(encoder, stable_order(training)).select("post_id", FEATURES_COL, *TARGETS, LABEL).persist()
    try:
        rows = encoded.count()
        regressors = fit_metric_forests(encoded, trees, seed)
        classifier, classes = fit_emotion_forest(encoded, trees, seed)
    finally:
        encoded.unpersist()
    return ForecastModels(encoder, regressors, classifier, classes, rows, trees, seed)


def predict_metrics(models: ForecastModels, candidates: DataFrame) -> DataFrame:
    scored = with_predictions([models.regressors[t] for t in TARGETS], encode(models.encoder, candidates), FEATURES_COL)
    return scored.select("candidate_id", *[PREDICTION_COLUMNS[t] for t in TARGETS])


def predict_emotion(models: ForecastModels, candidates: DataFrame, *keep: str) -> DataFrame:
    """candidate_id, the columns ``keep`` and the most probable emotion."""
    scored = models.classifier.transform(encode(models.encoder, candidates))
    to_label = IndexToString(inputCol="_emotion_index", outputCol=EMOTION_PREDICTION, labels=models.classes)
    return to_label.transform(scored).select("candidate_id", *keep, EMOTION_PREDICTION)


def score_candidates(models: ForecastModels, candidates: DataFrame) -> DataFrame:
    """All seven predictions in one pass over the candidates."""
    forests = [*(models.regressors[t] for t in TARGETS), models.classifier]
    scored = with_predictions(forests, encode(models.encoder, candidates), FEATURES_COL)
    scored = IndexToString(inputCol="_emotion_index", outputCol=EMOTION_PREDICTION, labels=models.classes).transform(scored)
    return scored.select("candidate_id", *[PREDICTION_COLUMNS[t] for t in TARGETS], EMOTION_PREDICTION)


def score_options(models: ForecastModels, candidates: DataFrame, domains: DataFrame) -> DataFrame:
    """(*FEATURES, listed, pred_engagement): each candidate's other features with every platform and day it could use.

    These are the pairs of ``domains`` (feature, value), marked as ``listed``, and
    the candidate's own. Candidates that share features share their options, so
    each combination is scored once. Few platforms and days exist, so their
    lists are spread inside each row.
    """
    values = lambda f: domains.where(F.col("feature") == f).agg(F.collect_set("value")).scalar()
    rest = [f for f in FEATURES if f not in ("platform", "day_of_week")]
    listed = candidates.select(*rest).distinct().withColumn("platform", F.explode(values("platform"))).withColumn(
        "day_of_week", F.explode(values("day_of_week")))
    options = listed.withColumn("listed", F.lit(True)).unionByName(candidates.select(*FEATURES, F.lit(False).alias("listed")))
    distinct = options.groupBy(*FEATURES).agg(F.bool_or("listed").alias("listed"))
    scored = models.regressors["engagement_rate"].transform(encode(models.encoder, distinct))
    return scored.select(*FEATURES, "listed", "pred_engagement")


def best_options(candidates: DataFrame, options: DataFrame) -> DataFrame:
    """Per candidate: how many options it has, its own forecast engagement, and the best option's.

    Ties go to its own platform and day, then to the smallest platform and day.
    """
    rest = [f for f in FEATURES if f not in ("platform", "day_of_week")]
    ranked = lambda own: F.struct((-F.col("pred_engagement")).alias("_order"), F.lit(not own).alias("_other"), "platform", "day_of_week", "pred_engagement")
    # Candidates that share the other features share the best listed option, so no candidate is joined with all options.
    listed = options.where("listed").groupBy(*rest).agg(F.count("*").alias("_n"), F.min(ranked(own=False)).alias("_listed"))
    paired = candidates.select("candidate_id", *FEATURES).join(options, list(FEATURES)).join(listed, rest, "left")
    found = paired.groupBy("candidate_id", "platform", "day_of_week").agg(
        F.sum(F.coalesce("_n", F.lit(0)) + (~F.col("listed")).cast("long")).alias("options"),
        F.max("pred_engagement").alias("pred_engagement"), F.min(F.least(ranked(own=True), "_listed")).alias("_best"))
    return found.select("candidate_id", "platform", "day_of_week", "options", "pred_engagement", F.col("_best.platform").alias("best_platform"),
                        F.col("_best.day_of_week").alias("best_day"), F.col("_best.pred_engagement").alias("best_engagement"))


def feature_importances(models: ForecastModels) -> list[tuple[str, str, float]]:
    """(model, feature, importance): each forest's importance summed over a feature's slots."""
    vocab = encoder_vocabulary(models.encoder)
    spans, start = {}, 0
    for f in FEATURES:
        spans[f] = (start, start + len(vocab[f]))
        start += len(vocab[f])
    named = {**{t: m for t, m in models.regressors.items()}, LABEL: models.classifier}
    out = []
    for name, model in named.items():
        imp = model.feature_importances
        for f in FEATURES:
            lo, hi = spans[f]
            out.append((name, f, float(imp[lo:hi].sum())))
    return out
