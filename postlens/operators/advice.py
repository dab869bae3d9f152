"""Advice: compare each forecast with its historical context and apply the rules.

The forecast table (``scored``) holds candidate_id, the six features and the
predictions pred_likes, pred_shares, pred_comments, pred_toxicity,
pred_impressions, pred_engagement and pred_emotion. Every comparison is strict
and a comparison with null is false; within a rule the first match wins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.functions.formatting import count_text, percent_text
from postlens.functions.labels import emotion_card

# Thresholds of the rules.
HIGH_TOXICITY = 0.6  # at or above: only a provocative goal, never a tone warning
VIRAL_FACTOR = 1.2  # shares or comments above 1.2x the global mean
SCROLL_FACTOR = 1.5  # impressions above 1.5x the global mean
BAND = 0.1  # +-10% around the platform mean is "average"
PROVOCATIVE_EMOTIONS = ("Angry", "Negative")
NEGATIVE_EMOTIONS = ("Negative", "Angry", "Sad", "Fear")

CANDIDATES_PER_TASK = 100_000  # when candidates are counted

RULE_ORDER = ("R1", "R2", "R3", "R4", "R5", "R6")


@dataclass
class Baselines:
    """The historical tables advice needs (see operators.baselines)."""

    global_: DataFrame
    platform: DataFrame
    platform_day: DataFrame
    keyword: DataFrame


def attach_baselines(scored: DataFrame, b: Baselines) -> DataFrame:
    """Add global, platform, day and keyword context with their fallbacks.

    The global figures are one row, read as a single scalar subquery. The
    per-platform and per-(platform, day) tables hold one row per key; Spark
    broadcasts them when their measured size allows, and shuffles otherwise.
    A row found with a null mean gives null; only a missing row falls back.
    """
    g = b.global_.select(
        F.struct("avg_engagement", "avg_toxicity", "avg_shares", "avg_comments", "avg_impressions", "top_day")
    ).scalar()
    plat = b.platform.select(
        F.col("platform").alias("_p_platform"), F.col("avg_engagement").alias("_p_eng"),
        F.col("avg_toxicity").alias("_p_tox"), F.col("top_day").alias("_p_top_day"), F.lit(True).alias("_p_found"),
    )
    ctx = scored.join(plat, F.col("platform") == F.col("_p_platform"), "left")
    found = F.col("_p_found").isNotNull()
    ctx = ctx.withColumns(
        {
            "global_eng": g.getField("avg_engagement"),
            "global_tox": g.getField("avg_toxicity"),
            "global_shares": g.getField("avg_shares"),
            "global_comments": g.getField("avg_comments"),
            "global_impressions": g.getField("avg_impressions"),
            "platform_eng": F.when(found, F.col("_p_eng")).otherwise(g.getField("avg_engagement")),
            "platform_tox": F.when(found, F.col("_p_tox")).otherwise(g.getField("avg_toxicity")),
            "top_day": F.when(found, F.col("_p_top_day")).otherwise(g.getField("top_day")),
        }
    )

    def day_lookup(day_col: str, prefix: str) -> DataFrame:
        t = b.platform_day.select(
            F.col("platform").alias(f"{prefix}_platform"), F.col("day_of_week").alias(f"{prefix}_day"),
            F.col("avg_engagement").alias(f"{prefix}_eng"), F.lit(True).alias(f"{prefix}_found"),
        )
        cond = (F.col("platform") == F.col(f"{prefix}_platform")) & (F.col(day_col) == F.col(f"{prefix}_day"))
        return t, cond

    t, cond = day_lookup("day_of_week", "_d")
    ctx = ctx.join(t, cond, "left")
    t, cond = day_lookup("top_day", "_t")
    ctx = ctx.join(t, cond, "left")
    kw = b.keyword.select(F.col("keyword").alias("_k_keyword"), F.col("avg_engagement").alias("_k_eng"),
                          F.lit(True).alias("_k_found"))
    ctx = ctx.join(kw, F.col("primary_keyword") == F.col("_k_keyword"), "left")
    ctx = ctx.withColumns(
        {
            "day_eng": F.when(F.col("_d_found").isNotNull(), F.col("_d_eng")).otherwise(F.lit(0.0)),
            "top_day_eng": F.when(F.col("_t_found").isNotNull(), F.col("_t_eng")).otherwise(F.lit(0.0)),
            "keyword_eng": F.when(F.col("_k_found").isNotNull(), F.col("_k_eng")).otherwise(F.lit(0.0)),
        }
    )
    return ctx.drop(*[c for c in ctx.columns if c.startswith("_")])


CONTEXT_COLUMNS = ("global_eng", "global_shares", "global_comments", "global_impressions", "platform_eng",
                   "platform_tox", "top_day", "day_eng", "top_day_eng", "keyword_eng")


# --- rules ----------------------------------------------------------------------

def _c(name: str) -> Column:
    return F.col(name)


def content_goal_code() -> Column:
    eng, tox = _c("pred_engagement"), _c("pred_toxicity")
    return (
        F.when((tox > HIGH_TOXICITY) & _c("pred_emotion").isin(*PROVOCATIVE_EMOTIONS), "provocative")
        .when((eng > _c("platform_eng")) & (_c("pred_shares") > _c("global_shares") * VIRAL_FACTOR), "viral")
        .when((eng > _c("platform_eng")) & (_c("pred_comments") > _c("global_comments") * VIRAL_FACTOR), "community")
        .when((_c("pred_impressions") > _c("global_impressions") * SCROLL_FACTOR) & (eng < _c("platform_eng")),
              "scroll_by")
        .otherwise("standard")
    )


def performance_band_code() -> Column:
    eng, mean = _c("pred_engagement"), _c("platform_eng")
    return F.when(eng > mean * (1 + BAND), "above").when(eng < mean * (1 - BAND), "below").otherwise("average")


def day_opportunity_code() -> Column:
    d, t = _c("day_eng"), _c("top_day_eng")
    return F.when((d > 0) & (t > 0) & (d < t), "switch_day")


def keyword_verdict_code() -> Column:
    k = _c("keyword_eng")
    return F.when((k > 0) & (k > _c("global_eng")), "strong").when(k > 0, "weak")


def tone_warning_code() -> Column:
    tox = _c("pred_toxicity")
    return (
        F.when(_c("pred_emotion").isin(*NEGATIVE_EMOTIONS) & (tox < HIGH_TOXICITY), "negative_emotion")
        .when((tox > _c("platform_tox")) & (tox < HIGH_TOXICITY), "above_platform_toxicity")
    )


def content_goal(ctx: DataFrame) -> DataFrame:
    return ctx.select("candidate_id", content_goal_code().alias("code"))


def performance_band(ctx: DataFrame) -> DataFrame:
    return ctx.select("candidate_id", performance_band_code().alias("code"))


def day_opportunity(ctx: DataFrame) -> DataFrame:
    return ctx.select("candidate_id", day_opportunity_code().alias("code"), "top_day")


def keyword_verdict(ctx: DataFrame) -> DataFrame:
    return ctx.select("candidate_id", keyword_verdict_code().alias("code"))


def tone_warning(ctx: DataFrame) -> DataFrame:
    return ctx.select("candidate_id", tone_warning_code().alias("code"))


def _pct(c: Column) -> Column:
    return percent_text(c)


def _messages() -> dict[str, Column]:
    """An English sentence per rule, carrying the values behind its verdict."""
    goal = F.concat_ws(
        " ", F.lit("Content goal:"), content_goal_code(),
        F.when(content_goal_code() == "provocative",
               F.concat(F.lit("("), _c("pred_emotion"), F.lit(", toxicity "), _pct(_c("pred_toxicity")), F.lit(")"))),
    )
    band = F.concat(
        F.lit("Forecast engagement "), _pct(_c("pred_engagement")), F.lit(" is "), performance_band_code(),
        F.lit(" the "), _c("platform"), F.lit(" mean of "), _pct(_c("platform_eng")),
    )
    day = F.concat(
        F.lit("Consider "), _c("top_day"), F.lit(", the busiest day on "), _c("platform"), F.lit(" ("),
        _pct(_c("top_day_eng")), F.lit(" mean engagement) instead of "), _c("day_of_week"), F.lit(" ("),
        _pct(_c("day_eng")), F.lit(")"),
    )
    word = F.concat(
        F.lit("Keyword '"), _c("primary_keyword"), F.lit("' is "), keyword_verdict_code(),
        F.lit(": mean engagement "), _pct(_c("keyword_eng")),
    )
    tone = F.concat(
        F.lit("Tone warning: emotion "), _c("pred_emotion"), F.lit(", toxicity "), _pct(_c("pred_toxicity")),
        F.lit(" against the "), _c("platform"), F.lit(" mean of "), _pct(_c("platform_tox")),
        F.lit(" (keyword '"), _c("primary_keyword"), F.lit("', hashtag '"), _c("primary_hashtag"), F.lit("')"),
    )
    return {"R1": goal, "R2": band, "R3": day, "R4": word, "R5": tone}


def advice_report(ctx: DataFrame, golden: DataFrame, with_message: bool = False) -> DataFrame:
    """Ordered advice rows per candidate: R1, R2, then R3-R5 when they fire, then R6.

    R6 (the golden combination) is added when ``golden`` has a row; it is read
    as one scalar subquery. The list is built inside each row and exploded with
    its positions, so no shuffle is needed.
    """
    gold_value = golden.select(
        F.struct("platform", "day_of_week", "language", "language_label", "avg_engagement")
    ).limit(1).scalar()
    ctx = ctx.withColumn("_gold", gold_value)
    gold = F.col("_gold")
    msgs = _messages()
    codes = {"R1": content_goal_code(), "R2": performance_band_code(), "R3": day_opportunity_code(),
             "R4": keyword_verdict_code(), "R5": tone_warning_code(),
             "R6": F.when(gold.isNotNull(), F.lit("golden_combo"))}
    msgs["R6"] = F.concat(
        F.lit("Best combination so far: "), gold.getField("platform"), F.lit(" on "), gold.getField("day_of_week"),
        F.lit(" in "), gold.getField("language_label"), F.lit(" ("), _pct(gold.getField("avg_engagement")),
        F.lit(" mean engagement)"),
    )
    items = F.array(*[
        F.struct(F.lit(r).alias("rule"), codes[r].alias("code"), msgs[r].alias("message")) for r in RULE_ORDER
    ])
    fired = F.filter(items, lambda x: x.getField("code").isNotNull())
    out = ctx.select("candidate_id", F.posexplode(fired).alias("_pos", "_item")).select(
        "candidate_id",
        (F.col("_pos") + 1).cast("int").alias("seq"),
        F.col("_item.rule").alias("rule"),
        F.col("_item.code").alias("code"),
        F.col("_item.message").alias("message"),
    )
    return out if with_message else out.drop("message")


def advice_code_summary(advice: DataFrame, candidates: DataFrame) -> DataFrame:
    """How many candidates get each (rule, code), and their share of all candidates.

    Tasks remember the candidates that they have counted, so each gets a
    bounded number of them, however many there are.
    """
    total = candidates.count()
    dealt = advice.select("rule", "code", "candidate_id").repartition(total // CANDIDATES_PER_TASK + 1, "candidate_id")
    counts = dealt.distinct().groupBy("rule", "code").agg(F.count("candidate_id").alias("candidates"))
    return counts.select("rule", "code", "candidates", (F.col("candidates") / F.lit(total)).alias("share"))


def format_forecast(scored: DataFrame) -> DataFrame:
    """Display cards: truncated grouped counts, two-decimal percentages, emotion emoji."""
    return scored.select(
        "candidate_id",
        count_text("pred_likes").alias("likes_text"),
        count_text("pred_shares").alias("shares_text"),
        count_text("pred_comments").alias("comments_text"),
        count_text("pred_impressions").alias("impressions_text"),
        percent_text("pred_toxicity").alias("toxicity_text"),
        percent_text("pred_engagement").alias("engagement_text"),
        emotion_card("pred_emotion").alias("emotion_card"),
    )
