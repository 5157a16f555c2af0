"""Ranking, recommendation, explanation and review jobs.

The labelled candidate table (features, labels with feedback applied and
the attributes shown to reviewers) is written once per dataset and read
back by every later step, and the ranker is trained once and stored as a
node table; later jobs load it, as a scoring service would.  Scoring and
attribution run in Arrow batches on executors; ranking is a window
partitioned by order.  Only model-sized data (histograms, leaf pattern
counts) ever reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import feedback as FB
from ..operators import pairs as P
from ..operators.attributions import shapley_values
from ..operators.labels import TRAINING_COLUMNS
from ..operators.pairs import MODEL_FEATURES
from ..operators.ranking import PairwiseRanker, RankerModel, RankerParams, linear_model_scores
from ..session import fresh_dir
from ..tables import FEEDBACK_SCHEMA, read_table, table_version
from . import sqltext as q
from .common import ATTRIBUTES
from .features import REVIEW_ATTRIBUTES
from .training import labelled, training_rows

TOP_K = 3
ATTRIBUTE_COLUMNS = list(REVIEW_ATTRIBUTES)
KEY_COLUMNS = ["order_id", "match_key", "role_order", "pos"]
_CANDIDATE_COLUMNS = [*KEY_COLUMNS, "role", "candidate_address", "subject_address", "is_comp", "has_feedback",
                      *[c for c in TRAINING_COLUMNS if c not in ("order_id", "match_key", "candidate_address",
                                                                "is_comp", "subject_address")]]

# Written tables and stored models of this application, by dataset, variant and version of the input files.
_TABLES: dict[tuple, str] = {}
_MODELS: dict[tuple, str] = {}
_LABEL_INPUTS = ("appraisals", "feedback_log", "geocode_cache")
_OTHER_INPUTS = ("review_votes", "explanation_responses", "gazetteer", "provinces")


def _key(spark: SparkSession, folder: str, variant: str, *extra) -> tuple:
    inputs = _LABEL_INPUTS if variant in ("current", "unreviewed") else _LABEL_INPUTS + _OTHER_INPUTS
    return (spark.sparkContext.applicationId, folder, variant, table_version(spark, folder, *inputs), *extra)


def build_candidates(spark: SparkSession, folder: str, log: DataFrame | None,
                     cache: DataFrame | None = None) -> DataFrame:
    """Labelled distinct candidates with the 20 features, distance and attributes.

    All come from the same cleaned pairs, so raw records are parsed once.
    """
    rows = training_rows(spark, folder, with_feedback=log is not None, log=log, cache=cache, fields=("price_raw",))
    return rows.select(*_CANDIDATE_COLUMNS, *[F.col(c).alias(name) for name, c in REVIEW_ATTRIBUTES.items()])


def store_unreviewed(spark: SparkSession, folder: str) -> None:
    """Write the candidates as they are before any feedback.

    For jobs that need them with several feedback logs: raw records are then
    cleaned once and not for every log.
    """
    key = _key(spark, folder, "unreviewed")
    if key not in _TABLES:
        out = fresh_dir(spark, "candidates-unreviewed")
        build_candidates(spark, folder, None).drop("has_feedback").write.parquet(out)
        _TABLES[key] = out


def stored_candidates(spark: SparkSession, folder: str, variant: str = "current",
                      log: DataFrame | None = None, cache: DataFrame | None = None) -> DataFrame:
    """The candidate table of a dataset, written once and read back.

    ``variant`` names the label source: ``current`` uses the folder's
    feedback log; other variants use the ``log`` given (``None`` = no
    feedback) and the ``cache`` given.
    """
    key = _key(spark, folder, variant)
    if key not in _TABLES:
        if variant == "current":
            log = read_table(spark, folder, "feedback_log")
        out = fresh_dir(spark, f"candidates-{variant}")
        unreviewed = _TABLES.get(_key(spark, folder, "unreviewed"))
        if unreviewed is None or cache is not None:
            rows = build_candidates(spark, folder, log, cache)
        else:
            rows = FB.apply_feedback(spark.read.parquet(unreviewed), log).select(*_CANDIDATE_COLUMNS, *REVIEW_ATTRIBUTES)
        rows.write.mode("overwrite").parquet(out)
        _TABLES[key] = out
    return spark.read.parquet(_TABLES[key])


def _model_key(spark: SparkSession, folder: str, variant: str, params: RankerParams | None) -> tuple:
    return _key(spark, folder, variant, tuple(sorted((params or RankerParams()).__dict__.items())))


def stored_model(spark: SparkSession, folder: str, variant: str = "current",
                 params: RankerParams | None = None, candidates: DataFrame | None = None) -> RankerModel:
    """Train the pairwise ranker on a candidate table once, store it, and load it."""
    key = _model_key(spark, folder, variant, params)
    if key not in _MODELS:
        cands = candidates if candidates is not None else stored_candidates(spark, folder, variant)
        model = PairwiseRanker(MODEL_FEATURES, params=params or RankerParams()).fit(cands)
        out = fresh_dir(spark, f"ranker-{variant}")
        model.save(spark, out)
        _MODELS[key] = out
    return RankerModel.load(spark, _MODELS[key])


def rank_by_score(scored: DataFrame) -> DataFrame:
    """Add ``rank``: 1 for the best score in each order, ties to the earlier candidate."""
    w = Window.partitionBy("order_id").orderBy(F.desc("score"), "role_order", "pos")
    return scored.withColumn("rank", F.row_number().over(w))


def ranked(spark: SparkSession, folder: str, variant: str = "current") -> DataFrame:
    model = stored_model(spark, folder, variant)
    return rank_by_score(model.transform(stored_candidates(spark, folder, variant)))


# ---- model jobs ---------------------------------------------------------------------------

def train_pairwise_ranker(spark: SparkSession, folder: str) -> DataFrame:
    """Train the ranker (rate 0.1, depth 6, 100 rounds) and return its stored node table."""
    model = stored_model(spark, folder)
    names = F.array(*[F.lit(f) for f in model.features])
    nodes = spark.read.parquet(f"{_MODELS[_model_key(spark, folder, 'current', None)]}/nodes")
    return nodes.withColumn("feature_name", F.when(F.col("feature") >= 0,
                                                   F.element_at(names, F.col("feature") + 1)))


def model_table_io(spark: SparkSession, folder: str) -> DataFrame:
    """Store the trained ranker as a table, load it back and score with both copies."""
    model = stored_model(spark, folder)
    out = fresh_dir(spark, "ranker-copy")
    model.save(spark, out)
    loaded = RankerModel.load(spark, out)
    cands = stored_candidates(spark, folder).select(*KEY_COLUMNS, *MODEL_FEATURES)
    both = loaded.transform(model.transform(cands), output="reloaded_score")
    return both.select("order_id", "match_key", "score", "reloaded_score",
                       (F.col("score") == F.col("reloaded_score")).alias("same_score"))


def score_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Every training candidate with the stored model's score."""
    model = stored_model(spark, folder)
    scored = model.transform(stored_candidates(spark, folder))
    return scored.select("order_id", "match_key", "candidate_address", "is_comp", "score")


def rank_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Candidates ranked by descending score within each order."""
    return ranked(spark, folder).select("order_id", "match_key", "candidate_address", "is_comp",
                                        "score", "rank")


def top_k_comps(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The k best-scored candidates per order."""
    return rank_candidates(spark, folder).filter(F.col("rank") <= k)


def fixed_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The best candidates per order by the hand-set linear model in ``model_weights``.

    Scores are exact and need no training, which makes them a yardstick for
    rankings and for the reports built on them.
    """
    rows = labelled(spark, folder, fields=ATTRIBUTES)
    values = P.differences(rows) | {
        "same_property_type": P.same_property_type(F.col("s_type"), F.col("type")),
        "sold_recently": P.sold_recently(F.col("s_date"), F.col("date"))[1]}
    table = read_table(spark, folder, "model_weights").where(F.col("feature").isin(*values))
    weights = {r["feature"]: r["weight_x65536"] / 65536 for r in table.collect()}  # one row per feature
    best = rank_by_score(linear_model_scores(rows.withColumns(values), weights)).where(F.col("rank") <= TOP_K)
    return best.select("order_id", "rank", "match_key", F.col("address").alias("candidate_address"), "is_comp",
                       F.col("price").alias("candidate_close_price"), "score")


_WEIGHTED_SUM_SQL = " + ".join(
    f"coalesce((SELECT any_value(weight_x65536) FROM model_weights WHERE feature = '{f}'), 0)"
    f" * coalesce(CAST({f} AS DOUBLE), 0)" for f in MODEL_FEATURES)

FIXED_MODEL_SCORES_SQL = f"""WITH {q.DEDUP_CTE},
fb AS (SELECT orderID AS order_id, {q.match_key('candidate_address')} AS match_key,
              arg_max(user_feedback, seq) AS verdict FROM feedback_log GROUP BY 1, 2),
features AS (
  SELECT l.order_id, l.match_key, role_order, pos, address, price,
         CAST(CASE WHEN fb.verdict = 1 THEN 1 ELSE l.is_comp END AS INTEGER) AS is_comp, {q.differences_sql()},
         CASE WHEN s_type <> '' THEN CAST(s_type IS NOT DISTINCT FROM type AS INTEGER) END AS same_property_type,
         CAST(trunc((epoch(s_date) - epoch(date)) / 86400) <= 90 AS INTEGER) AS sold_recently
  FROM labelled l LEFT JOIN fb ON fb.order_id = l.order_id AND fb.match_key = l.match_key
  WHERE fb.verdict IS DISTINCT FROM 0),
scored AS (SELECT *, ({_WEIGHTED_SUM_SQL}) / 65536 AS score FROM features),
ranked AS (SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY score DESC, role_order, pos) AS rank FROM scored)
SELECT order_id, CAST(rank AS INTEGER) AS rank, match_key, address AS candidate_address, is_comp,
       price AS candidate_close_price, score FROM ranked WHERE rank <= 3"""


def precision_from_ranks(ranks: DataFrame, ks: tuple[int, ...] = (1, 3)) -> DataFrame:
    """Hits among each order's top k divided by k times the number of orders."""
    per_order = ranks.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("rank") <= k, F.col("is_comp")).otherwise(0)).alias(f"h{k}") for k in ks])
    tot = per_order.agg(F.count(F.lit(1)).alias("n_orders"), *[F.sum(f"h{k}").alias(f"h{k}") for k in ks])
    rows = F.array(*[F.struct(F.lit(k).alias("k"), F.col(f"h{k}").cast("bigint").alias("hits"))
                     for k in ks])
    return tot.select("n_orders", F.inline(rows)).select(
        "k", "n_orders", "hits", (F.col("hits") / (F.col("k") * F.col("n_orders"))).alias("precision"))


def precision_at_k(spark: SparkSession, folder: str) -> DataFrame:
    """Precision at 1 and 3 over all orders (a short order still counts k)."""
    return precision_from_ranks(ranked(spark, folder))


def order_ndcg(ranks: DataFrame) -> DataFrame:
    """Per order: DCG of the ranking, DCG of the ideal ranking and their ratio."""
    ideal = Window.partitionBy("order_id").orderBy(F.desc("is_comp"), "role_order", "pos")
    r = ranks.withColumn("ideal_rank", F.row_number().over(ideal))
    gain = F.col("is_comp") / F.log2(F.col("rank") + 1)
    ideal_gain = F.col("is_comp") / F.log2(F.col("ideal_rank") + 1)
    out = r.groupBy("order_id").agg(F.sum(gain).alias("dcg"), F.sum(ideal_gain).alias("idcg"),
                                    F.count(F.lit(1)).alias("n_candidates"))
    return out.withColumn("ndcg", F.when(F.col("idcg") > 0, F.col("dcg") / F.col("idcg")))


def ndcg(spark: SparkSession, folder: str) -> DataFrame:
    """Normalised discounted cumulative gain of each order's model ranking."""
    return order_ndcg(ranked(spark, folder))


def cross_validate(spark: SparkSession, folder: str, n_folds: int = 3, seed: int = 42,
                   params: RankerParams | None = None) -> DataFrame:
    """Train on all folds but one and report precision at 1 and 3 and mean NDCG on the held-out orders.

    Folds are chosen by a seeded hash of the order id, so an order's
    candidates stay together.  All fold models are grown in the same
    histogram aggregations.
    """
    cands = stored_candidates(spark, folder).withColumn(
        "fold", F.pmod(F.xxhash64(F.lit(seed), F.col("order_id")), F.lit(n_folds)).cast("int"))
    models = PairwiseRanker(MODEL_FEATURES, params=params or RankerParams()).fit_folds(cands, "fold", n_folds)
    results = None
    for f, model in enumerate(models):
        held = rank_by_score(model.transform(cands.filter(F.col("fold") == f)))
        p = precision_from_ranks(held).groupBy("n_orders").agg(
            F.max(F.when(F.col("k") == 1, F.col("precision"))).alias("precision_at_1"),
            F.max(F.when(F.col("k") == 3, F.col("precision"))).alias("precision_at_3"))
        gain = order_ndcg(held).agg(F.avg("ndcg").alias("ndcg"))  # a single row
        part = p.crossJoin(F.broadcast(gain)).select(
            F.lit(f).alias("fold"), "n_orders", "precision_at_1", "precision_at_3", "ndcg")
        results = part if results is None else results.unionByName(part)
    return results


# ---- recommendations and explanations -------------------------------------------------------

def recommended(spark: SparkSession, folder: str, variant: str = "current", k: int = TOP_K) -> DataFrame:
    """The top k candidates per order with all candidate columns."""
    return ranked(spark, folder, variant).filter(F.col("rank") <= k)


def attributed(spark: SparkSession, folder: str, variant: str = "current") -> DataFrame:
    """Recommendations with Shapley attributions against the whole candidate table."""
    model = stored_model(spark, folder, variant)
    background = stored_candidates(spark, folder, variant)
    return shapley_values(recommended(spark, folder, variant), model, background)


def feature_attributions(spark: SparkSession, folder: str) -> DataFrame:
    """Shapley value of each of the 20 features for each recommended row."""
    return attributed(spark, folder).select("order_id", "rank", "candidate_address", "score",
                                            "base_value", "attributions")


def factors(attributions: Column, n: int = 3) -> tuple[Column, Column]:
    """First ``n`` positive and first ``n`` negative attributions, in feature order."""
    pos = F.slice(F.filter(attributions, lambda a: a["shap"] > 0), 1, n)
    neg = F.slice(F.filter(attributions, lambda a: a["shap"] < 0), 1, n)
    return pos, neg


def with_factors(df: DataFrame) -> DataFrame:
    pos, neg = factors(F.col("attributions"))
    return df.withColumns({"positive_factors": pos, "negative_factors": neg})


def attribution_factors(spark: SparkSession, folder: str) -> DataFrame:
    """Each recommendation's first three positive and negative factors."""
    return with_factors(attributed(spark, folder)).select(
        "order_id", "rank", "candidate_address", "positive_factors", "negative_factors")


def _factor_text(arr: Column) -> Column:
    items = F.transform(arr, lambda a: F.format_string(
        "%s = %s (%s)", a["feature"], F.coalesce(F.format_number(a["value"], 2), F.lit("missing")),
        F.format_string("%+.4f", F.bround(a["shap"], 4))))
    return F.when(F.size(arr) > 0, F.array_join(items, "; ")).otherwise(F.lit("None"))


def prompt_text() -> Column:
    return F.format_string(
        "Subject property: %s. Candidate comparable: %s. Model score: %s. "
        "Factors raising the score: %s. Factors lowering the score: %s. "
        "Explain in one or two sentences why the candidate is or is not a good comparable.",
        F.col("subject_address"), F.col("candidate_address"), F.format_number(F.col("score"), 4),
        _factor_text(F.col("positive_factors")), _factor_text(F.col("negative_factors")))


def explanation_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """A prompt per recommendation with both addresses, the score and its factors."""
    df = with_factors(attributed(spark, folder))
    return df.select("order_id", "rank", prompt_text().alias("prompt"))


def _names(arr: Column) -> Column:
    return F.array_join(F.transform(arr, lambda a: F.regexp_replace(a["feature"], "_", " ")), ", ")


def template_text() -> Column:
    """Two template sentences naming the strongest factors on each side."""
    first = F.format_string("%s scores %s as a comparable for %s.", F.col("candidate_address"),
                            F.format_number(F.col("score"), 3), F.col("subject_address"))
    pos, neg = F.col("positive_factors"), F.col("negative_factors")
    second = (F.when((F.size(pos) > 0) & (F.size(neg) > 0),
                     F.format_string("It is supported by %s and held back by %s.", _names(pos), _names(neg)))
              .when(F.size(pos) > 0, F.format_string("It is supported by %s.", _names(pos)))
              .when(F.size(neg) > 0, F.format_string("It is held back by %s.", _names(neg)))
              .otherwise(F.lit("No single feature stands out.")))
    return F.concat_ws(" ", first, second)


def stored_responses(spark: SparkSession, folder: str) -> DataFrame:
    """One stored response per (order, rank): the smallest non-blank text."""
    r = read_table(spark, folder, "explanation_responses")
    return (r.filter(F.col("response").isNotNull() & (F.trim(F.col("response")) != ""))
            .groupBy("order_id", "rank").agg(F.min("response").alias("response")))


def with_explanations(df: DataFrame, responses: DataFrame) -> DataFrame:
    j = df.join(responses, ["order_id", "rank"], "left")
    return j.withColumns({
        "explanation": F.coalesce(F.col("response"), template_text()),
        "explanation_source": F.when(F.col("response").isNotNull(), F.lit("stored")).otherwise(F.lit("template")),
    }).drop("response")


def explanation_text(spark: SparkSession, folder: str) -> DataFrame:
    """One or two explanation sentences per recommendation."""
    df = with_explanations(with_factors(attributed(spark, folder)), stored_responses(spark, folder))
    return df.select("order_id", "rank", "candidate_address", "explanation", "explanation_source")


RECOMMENDATION_COLUMNS = [
    "orderID", *[c for c in TRAINING_COLUMNS if c not in ("order_id", "match_key")],
    "score", "rank", *ATTRIBUTE_COLUMNS, "explanation"]


def build_recommendations(spark: SparkSession, folder: str, variant: str = "current") -> DataFrame:
    df = with_explanations(with_factors(attributed(spark, folder, variant)), stored_responses(spark, folder))
    return df.withColumnRenamed("order_id", "orderID").select(
        *RECOMMENDATION_COLUMNS, "match_key", "role_order", "pos")


def stored_recommendations(spark: SparkSession, folder: str, variant: str = "current") -> DataFrame:
    """Recommendations of a dataset, written once (Parquet and headered CSV) and read back."""
    key = _key(spark, folder, f"recommendations-{variant}")
    if key not in _TABLES:
        out = fresh_dir(spark, f"recommendations-{variant}")
        build_recommendations(spark, folder, variant).write.mode("overwrite").parquet(out)
        from ..sources.tables_csv import write_csv
        write_csv(spark.read.parquet(out).select(*RECOMMENDATION_COLUMNS), f"{out}-csv")
        _TABLES[key] = out
    return spark.read.parquet(_TABLES[key])


def recommend_top_comps(spark: SparkSession, folder: str) -> DataFrame:
    """The exported recommendations: training columns, score, rank, attributes, explanation."""
    return stored_recommendations(spark, folder).select(*RECOMMENDATION_COLUMNS)


def sorted_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations ordered by numeric order id, then descending score."""
    return recommend_top_comps(spark, folder).orderBy(
        F.col("orderID").try_cast("bigint").asc_nulls_last(), "orderID", F.desc("score"), "rank")


def top_k_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended rows, true comps among them, and their ratio."""
    return recommend_top_comps(spark, folder).agg(
        F.count(F.lit(1)).alias("n_recommended"), F.sum("is_comp").cast("bigint").alias("n_true_comps"),
        F.avg("is_comp").alias("precision"))


def top_k_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Recommended rows per label value."""
    return recommend_top_comps(spark, folder).groupBy("is_comp").agg(F.count(F.lit(1)).alias("n_rows"))


def false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Order and address of every recommended candidate that is not a true comp."""
    return recommend_top_comps(spark, folder).filter(F.col("is_comp") == 0).select(
        "orderID", "candidate_address")


def price_text(price: Column) -> Column:
    return F.when(price.isNotNull(), F.concat(F.lit("$"), F.format_number(price, 0))).otherwise(
        F.lit("Not available"))


def appraisal_detail(spark: SparkSession, folder: str, orders: DataFrame | None = None) -> DataFrame:
    """Ranked recommendations of the chosen orders (all orders when none are chosen)."""
    recs = recommend_top_comps(spark, folder)
    if orders is not None:
        recs = recs.join(orders.select(F.col("order_id").alias("orderID")), "orderID", "left_semi")
    return recs.select("orderID", "rank", "candidate_address", "subject_address", "score", "explanation",
                       price_text(F.col("candidate_close_price")).alias("price"))


def _int_text(c: Column) -> Column:
    return F.coalesce(F.bround(c, 0).cast("bigint").cast("string"), F.lit("N/A"))


def comparison_table(spark: SparkSession, folder: str) -> DataFrame:
    """Six (feature, subject, candidate) rows per recommendation."""
    rows = F.array(*[F.struct(F.lit(label).alias("feature"), s.alias("subject_value"), c.alias("candidate_value"))
                     for label, s, c in (
        ("Bedrooms", _int_text(F.col("subject_bedrooms")), _int_text(F.col("candidate_bedrooms"))),
        ("Full Baths", _int_text(F.col("subject_num_full_baths")), _int_text(F.col("candidate_num_full_baths"))),
        ("Half Baths", _int_text(F.col("subject_num_half_baths")), _int_text(F.col("candidate_num_half_baths"))),
        ("GLA (sq ft)", _int_text(F.col("subject_gla")), _int_text(F.col("candidate_gla"))),
        ("Lot Size (sq ft)", _int_text(F.col("subject_lot_size_sf")), _int_text(F.col("candidate_lot_size_sf"))),
        ("Property Type", F.coalesce(F.col("subject_property_type"), F.lit("N/A")),
         F.coalesce(F.col("candidate_property_type"), F.lit("N/A"))))])
    return recommend_top_comps(spark, folder).select("orderID", "rank", "candidate_address", F.inline(rows))


def value_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Per order: mean, least, greatest and range midpoint of the recommended prices."""
    recs = recommend_top_comps(spark, folder)
    price = F.col("candidate_close_price")
    return recs.groupBy("orderID").agg(
        F.count(price).alias("n_prices"), F.avg(price).alias("mean_price"),
        F.min(price).alias("min_price"), F.max(price).alias("max_price")).withColumn(
        "midpoint_price", (F.col("min_price") + F.col("max_price")) / 2)


# ---- feedback loop ---------------------------------------------------------------------------

def votes_to_feedback(recs: DataFrame, votes: DataFrame, first_seq: Column | int = 0) -> DataFrame:
    """Feedback log rows (with ``seq``) from the latest vote on each recommended rank."""
    latest = FB.latest_votes(votes).select("order_id", "rank", "vote", F.col("seq").alias("vote_seq"))
    j = recs.withColumnRenamed("orderID", "order_id").join(latest, ["order_id", "rank"])
    return j.select(F.col("order_id").alias("orderID"), F.col("rank").cast("double").alias("rank"),
                    "candidate_address", "subject_address", "score",
                    F.col("is_comp").cast("double").alias("is_comp"),
                    F.col("vote").cast("int").alias("user_feedback"),
                    (F.lit(first_seq) + F.col("vote_seq")).cast("bigint").alias("seq"))


def feedback_records(spark: SparkSession, folder: str) -> DataFrame:
    """Seven-column feedback rows from the review votes on the current recommendations."""
    rows = votes_to_feedback(recommend_top_comps(spark, folder), read_table(spark, folder, "review_votes"))
    return rows.drop("seq")


def _refreshed(spark: SparkSession, folder: str, variant: str, log: DataFrame | None) -> DataFrame:
    cands = stored_candidates(spark, folder, variant, log=log)
    stored_model(spark, folder, variant, candidates=cands)
    return stored_recommendations(spark, folder, variant).select(*RECOMMENDATION_COLUMNS)


def run_feedback_refresh(spark: SparkSession, folder: str, reset: bool = False) -> DataFrame:
    """Fold review votes into the log, relabel, retrain and re-explain.

    The votes on the current recommendations become log rows numbered after
    the log's last ``seq``; the merged log is written as the new current log
    and the whole model chain is rebuilt from it.  ``reset`` rebuilds from
    an empty log instead.
    """
    if reset:
        return _refreshed(spark, folder, "reset", None)
    store_unreviewed(spark, folder)
    log = read_table(spark, folder, "feedback_log").select(*[f.name for f in FEEDBACK_SCHEMA.fields])
    last = log.agg(F.max("seq")).first()[0] or 0
    new = votes_to_feedback(recommend_top_comps(spark, folder), read_table(spark, folder, "review_votes"),
                            first_seq=int(last))
    out = fresh_dir(spark, "feedback-log")
    FB.feedback_upsert(log, new).write.mode("overwrite").parquet(out)
    return _refreshed(spark, folder, "refresh", spark.read.parquet(out))


def feedback_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Recommendations after merging the review votes into the feedback log and retraining."""
    return run_feedback_refresh(spark, folder)


def recommend_end_to_end(spark: SparkSession, folder: str) -> DataFrame:
    """Raw appraisals to trained, ranked and explained recommendations in one application.

    Refreshes the geocode cache from the gazetteer, builds features with
    the refreshed cache, applies the feedback log, trains, ranks and
    explains.
    """
    from .geocode import run_geocode_refresh
    cache_dir = fresh_dir(spark, "geocode-cache")
    run_geocode_refresh(spark, folder, cache_dir)
    cache = spark.read.parquet(f"{cache_dir}/cache").select("address", "lat", "lon")
    cands = stored_candidates(spark, folder, "end-to-end", log=read_table(spark, folder, "feedback_log"),
                              cache=cache)
    stored_model(spark, folder, "end-to-end", candidates=cands)
    return stored_recommendations(spark, folder, "end-to-end").select(*RECOMMENDATION_COLUMNS)
