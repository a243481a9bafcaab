"""Models for price prediction, price level estimation and specialty classification."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    exp,
    inline,
    lit,
    log,
    sqrt,
    struct,
    substring,
)

from ratelake.analytics.prices import (
    SERVICE_KEY,
    filter_dollar_prices,
    get_group_tins,
    compute_median_prices,
    get_provider_codes,
)
from ratelake.functions.npi import is_ten_digits
from ratelake.operators.effects import EffectsModel
from ratelake.operators.equal_sets import group_identical_sets
from ratelake.operators.ranking import (
    top_n_per_key,
    compute_medians,
    quantile,
    rank_values,
)
from ratelake.storage import stage

SERVICE_PRICE_FACTORS = [
    ("billing_code",),
    ("billing_class",),
    ("billing_code_modifier",),
    ("payer_name",),
    ("billing_code",),
    ("billing_class", "billing_code_modifier"),
    ("payer_name", "billing_code"),
]
TIN_PRICE_FACTORS = [
    ("billing_code",),
    ("payer_name",),
    ("tin_value",),
    ("payer_name", "tin_value"),
    ("billing_code",),
    ("payer_name", "billing_code"),
]


def estimate_price_levels(
    rates: DataFrame, members: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Estimate each TIN's price level, adjusted for service mix, by alternately fitting code and TIN effects."""
    log_prices = compute_median_prices(rates, get_group_tins(members)).select(
        "tin_value", "billing_code", log("price").alias("value")
    )
    log_prices = stage(log_prices, "cells")

    def fit_effects(key: str, residuals: DataFrame) -> DataFrame:
        effect = avg(col("value") - col("effect")).alias("effect")
        return stage(
            residuals.groupBy(key).agg(effect, count("*").alias("n_cells")), "effects"
        )

    with_tin_effects = log_prices.withColumn("effect", lit(0.0))
    for _ in range(n_iterations):
        tin_effects = fit_effects(
            "tin_value",
            log_prices.join(
                fit_effects("billing_code", with_tin_effects), "billing_code"
            ),
        )
        with_tin_effects = log_prices.join(tin_effects, "tin_value")
    return tin_effects.select(
        "tin_value", col("n_cells").alias("n_codes"), exp("effect").alias("price_level")
    )


def predict_latest_prices(
    rates: DataFrame, documents: DataFrame, model_dir: str
) -> DataFrame:
    """Train on earlier editions and predict the price per payer and service in the latest edition."""
    key = ["payer_name", *SERVICE_KEY]
    prices = filter_dollar_prices(rates).join(documents, "document_id")
    is_latest = col("edition_date") == lit(prices.agg(F.max("edition_date")).first()[0])
    training = stage(
        compute_medians(prices.filter(~is_latest), key, "negotiated_rate", "price"),
        "training",
    )
    model = EffectsModel.fit(
        training, "price", SERVICE_PRICE_FACTORS, model_dir, shrinkage=2.0
    )
    return model.predict(
        prices.filter(is_latest).groupBy(key).agg(count("*").alias("n_rows"))
    )


def predict_hidden_prices(
    rates: DataFrame,
    members: DataFrame,
    documents: DataFrame,
    model_dir: str,
    holdout_interval: int = 5,
) -> DataFrame:
    """Fit and save a price model for any payer, TIN and billing code, and return its predictions on a holdout set."""
    group_tins = get_group_tins(members).join(
        documents.select("document_id", "payer_name"), "document_id"
    )
    # Each window partition has one row per billing code, regardless of how many rates the TIN has.
    row_number = F.row_number().over(
        Window.partitionBy("payer_name", "tin_value").orderBy("billing_code")
    )
    prices = stage(
        compute_median_prices(rates, group_tins).withColumn(
            "hidden", row_number % holdout_interval == 0
        ),
        "cells",
    )
    model = EffectsModel.fit(
        prices.filter(~col("hidden")),
        "price",
        TIN_PRICE_FACTORS,
        model_dir,
        shrinkage=1.0,
    )
    holdout = prices.filter("hidden").select(
        "payer_name", "tin_value", "billing_code", "price"
    )
    holdout = holdout.withColumnRenamed("price", "actual_rate")
    return model.predict(holdout)


def infer_specialties(
    rates: DataFrame, members: DataFrame, registry: DataFrame
) -> DataFrame:
    """Predict specialties from billing codes for unlabelled providers and a 20% holdout of labelled ones.

    A specialty's profile holds its provider count per code, with common codes down-weighted by inverse frequency.
    Each provider is assigned the specialty whose profile has the highest cosine similarity to their codes.
    Providers in the same group have the same codes, so each distinct code set is scored once.
    """
    labels = registry.groupBy("npi").agg(F.min("taxonomy_code").alias("known_taxonomy"))
    provider_codes = get_provider_codes(
        rates, members.filter(is_ten_digits(col("npi")))
    ).join(labels, "npi", "left")
    is_training = col("known_taxonomy").isNotNull() & ~substring("npi", -1, 1).isin(
        "0", "1"
    )
    provider_codes = stage(
        provider_codes.withColumn("is_training", is_training), "evidence"
    )
    training = provider_codes.filter("is_training")
    to_predict = provider_codes.filter(~col("is_training"))

    counts = stage(
        training.groupBy(col("known_taxonomy").alias("label"), "billing_code").count(),
        "profiles",
    )
    inverse_frequencies = counts.groupBy("billing_code").agg(
        (1 / F.sum("count")).alias("rarity")
    )
    weighted = counts.join(inverse_frequencies, "billing_code")
    norms = weighted.groupBy("label").agg(
        sqrt(F.sum(F.pow("count", 2) * col("rarity"))).alias("norm")
    )
    weights = weighted.join(norms, "label").withColumn(
        "vote", col("count") * col("rarity") / col("norm")
    )

    # Collect the weights into one row per code, with one entry per specialty.
    weights_by_code = weights.groupBy("billing_code").agg(
        collect_list(struct("label", "vote")).alias("votes")
    )
    code_sets = group_identical_sets(
        to_predict.select("npi", "known_taxonomy", "billing_code"),
        ["npi", "known_taxonomy"],
    )
    code_sets = stage(
        code_sets.withColumn("scored_as", col("canonical.npi")), "code-sets"
    )
    scores = (
        to_predict.join(
            code_sets.filter(col("npi") == col("scored_as")), "npi", "left_semi"
        )
        .join(stage(weights_by_code, "votes"), "billing_code")
        .select(col("npi").alias("scored_as"), inline("votes"))
        .groupBy("scored_as", "label")
        .agg(F.round(F.sum("vote"), 12).alias("score"))
    )
    top_labels = top_n_per_key(scores, ["scored_as"], [desc("score"), "label"])
    predicted = coalesce(
        "label", counts.agg(F.max(struct("count", "label"))["label"]).scalar()
    )
    return code_sets.join(top_labels, "scored_as", "left").select(
        "npi",
        col("set_size").alias("n_codes"),
        "known_taxonomy",
        predicted.alias("predicted_taxonomy"),
    )


def build_markup_profiles(
    rates: DataFrame, members: DataFrame, min_codes: int = 5
) -> DataFrame:
    """Build each TIN's ``profile``: the three quartiles of its log markups over the market median."""
    prices = stage(compute_median_prices(rates, get_group_tins(members)), "tin-prices")
    market_prices = stage(
        compute_medians(prices, ["billing_code"], "price", "market_price"),
        "market-prices",
    )
    markups = prices.join(market_prices, "billing_code").withColumn(
        "markup", log(col("price") / col("market_price"))
    )
    profiles = (
        rank_values(markups, ["tin_value"], "markup")
        .groupBy("tin_value")
        .agg(
            F.sum("weight").alias("n_codes"),
            array(quantile(0.25), quantile(0.5), quantile(0.75)).alias("profile"),
        )
    )
    return profiles.filter(col("n_codes") >= min_codes)


def cluster_price_tiers(
    rates: DataFrame, members: DataFrame, n_tiers: int = 4, seed: int = 1
) -> DataFrame:
    """Cluster TINs into price tiers using k-means on their markup profiles. Tier 0 is the cheapest."""
    profiles = stage(build_markup_profiles(rates, members), "profiles").withColumn(
        "features", array_to_vector("profile")
    )
    if profiles.isEmpty():
        return profiles.select("tin_value", "n_codes", lit(0).alias("cluster"))
    predictions = KMeans(k=n_tiers, seed=seed).fit(profiles).transform(profiles)
    cluster_levels = (
        predictions.groupBy("prediction")
        .agg(avg(col("profile")[1]).alias("level"))
        .collect()
    )
    clusters_by_price = [
        row.prediction
        for row in sorted(cluster_levels, key=lambda row: (row.level, row.prediction))
    ]
    tier = array_position(lit(clusters_by_price), col("prediction")) - 1
    return predictions.select("tin_value", "n_codes", tier.cast("int").alias("cluster"))
