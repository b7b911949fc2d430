"""What drives nightly price, per market, and a price for every listing row.

A linear model of log price with market-specific effects throughout: room
type and neighbourhood levels within each market, and a slope per market for
minimum stay, reviews, availability and review rate. MLlib fits it from
distributed gradients, so the fit scales with rows while the model stays as
small as the number of categories.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.sources.tables import read_table

CATEGORIES = ("market", "market_room", "market_neighbourhood")
NUMERIC = ("log_min_nights", "log_reviews", "availability_share", "reviews_per_month_or_0")


def price_features(listings: DataFrame) -> DataFrame:
    """Listing rows with an id, with model features; ``label`` is NULL without a positive price."""
    return listings.where(F.col("id").isNotNull()).select(
        "market",
        "id",
        "room_type",
        "neighbourhood",
        "price",
        F.when(F.col("price") > 0, F.log1p(F.col("price").cast("double"))).alias("label"),
        F.concat_ws("|", "market", "room_type").alias("market_room"),
        F.concat_ws("|", "market", "neighbourhood").alias("market_neighbourhood"),
        F.log1p(F.greatest("minimum_nights", F.lit(0)).cast("double")).alias("log_min_nights"),
        F.log1p(F.greatest("number_of_reviews", F.lit(0)).cast("double")).alias("log_reviews"),
        (F.coalesce("availability_365", F.lit(0)).cast("double") / 365).alias("availability_share"),
        F.coalesce(F.col("reviews_per_month"), F.lit(0.0)).alias("reviews_per_month_or_0"),
    )


def price_pipeline(reg_param: float = 0.01) -> Pipeline:
    """Index and encode the categories, give every market its own numeric
    slopes, and fit a ridge-regularised linear model of log price.

    The solver has no limit on the number of levels. Levels that no priced
    listing has are predicted from the rest of a listing's attributes."""
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORIES]
    levels = [c for c in CATEGORIES if c != "market"]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in levels], outputCols=[f"{c}_vec" for c in levels])
    markets = OneHotEncoder(inputCols=["market_ix"], outputCols=["market_vec"], dropLast=False)
    numeric = VectorAssembler(inputCols=list(NUMERIC), outputCol="numeric_vec")
    per_market = Interaction(inputCols=["market_vec", "numeric_vec"], outputCol="market_numeric")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in levels] + ["market_numeric"], outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, solver="l-bfgs")
    return Pipeline(stages=[*indexers, encoder, markets, numeric, per_market, assembler, model])


def fit_price_model(features: DataFrame) -> PipelineModel:
    """Fit on the rows that have a price."""
    return price_pipeline().fit(features.where("label IS NOT NULL"))


def predict_prices(model: PipelineModel, features: DataFrame) -> DataFrame:
    scored = model.transform(features)
    return scored.select(
        "market", "id", "room_type", "neighbourhood", "price", F.expm1("prediction").alias("predicted_price")
    )


# What comparable listings share, from the widest group to the narrowest, and how many
# prices of a group weigh as much as the estimate of the wider one.
PRICE_GROUPS = (("market",), ("market", "room_type"), ("market", "room_type", "neighbourhood"))
PRIOR_PRICES = 4


def price_estimates(listings: DataFrame) -> DataFrame:
    """(market, listing_id, listed_price, estimated_price), each estimate made of other listings' prices only.

    An estimate is a mean of log prices within a market, drawn towards the
    room type's and then the neighbourhood's. A listing's own price is taken
    out of every sum. Sums are exact decimals, so that neither that nor the
    order of rows leaves a trace.
    """
    group = PRICE_GROUPS[-1][1:]
    known = (
        listings.where("id IS NOT NULL")
        .groupBy("market", F.col("id").alias("listing_id"))
        .agg(F.avg(F.when(F.col("price") > 0, F.col("price"))).alias("listed_price"), F.min(F.struct(*group)).alias("g"))
        .select("market", "listing_id", "listed_price", "g.*", F.log("listed_price").cast("decimal(12,8)").alias("own"))
    )
    total = F.struct(F.sum("own").alias("sum"), F.count("own").alias("n"))
    priced = F.col("own").isNotNull().cast("int")
    own = F.coalesce("own", F.lit(0))

    def others(whole: F.Column) -> tuple[F.Column, F.Column]:
        return (whole["sum"] - own).cast("double"), whole["n"] - priced

    made, (logs, n) = known, others(known.select(total).scalar())
    made = made.withColumn("estimate", F.try_divide(logs, n))
    for keys in PRICE_GROUPS:
        made = made.join(known.groupBy(*keys).agg(total.alias("whole")), list(keys), "left")
        logs, n = others(F.col("whole"))
        nearer = (logs + PRIOR_PRICES * F.col("estimate")) / (n + PRIOR_PRICES)
        made = made.withColumn("estimate", F.when(n > 0, nearer).otherwise(F.col("estimate"))).drop("whole")
    return made.select("market", "listing_id", "listed_price", F.exp("estimate").alias("estimated_price"))


def listing_price_estimates(spark: SparkSession, root: str) -> DataFrame:
    return price_estimates(read_table(spark, root, "listings"))


DRIVER_SCHEMA = "attribute STRING, market STRING, level STRING, weight DOUBLE"


def price_drivers(model: PipelineModel) -> list[tuple[str, str | None, str, float]]:
    """(attribute, market, level, weight on log price) of every model feature,
    largest effect first.

    Room type and neighbourhood levels encode their seen labels in index
    order (the indexer adds a slot for unseen labels and the encoder drops
    the last slot); the numeric slopes come one block per market, in the
    market indexer's order, with a slot for an unseen market at the end.
    """
    indexers = {c: stage for c, stage in zip(CATEGORIES, model.stages[: len(CATEGORIES)])}
    names: list[tuple[str, str | None, str]] = []
    for column, attribute in (("market_room", "room_type"), ("market_neighbourhood", "neighbourhood")):
        for label in indexers[column].labels:
            market, level = label.split("|", 1) if "|" in label else (None, label)
            names.append((attribute, market, level))
    for market in [*indexers["market"].labels, None]:
        names += [(numeric, market, numeric) for numeric in NUMERIC]
    weights = model.stages[-1].coefficients.toArray().tolist()
    if len(names) != len(weights):
        raise ValueError(f"{len(names)} feature names for {len(weights)} weights")
    rows = [(a, m, lv, w) for (a, m, lv), w in zip(names, weights)]
    return sorted(rows, key=lambda r: -abs(r[3]))


def price_drivers_by_market(spark: SparkSession, root: str) -> DataFrame:
    """Fit on every priced listing row; one row per attribute level and market
    with its weight on log price: what drives price, market by market."""
    model = fit_price_model(price_features(read_table(spark, root, "listings")))
    return spark.createDataFrame(price_drivers(model), DRIVER_SCHEMA)


def price_driver_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit on every priced listing row and predict the price of all of them, unpriced ones included."""
    features = price_features(read_table(spark, root, "listings"))
    return predict_prices(fit_price_model(features), features)
