"""Learned analyses: a monthly passenger forecast, a classifier that fills in
missing leg natures, estimates of missing passenger counts, and a clustering of
airports by traffic profile.

Training data are aggregates or feature rows computed by Spark; the models
are Spark ML estimators (distributed fits) or closed-form statistics over
small aggregates, so nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from legstats import schema as S
from legstats.functions import normalize_code, normalize_nature, valid_month, valid_year
from legstats.operators.cleaning import dedupe_records, keep_codes


def _monthly_totals(legs: DataFrame, first_year: int, last_year: int) -> DataFrame:
    return (
        legs.where(valid_month(S.MONTH) & F.col(S.YEAR).between(first_year, last_year))
        .groupBy(F.col(S.YEAR).alias("year"), F.col(S.MONTH).alias("month"))
        .agg(F.sum(S.PASSENGERS).cast("double").alias("passengers"))
    )


def monthly_traffic_forecast(legs: DataFrame, target_year: int = 2024, history_from: int = 2000) -> DataFrame:
    """Forecast each month of ``target_year`` from the years before it.

    Multiplicative model: the last year's total, times the median
    year-over-year growth of the history (robust to one-off shocks such as
    2020), spread over the months by each month's median share of its
    year.  Medians over all years smooth the noise of any single month,
    which a seasonal-naive forecast carries over in full.
    """
    last_year = target_year - 1
    months = _monthly_totals(legs, history_from, last_year)
    years = months.groupBy("year").agg(F.sum("passengers").alias("_year_total"), F.count(F.lit(1)).alias("_months"))
    full_years = years.where(F.col("_months") == 12)
    prev = full_years.select((F.col("year") + 1).alias("year"), F.col("_year_total").alias("_prev_total"))
    growth = (
        full_years.join(prev, "year")
        .where(F.col("_prev_total") > 0)
        .agg(F.median(F.col("_year_total") / F.col("_prev_total")).alias("_growth"))
    )
    shares = (
        months.join(full_years, "year")
        .where(F.col("_year_total") > 0)
        .groupBy("month")
        .agg(F.median(F.col("passengers") / F.col("_year_total")).alias("_share"))
    )
    shares = shares.withColumn("_share", F.col("_share") / F.sum("_share").over(Window.partitionBy()))
    # A global aggregate has its row also when the last year has no legs.
    base = years.agg(
        F.max(F.when(F.col("year") == last_year, F.col("_year_total") * 12 / F.col("_months"))).alias("_base")
    )
    calendar = legs.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    forecast = (
        calendar.join(shares, "month", "left")
        .crossJoin(F.broadcast(growth))
        .crossJoin(F.broadcast(base))
        .select(
            F.lit(target_year).cast("int").alias("year"),
            "month",
            F.greatest(
                F.coalesce(F.col("_base") * F.coalesce(F.col("_growth"), F.lit(1.0)) * F.col("_share"), F.lit(0.0)),
                F.lit(0.0),
            ).alias("forecast_passengers"),
        )
    )
    return forecast.orderBy("month")


def nature_labels(legs: DataFrame) -> DataFrame:
    """Cleaned legs with their normalised stated nature in ``label_nature``
    (null where missing or unreadable)."""
    return legs.withColumn("label_nature", normalize_nature(S.NATURE))


def _with_route_scope(legs: DataFrame, aerodromes: DataFrame) -> DataFrame:
    """Add the countries of both ends (codes trimmed and upper-cased, matched
    to the aerodrome list; ``(unknown)`` when unmatched) and ``_scope``,
    which says whether each end is in the home country."""
    countries = aerodromes.select(F.col(S.AERODROME).alias("_code"), F.col(S.AERODROME_COUNTRY).alias("_country"))
    o = countries.select(F.col("_code").alias("_o"), F.col("_country").alias("_o_country"))
    d = countries.select(F.col("_code").alias("_d"), F.col("_country").alias("_d_country"))
    keyed = legs.withColumn("_o", normalize_code(S.ORIGIN)).withColumn("_d", normalize_code(S.DESTINATION))
    joined = keyed.join(o, "_o", "left").join(d, "_d", "left")
    unknown = F.lit("(unknown)")

    def side(country: str) -> F.Column:
        c = F.col(country)
        return F.when(c.isNull(), unknown).when(c == S.HOME_COUNTRY, "home").otherwise("abroad")

    return (
        joined.withColumn("_scope", F.concat_ws("-", side("_o_country"), side("_d_country")))
        .withColumn("_o_country", F.coalesce("_o_country", unknown))
        .withColumn("_d_country", F.coalesce("_d_country", unknown))
        .drop("_o", "_d")
    )


def nature_classifier(legs: DataFrame, aerodromes: DataFrame, smoothing: float = 1.0) -> DataFrame:
    """Fill in the nature of legs whose stated nature is missing or
    unreadable: a multinomial naive Bayes trained on the legs whose nature
    reads cleanly.  Features (one-hot): carrier, origin and destination
    codes, the countries of both ends from the aerodrome list, and whether
    each end is in the home country.  One row per record:
    ``(id_basica, predicted_nature, probability)``.

    Unseen values fall into the indexers' extra bucket, so every leg gets a
    prediction.
    """
    features = [S.CARRIER, S.ORIGIN, S.DESTINATION, "_o_country", "_d_country", "_scope"]
    # Missing codes are a category of their own.
    scoped = _with_route_scope(nature_labels(legs), aerodromes)
    prepared = scoped.fillna("(none)", subset=[S.CARRIER, S.ORIGIN, S.DESTINATION])
    # One indexer fits all feature columns in a single pass.
    indexer = StringIndexer(
        inputCols=features, outputCols=[f"{c}_idx" for c in features], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in features], outputCols=[f"{c}_vec" for c in features], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in features], outputCol="_features")
    classes = [S.DOMESTIC, S.INTERNATIONAL]
    train = prepared.where(F.col("label_nature").isNotNull()).withColumn(
        "_label", F.array_position(F.array(*[F.lit(c) for c in classes]), F.col("label_nature")).cast("double") - 1
    )
    model = Pipeline(
        stages=[
            indexer,
            encoder,
            assembler,
            NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=smoothing, modelType="multinomial"),
        ]
    ).fit(train)
    todo = dedupe_records(prepared.where(F.col("label_nature").isNull()).select(S.ID, *features))
    scored = model.transform(todo)
    probs = vector_to_array("probability")
    names = F.array(*[F.lit(c) for c in classes])
    best = F.array_position(probs, F.array_max(probs)).cast("int") - 1
    return scored.select(
        S.ID,
        F.get(names, best).alias("predicted_nature"),
        F.array_max(probs).alias("probability"),
    )


#: Figures of a leg from which its passengers are estimated.
ESTIMATED_FROM = (S.SEATS, S.BAGGAGE, S.FREE_PASSENGERS, S.CARGO, S.MAIL, S.DISTANCE, S.YEAR, S.MONTH)


def missing_passenger_estimates(legs: DataFrame, held_out_every: int = 10, trees: int = 20, depth: int = 8) -> DataFrame:
    """Estimate the paying passengers of kept legs that report none, which
    cleaning counts as zero: ``(id_basica, held_out, estimated_passengers)``.

    ``legs`` are raw legs.  A random forest learns from the legs that report
    passengers, except those whose id is divisible by ``held_out_every``: they
    get an estimate too, so that its error can be measured.  Negative counts are
    left out.  A figure that is missing on a leg is a value of its own, so every
    leg gets an estimate; it is 0 if there is no leg to learn from.

    Re-delivered copies stay in the training rows, where they hardly weigh, so
    only the legs in the result are shuffled.
    """
    held_out = F.col(S.PASSENGERS).isNotNull()
    usable = keep_codes(legs).where(F.col(S.PASSENGERS).isNull() | (F.col(S.PASSENGERS) >= 0))
    figures = [
        F.when(F.abs(F.col(c).cast("double")) < float("inf"), F.col(c).cast("double")).otherwise(-1.0).alias(c)
        for c in ESTIMATED_FROM
    ]
    checked = held_out & (F.col(S.ID) % held_out_every == 0)
    known = usable.where(held_out & ~checked).select(*figures, F.col(S.PASSENGERS).cast("double").alias("_passengers"))
    wanted = dedupe_records(usable.where(~held_out | checked).select(S.ID, held_out.alias("held_out"), *figures))
    if known.isEmpty():
        return wanted.select(S.ID, "held_out", F.lit(0.0).alias("estimated_passengers"))
    forest = RandomForestRegressor(
        featuresCol="_features", labelCol="_passengers", predictionCol="_estimate", numTrees=trees, maxDepth=depth, seed=42
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=list(ESTIMATED_FROM), outputCol="_features"), forest]).fit(known)
    return model.transform(wanted).select(
        S.ID, "held_out", F.greatest("_estimate", F.lit(0.0)).alias("estimated_passengers")
    )


def airport_profiles(legs: DataFrame) -> DataFrame:
    """Per airport seen on the legs (codes trimmed and upper-cased): traffic volume, seasonality
    (coefficient of variation of its calendar-month passengers), domestic
    share of its leg ends (by stated nature) and share of cargo-only ends."""
    ends = legs.select(
        F.explode(F.array(normalize_code(S.ORIGIN), normalize_code(S.DESTINATION))).alias("airport"),
        S.MONTH,
        S.PASSENGERS,
        S.CARGO,
        normalize_nature(S.NATURE).alias("_nature"),
    ).where(F.col("airport").isNotNull())
    per_month = (
        ends.where(valid_month(S.MONTH)).groupBy("airport", S.MONTH).agg(F.sum(S.PASSENGERS).alias("_p"))
    )
    seasonality = per_month.groupBy("airport").agg(
        F.coalesce(F.stddev_pop("_p") / F.nullif(F.avg("_p"), F.lit(0.0)), F.lit(0.0)).alias("seasonality")
    )
    totals = ends.groupBy("airport").agg(
        F.log1p(F.greatest(F.sum(S.PASSENGERS), F.lit(0))).alias("volume"),
        F.avg(F.when(F.col("_nature") == S.DOMESTIC, 1.0).otherwise(0.0)).alias("domestic_share"),
        F.avg(F.when((F.col(S.PASSENGERS) == 0) & (F.col(S.CARGO) > 0), 1.0).otherwise(0.0)).alias("cargo_share"),
    )
    return totals.join(seasonality, "airport", "left").fillna(0.0, ["seasonality"])


def airport_clustering(legs: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Group airports by traffic profile with k-means on standardised
    features: ``(airport, cluster, volume, seasonality, domestic_share,
    cargo_share)``.  Without legs the result is empty."""
    # One row per airport: computed once and checkpointed, so the
    # scaler, the k-means iterations and the output read it instead of the legs.
    profiles = airport_profiles(legs).checkpoint(eager=True)
    columns = ["volume", "seasonality", "domestic_share", "cargo_share"]
    if profiles.isEmpty():
        return profiles.select("airport", F.lit(0).alias("cluster"), *columns)
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=columns, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    ).fit(profiles)
    return model.transform(profiles).select("airport", F.col("cluster").cast("int"), *columns).orderBy("airport")


def forecast_mape(forecast: DataFrame, actual: DataFrame) -> DataFrame:
    """Mean absolute percentage error of ``forecast_passengers`` against
    ``actual`` ``(year, month, passengers)``, one row."""
    joined = forecast.join(actual, ["year", "month"])
    return joined.agg(
        F.avg(F.abs(F.col("forecast_passengers") - F.col("passengers")) / F.col("passengers")).alias("mape")
    )


def seasonal_naive(legs: DataFrame, target_year: int = 2024) -> DataFrame:
    """Each month of ``target_year`` forecast as the same month a year before."""
    prior = _monthly_totals(legs, target_year - 1, target_year - 1)
    return prior.select(
        F.lit(target_year).cast("int").alias("year"), "month", F.col("passengers").alias("forecast_passengers")
    )


def actual_months(legs: DataFrame, year: int) -> DataFrame:
    return _monthly_totals(legs, year, year).where(valid_year(F.col("year")))
