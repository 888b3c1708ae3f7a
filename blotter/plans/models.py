"""Learned and forecast views of the incidents: arrest outcome, crime type from modus
operandi, and monthly counts ahead.

The two classifiers are Spark ML models, trained and applied across the
cluster (feature indexing, sparse one-hot vectors, iterative optimisation by
distributed aggregation); nothing is collected to the driver but the fitted
coefficients. The forecast is closed-form least squares computed with
aggregates, so it is a handful of group-bys whatever the history length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions import age_band, is_arrest, mocode_set, part_of_day, weapon_category
from blotter.plans.calendar import covered_months
from blotter.session import materialize

CATEGORICAL_FEATURES = ("crm_cd", "area_text", "premis_cd", "weapon_category", "vict_sex", "vict_descent", "age_band", "part_of_day")


def _feature_frame(incidents: DataFrame) -> DataFrame:
    """Incident rows with the model inputs: categorical texts ('none' for NULL) and mocode sets."""
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit("none"))

    return incidents.select(
        "dr_no",
        "status",
        "date_rptd",
        text("crm_cd").alias("f_crm_cd"),
        text("area").alias("f_area_text"),
        text("premis_cd").alias("f_premis_cd"),
        weapon_category("weapon_used_cd").alias("f_weapon_category"),
        text("vict_sex").alias("f_vict_sex"),
        text("vict_descent").alias("f_vict_descent"),
        F.coalesce(age_band("vict_age"), F.lit("none")).alias("f_age_band"),
        part_of_day("time_occ").alias("f_part_of_day"),
        F.coalesce(mocode_set("mocodes"), F.array().cast("array<string>")).alias("f_mocodes"),
    )


def _categorical_stages(features: tuple[str, ...]):
    from pyspark.ml.feature import OneHotEncoder, StringIndexer

    indexer = StringIndexer(
        inputCols=[f"f_{c}" for c in features], outputCols=[f"i_{c}" for c in features], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"i_{c}" for c in features], outputCols=[f"v_{c}" for c in features], handleInvalid="keep"
    )
    return [indexer, encoder], [f"v_{c}" for c in features]


def arrest_outcome_model(incidents: DataFrame, train_until_year: int = 2021, score_years: tuple[int, int] = (2022, 2023)) -> DataFrame:
    """Probability that an incident ends in an arrest, learned from earlier reports.

    Trains a logistic regression on incidents reported up to `train_until_year`
    (label: status AA or JA) from crime code, area, premises, weapon category,
    victim sex, descent and age band, part of day and the modus operandi codes;
    status itself is never a feature. Scores every incident reported in
    `score_years` (inclusive), repeats included: dr_no, status, arrest_probability.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    rows = _feature_frame(incidents.where(F.col("date_rptd").isNotNull()))
    rows = materialize(rows.withColumn("label", is_arrest("status").cast("double")))  # each stage reads them again
    year = F.year("date_rptd")
    train = rows.where(year <= train_until_year)
    score = rows.where((year >= score_years[0]) & (year <= score_years[1]))
    stages, vectors = _categorical_stages(CATEGORICAL_FEATURES)
    mocodes = CountVectorizer(inputCol="f_mocodes", outputCol="v_mocodes", minDF=5.0, binary=True)
    assemble = VectorAssembler(inputCols=vectors + ["v_mocodes"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    model = Pipeline(stages=stages + [mocodes, assemble, lr]).fit(train)
    scored = model.transform(score)
    return scored.select("dr_no", "status", vector_to_array("probability")[1].alias("arrest_probability"))


REG_GRID = (0.001, 0.01, 0.1, 1.0)


def crime_type_from_mocodes(incidents: DataFrame, train_until_year: int = 2021, reg_grid: tuple[float, ...] = REG_GRID) -> DataFrame:
    """Predict an incident's crime code from its modus operandi codes.

    A regularised multinomial logistic regression over the set of codes in each
    report (binary bag of codes). The regularisation strength is chosen on the
    last training year held out (trained on the years before it), then the
    model is refitted on all reports up to `train_until_year` and applied to
    those reported later. Strong regularisation falls back to the class
    priors, so where the codes carry little signal the model still does no
    worse than guessing the most frequent code. Reports with the same codes, crime
    code and year are learned from as one row with their number as its weight. Returns dr_no, the actual
    crm_cd, the predicted_crm_cd and its probability.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import CountVectorizer, IndexToString, StringIndexer
    from pyspark.ml.functions import vector_to_array

    rows = incidents.where(F.col("mocodes").isNotNull() & F.col("date_rptd").isNotNull() & F.col("crm_cd").isNotNull())
    rows = rows.withColumn("codes", mocode_set("mocodes")).where(F.size("codes") > 0)
    year = F.year("date_rptd")
    train = rows.where(year <= train_until_year)
    test = rows.where(year > train_until_year)
    indexer = StringIndexer(inputCol="crm_cd", outputCol="label", handleInvalid="skip").fit(train)
    vectorizer = CountVectorizer(inputCol="codes", outputCol="features", minDF=2.0, binary=True).fit(train)
    alike = train.groupBy("codes", "crm_cd", year.alias("year")).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    prepared = vectorizer.transform(indexer.transform(alike)).select("features", "label", "year", "weight").persist()

    def fit(data, reg):
        # Weights make the features' variance a little larger than single rows do, and the penalty grows with it.
        n, squares = data.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("weight"))).first()
        same = (n - squares / n) / (n - 1) if n and n > 1 and squares < n * n else 1.0
        lr = LogisticRegression(
            featuresCol="features", labelCol="label", weightCol="weight", family="multinomial", regParam=reg * same, maxIter=50
        )
        return lr.fit(data)

    fit_part = prepared.where(F.col("year") < train_until_year)
    held_out = prepared.where(F.col("year") == train_until_year)
    best_reg, best_acc = reg_grid[-1], -1.0
    for reg in reg_grid:
        scored = fit(fit_part, reg).transform(held_out)
        right = F.when(F.col("prediction") == F.col("label"), F.col("weight")).otherwise(0.0)
        acc = scored.agg(F.sum(right) / F.sum("weight")).first()[0] or 0.0
        if acc > best_acc:
            best_reg, best_acc = reg, acc
    model = fit(prepared, best_reg)
    prepared.unpersist()
    decode = IndexToString(inputCol="prediction", outputCol="predicted_crm_cd", labels=indexer.labels)
    predicted = decode.transform(model.transform(vectorizer.transform(test)))
    return predicted.select(
        "dr_no",
        "crm_cd",
        "predicted_crm_cd",
        F.array_max(vector_to_array("probability")).alias("probability"),
    )


def _with_area(rows: DataFrame, facts: DataFrame, *keys: str) -> DataFrame:
    """`rows` with the columns of `facts` for the same area and `keys`; an unreadable (NULL) area is one of the areas."""
    facts = facts.withColumnsRenamed({c: f"_{c}" for c in ("area", *keys)})
    same = F.col("area").eqNullSafe(F.col("_area"))
    for c in keys:
        same = same & (F.col(c) == F.col(f"_{c}"))
    return rows.join(facts, same, "left").drop("_area", *[f"_{c}" for c in keys])


def monthly_count_forecast(incidents: DataFrame, horizon: int = 6) -> DataFrame:
    """Forecast each area's monthly report counts for the `horizon` months after its last month.

    Model per area: a linear trend fitted by least squares to all months from
    its first to its last (empty months count 0), plus a month-of-year effect
    equal to the mean residual of that calendar month. Reports whose area is
    unreadable are forecast as one area, NULL. Months that only mistyped dates
    lie in are left out. Forecasts are clipped at zero.
    Returns area, year, month, forecast_count, trend (the fitted trend part)
    and season (the month-of-year effect).
    """
    d = F.col("date_rptd")
    monthly = materialize(
        incidents.where(d.isNotNull())
        .groupBy("area", (F.year(d) * 12 + F.month(d) - 1).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    first, last = covered_months(monthly)
    monthly = materialize(monthly.where((F.col("m") >= first) & (F.col("m") <= last)))
    spans = monthly.groupBy("area").agg(F.min("m").alias("first_m"), F.max("m").alias("last_m"))
    grid = spans.select("area", "last_m", F.explode(F.sequence("first_m", "last_m")).alias("m"))
    hist = _with_area(grid, monthly, "m").select(
        "area", "last_m", "m", F.coalesce("n", F.lit(0)).cast("double").alias("y")
    ).withColumn("x", (F.col("m") - F.col("last_m")).cast("double"))
    fit = hist.groupBy("area").agg(
        F.count(F.lit(1)).alias("k"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("k") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(denom != 0, (F.col("k") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(0.0)
    fit = fit.withColumn("slope", slope).withColumn("intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("k"))
    hist = materialize(hist)
    resid = _with_area(hist, fit.select("area", "slope", "intercept")).withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    )
    season = resid.groupBy("area", (F.col("m") % 12).alias("moy")).agg(F.avg("r").alias("season"))
    ahead = spans.select("area", "last_m", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h"))
    ahead = ahead.withColumn("m", F.col("last_m") + F.col("h")).withColumn("moy", F.col("m") % 12)
    out = _with_area(_with_area(ahead, fit.select("area", "slope", "intercept")), season, "moy")
    trend = F.col("intercept") + F.col("slope") * F.col("h").cast("double")
    seas = F.coalesce("season", F.lit(0.0))
    return out.select(
        "area",
        (F.floor(F.col("m") / 12)).cast("int").alias("year"),
        (F.col("m") % 12 + 1).cast("int").alias("month"),
        F.greatest(trend + seas, F.lit(0.0)).alias("forecast_count"),
        trend.alias("trend"),
        seas.alias("season"),
    )
