"""Statistical tests and summaries as Spark jobs over whole tables.

Each test scans its input once: the variables are stacked into
(variable, value) rows so a single aggregate serves all of them, and the
p-values are expressions on the few aggregated rows (see
:mod:`kpiforge.functions.tails`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.tails import chi_square_upper_p, normal_two_sided_p, student_t_two_sided_p
from kpiforge.operators.joins import join_on
from kpiforge.operators.quantiles import exact_quantiles
from kpiforge.operators.ranking import global_rank
from kpiforge.session import materialize


def _stack(df: DataFrame, variables: Sequence[str], keep: Sequence[Column], as_text: bool) -> DataFrame:
    cast = "string" if as_text else "double"
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"), F.col(v).cast(cast).alias("value")) for v in variables])
    return df.select(*keep, F.explode(pairs).alias("__p")).select(*[k for k in df.select(*keep).columns],
                                                                    "__p.variable", "__p.value")


def crosstab(df: DataFrame, row: str, column: str, count_col: str = "count") -> DataFrame:
    """Counts per (row, column) on the full grid of non-NULL values present, zero-filled."""
    valid = df.where(F.col(row).isNotNull() & F.col(column).isNotNull())
    counts = valid.groupBy(row, column).agg(F.count(F.lit(1)).alias(count_col))
    grid = counts.select(row).distinct().crossJoin(counts.select(column).distinct())
    return (grid.join(counts, [row, column], "left")
            .withColumn(count_col, F.coalesce(F.col(count_col), F.lit(0)).cast("long")))


def chi_square_tests(df: DataFrame, variables: Sequence[str], outcome: str, yates: bool = True) -> DataFrame:
    """Chi-square independence test of ``outcome`` against each categorical variable.

    Per variable, over rows with both values present: observed counts on the
    complete grid of its levels and the outcome values (empty cells are 0),
    expected counts from the margins, Yates' correction when dof is 1, and the
    upper-tail p-value. Columns: variable, chi2, dof, p_value, significant.
    """
    stacked = _stack(df, variables, [F.col(outcome).cast("string").alias("__y")], as_text=True)
    stacked = stacked.where(F.col("value").isNotNull() & F.col("__y").isNotNull())
    counts = stacked.groupBy("variable", "value", "__y").agg(F.count(F.lit(1)).alias("__o"))
    levels = counts.select("variable", "value").distinct()
    outcomes = counts.select("variable", "__y").distinct()
    cells = (levels.join(outcomes, "variable")
             .join(counts, ["variable", "value", "__y"], "left")
             .withColumn("__o", F.coalesce(F.col("__o"), F.lit(0)).cast("double")))
    # The grid has (levels x outcome values) rows per variable: these windows run on a small table.
    per_var = Window.partitionBy("variable")
    cells = (cells
             .withColumn("__row", F.sum("__o").over(Window.partitionBy("variable", "value")))
             .withColumn("__col", F.sum("__o").over(Window.partitionBy("variable", "__y")))
             .withColumn("__n", F.sum("__o").over(per_var))
             .withColumn("__r", F.size(F.collect_set("value").over(per_var)))
             .withColumn("__c", F.size(F.collect_set("__y").over(per_var))))
    cells = cells.withColumn("__dof", ((F.col("__r") - 1) * (F.col("__c") - 1)).cast("int"))
    expected = F.col("__row") * F.col("__col") / F.col("__n")
    dev = F.abs(F.col("__o") - expected)
    if yates:
        dev = F.when(F.col("__dof") == 1, F.greatest(F.lit(0.0), dev - F.lit(0.5))).otherwise(dev)
    cells = cells.withColumn("__term", F.try_divide(dev * dev, expected))
    tests = cells.groupBy("variable").agg(F.sum("__term").alias("__chi2"), F.max("__dof").alias("dof"))
    chi2 = F.when(F.col("dof") <= 0, F.lit(0.0)).otherwise(F.col("__chi2"))
    tests = tests.select("variable", chi2.alias("chi2"), F.col("dof").cast("int").alias("dof"))
    tests = tests.withColumn("p_value", F.when(F.col("dof") <= 0, F.lit(1.0))
                             .otherwise(chi_square_upper_p(F.col("chi2"), F.col("dof"))))
    return tests.withColumn("significant", F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)))


def welch_tests(df: DataFrame, variables: Sequence[str], group: Column, mean_names=("mean_1", "mean_0"),
                alpha: float = 0.05) -> DataFrame:
    """Unequal-variance t-test per numeric variable between ``group`` true (1) and false (0).

    Missing values are dropped per variable. Columns: variable, the two group
    means (group 1 first), t_stat, dof, p_value, significant.
    """
    stacked = _stack(df, variables, [group.alias("__g")], as_text=False)
    stacked = stacked.where(F.col("value").isNotNull() & F.col("__g").isNotNull())
    g1, g0 = F.col("__g"), ~F.col("__g")
    v = F.col("value")
    s = stacked.groupBy("variable").agg(
        F.count_if(g1).cast("double").alias("__n1"), F.count_if(g0).cast("double").alias("__n0"),
        F.avg(F.when(g1, v)).alias("__m1"), F.avg(F.when(g0, v)).alias("__m0"),
        F.var_samp(F.when(g1, v)).alias("__v1"), F.var_samp(F.when(g0, v)).alias("__v0"))
    a = F.try_divide(F.col("__v1"), F.col("__n1"))
    b = F.try_divide(F.col("__v0"), F.col("__n0"))
    s = s.withColumn("__a", a).withColumn("__b", b)
    t = F.try_divide(F.col("__m1") - F.col("__m0"), F.sqrt(F.col("__a") + F.col("__b")))
    dof = F.try_divide((F.col("__a") + F.col("__b")) * (F.col("__a") + F.col("__b")),
                       F.try_divide(F.col("__a") * F.col("__a"), F.col("__n1") - 1)
                       + F.try_divide(F.col("__b") * F.col("__b"), F.col("__n0") - 1))
    s = s.withColumn("t_stat", t).withColumn("dof", dof)
    s = s.withColumn("p_value", student_t_two_sided_p(F.col("t_stat"), F.col("dof")))
    return s.select("variable", F.col("__m1").alias(mean_names[0]), F.col("__m0").alias(mean_names[1]),
                    "t_stat", "dof", "p_value",
                    F.coalesce(F.col("p_value") < F.lit(alpha), F.lit(False)).alias("significant"))


def standardize(df: DataFrame, columns: Sequence[str], prefix: str = "z_", keep: Sequence[str] = ()) -> DataFrame:
    """Z-scores with the population standard deviation; a constant column scores 0.

    Returns ``keep`` columns and one ``prefix + name`` column per input column.
    """
    columns = list(columns)
    stats = df.agg(*[F.avg(c).alias(f"__mu_{i}") for i, c in enumerate(columns)],
                   *[F.stddev_pop(c).alias(f"__sd_{i}") for i, c in enumerate(columns)])
    joined = df.crossJoin(F.broadcast(stats))
    zs = []
    for i, c in enumerate(columns):
        sd = F.col(f"__sd_{i}")
        z = F.when(F.col(c).isNull(), F.lit(None).cast("double")).when(
            sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - F.col(f"__mu_{i}")) / sd)
        zs.append(z.alias(prefix + c))
    return joined.select(*keep, *zs)


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows, as (x, y, correlation).

    NULL where either side is constant; the diagonal is 1 otherwise. One aggregate over the rows as they are keeps the
    co-moments of all pairs at once.
    """
    columns = list(columns)
    pairs = [(i, j) for i in range(len(columns)) for j in range(i, len(columns))]
    value = [F.col(c).cast("double") for c in columns]
    moments = df.agg(F.array(*[
        F.struct(F.lit(columns[i]).alias("x"), F.lit(columns[j]).alias("y"), F.regr_sxy(value[j], value[i]).alias("sxy"),
                 F.regr_sxx(value[j], value[i]).alias("sxx"), F.regr_syy(value[j], value[i]).alias("syy"))
        for i, j in pairs]).alias("pairs")).select(F.inline("pairs"))
    sxy, sxx, syy = F.col("sxy"), F.col("sxx"), F.col("syy")
    corr = (F.when((F.col("x") == F.col("y")) & (sxx > 0), F.lit(1.0))
            .when((F.col("x") != F.col("y")) & (sxx > 0) & (syy > 0), F.try_divide(sxy, F.sqrt(sxx * syy))))
    sides = F.array(F.struct("x", "y"), F.when(F.col("x") != F.col("y"), F.struct(F.col("y").alias("x"), F.col("x").alias("y"))))
    return moments.select(corr.alias("correlation"), F.explode(F.array_compact(sides)).alias("side")).select("side.*", "correlation")


def box_stats(df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Box-plot numbers per variable and group: n, quartiles, whiskers at the furthest values
    within 1.5 IQR of the box, and the count of values beyond them."""
    by = list(by)
    stacked = _stack(df, variables, [F.col(b) for b in by], as_text=False).where(F.col("value").isNotNull())
    q = exact_quantiles(stacked, "value", [0.25, 0.5, 0.75], ["variable", *by], names=["q1", "median", "q3"])
    joined = join_on(stacked, q, ["variable", *by])
    iqr = F.col("q3") - F.col("q1")
    lo, hi = F.col("q1") - F.lit(1.5) * iqr, F.col("q3") + F.lit(1.5) * iqr
    v = F.col("value")
    return joined.groupBy("variable", *by).agg(
        F.count(F.lit(1)).alias("n"), F.first("q1").alias("q1"), F.first("median").alias("median"),
        F.first("q3").alias("q3"), F.min(F.when(v >= lo, v)).alias("whisker_low"),
        F.max(F.when(v <= hi, v)).alias("whisker_high"),
        F.count_if((v < lo) | (v > hi)).alias("outliers"))


def rate_by(df: DataFrame, variables: Sequence[str], outcome: Column, level_text=None,
            count_name: str = "rows", rate_name: str = "rate", overall_name: str = "overall_rate") -> DataFrame:
    """Outcome rate per level of each variable, beside the overall rate, in one pass.

    ``level_text`` optionally maps a variable name to a column expression for its level text.
    """
    level_text = level_text or {}
    pairs = F.array(*[F.struct(F.lit(v).alias("variable"),
                               (level_text[v] if v in level_text else F.col(v).cast("string")).alias("level"))
                      for v in variables])
    flagged = df.select(F.when(outcome, F.lit(1.0)).otherwise(F.lit(0.0)).alias("__y"), F.explode(pairs).alias("__p"))
    per = flagged.groupBy("__p.variable", "__p.level").agg(
        F.count(F.lit(1)).alias(count_name), F.avg("__y").alias(rate_name))
    overall = df.agg(F.avg(F.when(outcome, F.lit(1.0)).otherwise(F.lit(0.0))).alias(overall_name))
    return per.crossJoin(F.broadcast(overall)).select("variable", "level", count_name, rate_name, overall_name)


def two_proportion_summary(df: DataFrame, arm: str, converted: str, control: str = "control",
                           treatment: str = "treatment", z_crit: float = 1.96) -> DataFrame:
    """One row: pooled two-proportion z-test and unpooled lift interval of treatment over control.

    Counts rows (a user logged twice counts twice); other arm values are ignored.
    """
    a, y = F.col(arm), F.col(converted).cast("double")
    s = df.where(a.isin(control, treatment)).agg(
        F.count_if(a == control).cast("long").alias("n_control"),
        F.count_if(a == treatment).cast("long").alias("n_treatment"),
        F.coalesce(F.sum(F.when(a == control, y)), F.lit(0.0)).alias("x_control"),
        F.coalesce(F.sum(F.when(a == treatment, y)), F.lit(0.0)).alias("x_treatment"))
    return two_proportion_tests(s, z_crit)


def two_proportion_tests(s: DataFrame, z_crit: float = 1.96) -> DataFrame:
    """The test and interval of ``two_proportion_summary`` for every row of counts.

    ``n_control`` and ``n_treatment`` count the users of a row, ``x_control`` and ``x_treatment`` those who converted;
    the latter two are replaced by the results.
    """
    n1, n2 = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    s = (s.withColumn("p_control", F.try_divide(F.col("x_control"), n1))
         .withColumn("p_treatment", F.try_divide(F.col("x_treatment"), n2)))
    p1, p2 = F.col("p_control"), F.col("p_treatment")
    pooled = F.try_divide(F.col("x_control") + F.col("x_treatment"), n1 + n2)
    se_pooled = F.sqrt(pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n1) + F.try_divide(F.lit(1.0), n2)))
    s = s.withColumn("z", F.try_divide(p2 - p1, se_pooled))
    s = s.withColumn("p_value", normal_two_sided_p(F.col("z")))
    s = s.withColumn("significant", F.coalesce(F.col("p_value") < F.lit(0.05), F.lit(False)))
    se = F.sqrt(F.try_divide(p1 * (F.lit(1.0) - p1), n1) + F.try_divide(p2 * (F.lit(1.0) - p2), n2))
    s = (s.withColumn("lift", p2 - p1)
         .withColumn("ci_low", F.col("lift") - F.lit(z_crit) * se)
         .withColumn("ci_high", F.col("lift") + F.lit(z_crit) * se)
         .withColumn("relative_lift", F.try_divide(F.col("lift"), p1)))
    return s.drop("x_control", "x_treatment")


def fit_logistic(df: DataFrame, features: Sequence[str], label: Column, c: float = 1.0,
                 max_iter: int = 1000, tol: float = 1e-10) -> DataFrame:
    """Fit an L2-penalised logistic regression on z-scored features; return all that scoring needs as a table.

    Minimises the summed log-loss plus ``||w||^2 / (2c)`` with a free, unpenalised intercept. MLlib averages the loss, so
    its ``regParam`` is ``1 / (c * n)``. One row per feature: feature, mean, deviation, coefficient, and the intercept,
    which is the same in every row. Write the table to keep the model; ``apply_logistic`` scores rows with it.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    features = list(features)
    measured = df.agg(*[F.avg(f).alias(f"__mu_{i}") for i, f in enumerate(features)],
                      *[F.stddev_pop(f).alias(f"__sd_{i}") for i, f in enumerate(features)]).first()
    scale = [(f, measured[f"__mu_{i}"], measured[f"__sd_{i}"]) for i, f in enumerate(features)]
    z = df.select(F.when(label, 1.0).otherwise(0.0).alias("__label"),
                  *[_z_score(*s).alias(f"__z_{i}") for i, s in enumerate(scale)])
    assembled = VectorAssembler(inputCols=[f"__z_{i}" for i in range(len(features))], outputCol="__features").transform(z)
    assembled = assembled.select("__features", "__label").cache()
    try:
        n = assembled.count()
        model = LogisticRegression(featuresCol="__features", labelCol="__label", regParam=1.0 / (c * n),
                                   elasticNetParam=0.0, standardization=False, fitIntercept=True,
                                   maxIter=max_iter, tol=tol, family="binomial").fit(assembled)
    finally:
        assembled.unpersist()
    rows = [(*s, float(w), float(model.intercept)) for s, w in zip(scale, model.coefficients.toArray())]
    return df.sparkSession.createDataFrame(
        rows, "feature string, mean double, deviation double, coefficient double, intercept double")


def _z_score(feature: str, mean: float | None, deviation: float | None) -> Column:
    return (F.col(feature) - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)


def apply_logistic(df: DataFrame, model: DataFrame, probability: str = "probability",
                   top_feature: str = "top_feature") -> DataFrame:
    """Score every row of ``df`` with a model from ``fit_logistic``, with column expressions only.

    ``top_feature`` is the feature that raises the row's score the most, or lowers it the least (ties: the first by name).
    A row without one of the features has neither.
    """
    fitted = model.collect()  # one row per feature
    parts = {r.feature: _z_score(r.feature, r["mean"], r.deviation) * F.lit(r.coefficient) + F.lit(0.0) for r in fitted}
    score = sum(parts.values(), F.lit(fitted[0].intercept))
    ranked = F.array_min(F.array(*[F.struct((-v).alias("v"), F.lit(f).alias("feature")) for f, v in parts.items()]))
    return df.withColumns({probability: 1 / (1 + F.exp(-score)), top_feature: F.when(score.isNotNull(), ranked["feature"])})


def logistic_drivers(df: DataFrame, features: Sequence[str], label: Column, c: float = 1.0) -> DataFrame:
    """The features of ``fit_logistic`` ranked by the size of their coefficient: feature, coefficient, direction, rank."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.abs(F.col("coefficient")).desc(), F.col("feature"))
    return fit_logistic(df, features, label, c).select(
        "feature", "coefficient",
        F.when(F.col("coefficient") > 0, F.lit("increases attrition risk"))
        .otherwise(F.lit("decreases attrition risk")).alias("direction"),
        F.row_number().over(order).cast("int").alias("rank"))


def ranking_quality(df: DataFrame, score: str, positive: str, by: str, rows_per_bucket: int | None = None) -> DataFrame:
    """(by, auc): per group, the share of (positive, negative) pairs of rows in which the positive has the higher score.

    Equal scores count half; without pairs the result is NULL. Rows of equal score are counted together and ranked by
    range, so a group may be of any size. ``positive`` is a 0/1 column.
    """
    counts = df.groupBy(by, score).agg(F.sum(positive).alias("__p"), F.sum(1 - F.col(positive)).alias("__n"))
    counts = materialize(counts, "score_counts")
    ranked = global_rank(counts, [by, score], "__upto", rows_per_bucket, weight="__n")
    groups = counts.groupBy(by).agg(F.sum("__p").alias("__ps"), F.sum("__n").alias("__ns"))
    # One row per group.
    before = F.sum("__ns").over(Window.partitionBy(F.lit(0)).orderBy(by).rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.withColumn("__before", F.coalesce(before, F.lit(0)))
    below = F.col("__upto") - F.col("__before") - F.col("__n") / 2
    return ranked.join(F.broadcast(groups), by).groupBy(by).agg(F.try_divide(
        F.sum(F.col("__p") * below), F.first("__ps").cast("double") * F.first("__ns")).alias("auc"))
