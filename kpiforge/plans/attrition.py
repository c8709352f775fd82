"""Employee attrition jobs: roster cleaning, significance tests, logistic drivers, profiles.

The roster is cleaned once (profiles repeated under another id collapse to
the smallest id; missing satisfaction and distance take the column median)
and every analysis reads the cleaned roster.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.expressions import seeded_hash, shortest_decimal_text
from kpiforge.operators.quality import audit_table, dedupe_ignoring, fill_median, missing_profile
from kpiforge.operators.quantiles import exact_quantiles
from kpiforge.operators.scoring import rescale_min_max, rule_score
from kpiforge.operators.stats import (apply_logistic, chi_square_tests, correlation_matrix, crosstab, fit_logistic,
                                      logistic_drivers, ranking_quality, rate_by, standardize, welch_tests)
from kpiforge.session import materialize, run_folder, stage_scope
from kpiforge.sources.tables import read_table, write_table

FILL_COLUMNS = ["job_satisfaction", "distance_from_home_km"]
CATEGORICAL = ["overtime", "department", "job_level"]
NUMERIC = ["job_satisfaction", "work_life_balance", "monthly_income", "years_since_last_promotion",
           "distance_from_home_km", "years_at_company"]
MODEL_FEATURES = ["job_satisfaction", "work_life_balance", "environment_satisfaction", "overtime_flag",
                  "years_since_last_promotion", "distance_from_home_km", "monthly_income", "years_at_company",
                  "job_level", "training_times_last_year"]
CORRELATED = ["age", "monthly_income", "years_at_company", "years_since_last_promotion", "distance_from_home_km",
              "job_satisfaction", "work_life_balance", "environment_satisfaction", "training_times_last_year"]
FOLDS = 5
PROFILE_VARIABLES = ["overtime", "job_satisfaction", "department"]


def left_company():
    """The employee left: attrition is 'Yes'."""
    return F.col("attrition") == "Yes"


class CleanedRoster(NamedTuple):
    employees: DataFrame
    log: DataFrame


def read_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "employees")


def deduplicated_employees(employees: DataFrame) -> DataFrame:
    """Profiles equal in every column but employee_id collapse to the smallest id."""
    return dedupe_ignoring(employees, "employee_id")


def clean_employees(employees: DataFrame, checkpoint: bool = True) -> CleanedRoster:
    """Deduplicate profiles, then fill missing satisfaction and distance with exact column medians."""
    deduped = deduplicated_employees(employees)
    if checkpoint:
        deduped = materialize(deduped)
    cleaned = fill_median(deduped, FILL_COLUMNS)
    counts = employees.agg(F.count(F.lit(1)).alias("raw")).crossJoin(deduped.agg(
        F.count(F.lit(1)).alias("kept"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in FILL_COLUMNS]))
    log = audit_table(employees.sparkSession, counts, [
        ("dedupe_ignoring_employee_id", "raw", F.col("raw") - F.col("kept"), "kept"),
        *[(f"fill_median_{c}", "kept", f"null_{c}", "kept") for c in FILL_COLUMNS],
    ])
    return CleanedRoster(cleaned, log)


def with_overtime_flag(employees: DataFrame) -> DataFrame:
    return employees.withColumn("overtime_flag", F.when(F.col("overtime") == "Yes", F.lit(1)).otherwise(F.lit(0)))


def attrition_chi_square(cleaned: DataFrame) -> DataFrame:
    return chi_square_tests(cleaned, CATEGORICAL, "attrition")


def attrition_welch_tests(cleaned: DataFrame) -> DataFrame:
    group = F.when(F.col("attrition") == "Yes", F.lit(True)).when(F.col("attrition") == "No", F.lit(False))
    return welch_tests(cleaned, NUMERIC, group, ("mean_attrition_yes", "mean_attrition_no"))


def attrition_logistic_drivers(cleaned: DataFrame, c: float = 1.0) -> DataFrame:
    return logistic_drivers(with_overtime_flag(cleaned), MODEL_FEATURES, left_company(), c=c)


def fit_attrition_model(cleaned: DataFrame, c: float = 1.0) -> DataFrame:
    """The model behind ``attrition_logistic_drivers`` as a table that ``attrition_scores`` can apply later."""
    return fit_logistic(with_overtime_flag(cleaned), MODEL_FEATURES, left_company(), c=c)


def attrition_scores(employees: DataFrame, model: DataFrame) -> DataFrame:
    """``employees`` (cleaned) with their ``leave_probability`` and the ``top_driver`` of it."""
    return apply_logistic(with_overtime_flag(employees), model, "leave_probability", "top_driver").drop("overtime_flag")


def held_out_scores(cleaned: DataFrame, folds: int = FOLDS, seed: int = 42) -> DataFrame:
    """(employee_id, fold, left, leave_probability, base_rate): each employee scored by a model that has not seen them.

    Folds follow a seeded hash of employee_id. ``base_rate`` is the share of leavers among the other folds.
    """
    dealt = materialize(cleaned.withColumn("fold", (seeded_hash("employee_id", "fold", seed) % folds).cast("int"))
                        .withColumn("left", F.when(left_company(), 1).otherwise(0)), "employee_folds")
    sizes = {r.fold: (r.n, r.left) for r in dealt.groupBy("fold").agg(F.count("*").alias("n"), F.sum("left").alias("left")).collect()}
    scored = None
    for fold in sizes:
        rest = [s for f, s in sizes.items() if f != fold]
        if not rest:
            raise ValueError("all employees are in one fold: there is nobody to fit a model on")
        rate = sum(left for _, left in rest) / sum(n for n, _ in rest)
        own = attrition_scores(dealt.where(F.col("fold") == fold), fit_attrition_model(dealt.where(F.col("fold") != fold)))
        own = own.select("employee_id", "fold", "left", "leave_probability", F.lit(rate).alias("base_rate"))
        scored = own if scored is None else scored.unionByName(own)
    return scored


def model_validation(scored: DataFrame) -> DataFrame:
    """How well held-out employees are ranked (auc) and predicted (log-loss, beside that of the mere base rate), per fold."""
    def loss(probability: str):
        return F.avg(-F.log(F.when(F.col("left") == 1, F.col(probability)).otherwise(1 - F.col(probability))))

    per = scored.groupBy("fold").agg(F.count("*").alias("employees"), F.sum("left").alias("leavers"),
                                     loss("leave_probability").alias("log_loss"), loss("base_rate").alias("baseline_log_loss"))
    return per.join(ranking_quality(scored, "leave_probability", "left", "fold"), "fold").select(
        "fold", "employees", "leavers", "auc", "log_loss", "baseline_log_loss")


def feature_zscores(cleaned: DataFrame) -> DataFrame:
    """employee_id and the population z-score of each model feature."""
    return standardize(with_overtime_flag(cleaned), MODEL_FEATURES, prefix="z_", keep=["employee_id"])


def attrition_rate_profiles(cleaned: DataFrame) -> DataFrame:
    """Attrition rate per level of overtime, job satisfaction and department, beside the overall rate."""
    return rate_by(cleaned, PROFILE_VARIABLES, left_company(),
                   level_text={"job_satisfaction": shortest_decimal_text("job_satisfaction")},
                   count_name="employees", rate_name="attrition_rate", overall_name="overall_rate")


def department_attrition_crosstab(cleaned: DataFrame) -> DataFrame:
    return crosstab(cleaned, "department", "attrition", "employees")


def employee_correlations(cleaned: DataFrame) -> DataFrame:
    return correlation_matrix(cleaned, CORRELATED)


def employee_risk_score(employees: DataFrame) -> DataFrame:
    """Rule-based attrition risk per raw row, rescaled onto a 5%-60% probability."""
    median = exact_quantiles(employees, "monthly_income", [0.5], names=["__median_income"])
    joined = employees.crossJoin(F.broadcast(median))
    c = F.col
    risk = rule_score([
        (1.3, c("job_satisfaction") <= 2), (1.0, c("work_life_balance") <= 2), (1.1, c("overtime") == "Yes"),
        (0.9, c("years_since_last_promotion") >= 5), (0.6, c("distance_from_home_km") >= 20),
        (0.8, c("monthly_income") < F.lit(0.7) * c("__median_income")), (0.7, c("years_at_company") <= 1),
        (-0.5, c("job_level") >= 4),
    ])
    scored = joined.select("employee_id", risk.alias("risk"))
    return rescale_min_max(scored, "risk", 0.05, 0.60, scaled_col="probability")


def driver_findings(cleaned: DataFrame, chi: DataFrame, welch: DataFrame, drivers: DataFrame) -> DataFrame:
    """Findings table: overall rate and size, significant tests, and the three strongest drivers."""
    overall = cleaned.agg(F.avg(F.when(left_company(), F.lit(1.0)).otherwise(F.lit(0.0))).alias("rate"),
                          F.count(F.lit(1)).cast("double").alias("n"))
    head = overall.select(F.inline(F.array(
        F.struct(F.lit("overall").alias("section"), F.lit("attrition_rate").alias("item"),
                 F.col("rate").alias("value"), F.lit(None).cast("string").alias("detail")),
        F.struct(F.lit("overall").alias("section"), F.lit("employees").alias("item"),
                 F.col("n").alias("value"), F.lit(None).cast("string").alias("detail")))))
    tests = chi.where("significant").select(F.lit("chi_square").alias("section"), F.col("variable").alias("item"),
                                            F.col("p_value").alias("value"), F.lit(None).cast("string").alias("detail"))
    tt = welch.where("significant").select(F.lit("welch").alias("section"), F.col("variable").alias("item"),
                                           F.col("p_value").alias("value"), F.lit(None).cast("string").alias("detail"))
    top = drivers.where(F.col("rank") <= 3).select(F.lit("logistic").alias("section"), F.col("feature").alias("item"),
                                                   F.col("coefficient").alias("value"), F.col("direction").alias("detail"))
    return head.unionByName(tests).unionByName(tt).unionByName(top)


def attrition_report(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The whole attrition job; writes the cleaning log, tests, drivers and findings below ``out``."""
    with stage_scope(spark, "attrition_report"):
        out = out or run_folder(spark, "attrition_report")
        roster = clean_employees(read_employees(spark, tables_dir))
        write_table(roster.employees, f"{out}/employees_clean")
        write_table(roster.log.coalesce(1), f"{out}/cleaning_log")
        cleaned = spark.read.parquet(f"{out}/employees_clean")
        write_table(attrition_chi_square(cleaned).coalesce(1), f"{out}/chi_square")
        write_table(attrition_welch_tests(cleaned).coalesce(1), f"{out}/t_tests")
        write_table(attrition_logistic_drivers(cleaned).coalesce(1), f"{out}/logistic_drivers")
        findings = driver_findings(cleaned, spark.read.parquet(f"{out}/chi_square"),
                                   spark.read.parquet(f"{out}/t_tests"), spark.read.parquet(f"{out}/logistic_drivers"))
        write_table(findings.coalesce(1), f"{out}/findings")
        return spark.read.parquet(f"{out}/findings")


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_employees(read_employees(spark, tables_dir)).employees


def run_employee_cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the roster; write it and its cleaning log; return the cleaned roster."""
    with stage_scope(spark, "employee_cleaning"):
        out = run_folder(spark, "employee_cleaning")
        roster = clean_employees(read_employees(spark, tables_dir))
        write_table(roster.employees, f"{out}/employees_clean")
        write_table(roster.log.coalesce(1), f"{out}/cleaning_log")
        return spark.read.parquet(f"{out}/employees_clean")


def run_attrition_chi_square(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition_chi_square(_cleaned(spark, tables_dir))


def run_attrition_welch_tests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition_welch_tests(_cleaned(spark, tables_dir))


def run_attrition_logistic_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition_logistic_drivers(_cleaned(spark, tables_dir))


def run_attrition_model_scoring(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Fit the model on all employees, then score those still employed; write the model and the scores below ``out``."""
    with stage_scope(spark, "attrition_model_scoring"):
        out = out or run_folder(spark, "attrition_model_scoring")
        cleaned = materialize(_cleaned(spark, tables_dir), "employees_clean")
        write_table(fit_attrition_model(cleaned).coalesce(1), f"{out}/model")
        employed = cleaned.where(~F.coalesce(left_company(), F.lit(False)))
        scores = attrition_scores(employed, spark.read.parquet(f"{out}/model"))
        write_table(scores.select("employee_id", "department", "leave_probability", "top_driver"), f"{out}/scores")
        return spark.read.parquet(f"{out}/scores")


def run_attrition_model_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write each employee's held-out probability and the validation table below ``out``; return the latter."""
    with stage_scope(spark, "attrition_model_validation"):
        out = out or run_folder(spark, "attrition_model_validation")
        write_table(held_out_scores(_cleaned(spark, tables_dir)), f"{out}/held_out_scores")
        write_table(model_validation(spark.read.parquet(f"{out}/held_out_scores")).coalesce(1), f"{out}/validation")
        return spark.read.parquet(f"{out}/validation")


def run_attrition_driver_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition_report(spark, tables_dir)


def run_attrition_rate_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return attrition_rate_profiles(_cleaned(spark, tables_dir))


def run_employee_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_correlations(_cleaned(spark, tables_dir))


def run_employee_feature_zscores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feature_zscores(_cleaned(spark, tables_dir))


def run_department_attrition_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_attrition_crosstab(_cleaned(spark, tables_dir))


def run_employee_risk_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return employee_risk_score(read_employees(spark, tables_dir))


def run_employee_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_profile(deduplicated_employees(read_employees(spark, tables_dir)))
