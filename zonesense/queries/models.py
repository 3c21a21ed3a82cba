"""Model queries: predictors, coefficients, diagnostic tests, accuracy metrics and estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonesense.cluster.checkpoints import materialize, allocate_work_folder
from zonesense.cluster.concurrency import run_concurrently
from zonesense.cluster.frames import create_small_dataframe
from zonesense.columns import STANDARD_COLUMNS, TARGET_COLUMN
from zonesense.graph.autocorrelation import global_morans_i
from zonesense.models import (
    diagnostics,
    evaluation,
    intervals,
    prediction,
    predictors,
    preprocessing,
    reports,
)
from zonesense.models.predictors import PREDICTORS, attach_target
from zonesense.models.preprocessing import Preprocessing
from zonesense.models.regression import MODEL_KINDS
from zonesense.models.saved import PREPROCESSING_FILE, SavedModel
from zonesense.period import Period
from zonesense.plans.stages import period_folder
from zonesense.plans.study import STUDY_PERIOD, Study
from zonesense.plans.updating import PERIOD_ESTIMATES, PeriodInputs, estimate_period
from zonesense.sources.tables import write_csv

TARGETING_PERCENTS = (10, 25, 40)


def model_table(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the 43 predictors and the census index per zone, with skewed predictors log-transformed."""
    study = Study(spark, folder, period).keep("zone_features", "census_index")
    predictors_df = predictors.predictor_table(
        study.zone_features, study.table("satellite_features")
    )
    return attach_target(predictors_df, study.census_index)


def predictor_profile(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Profile each predictor before and after the log transform, reporting skewness and the number of values lost."""
    study = Study(spark, folder, period)
    return predictors.predictor_profile(
        study.zone_features, study.table("satellite_features")
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible 80/20 train/test split of the zones, stratified by province."""
    return Study(spark, folder).split


def near_zero_variance(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Flag predictors with zero or near-zero variance in the training set."""
    variance_checks = preprocessing.near_zero_variance(
        Study(spark, folder, period).predictors.filter("is_train"), PREDICTORS
    )
    return create_small_dataframe(
        spark, variance_checks, preprocessing.VARIANCE_CHECK_SCHEMA
    )


def predictor_correlations(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute pairwise correlations among the predictors and the target on the training set."""
    study = Study(spark, folder, period).keep("predictors", "census_index")
    train_df = attach_target(study.predictors.filter("is_train"), study.census_index)
    return preprocessing.correlation_table(train_df, [*PREDICTORS, TARGET_COLUMN])


def correlation_filter(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report which predictors are dropped for high correlation and which are retained in their place."""
    study = Study(spark, folder, period).keep("predictors")
    correlation_checks, _ = preprocessing.screen_predictors(
        study.predictors.filter("is_train"), PREDICTORS
    )
    return create_small_dataframe(
        spark, correlation_checks, preprocessing.CORRELATION_CHECK_SCHEMA
    )


def predictor_scaling(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Report the saved centring and scaling parameters of the retained predictors and their drift on the test set."""
    study = Study(spark, folder, period)
    path = f"{allocate_work_folder(spark, 'scaling')}/{PREPROCESSING_FILE}"
    study.preprocessing.save(spark, path)
    return Preprocessing.load(spark, path).drift_report(
        study.predictors.filter("NOT is_train")
    )


def fit_ols(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit the ordinary least squares (OLS) model and return its coefficients."""
    return _fit_coefficient_table(Study(spark, folder, period), "ols")


def fit_slx(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit the SLX model, which adds spatially lagged predictors, and return its coefficients."""
    return _fit_coefficient_table(Study(spark, folder, period), "slx")


def fit_sem(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit the spatial error model (SEM), which has spatially correlated errors, and return coefficients and lambda."""
    return _fit_coefficient_table(Study(spark, folder, period), "sem")


def fit_sdem(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit the spatial Durbin error model (SDEM: SEM with lagged predictors) and return coefficients and lambda."""
    return _fit_coefficient_table(Study(spark, folder, period), "sdem")


def sdem_impacts(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the direct and indirect (spillover) impact of each predictor in the SDEM."""
    return diagnostics.impacts(spark, Study(spark, folder, period).fit("sdem"))


def lm_tests(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Run five Lagrange multiplier tests for spatial dependence in the OLS residuals."""
    return diagnostics.lm_tests(Study(spark, folder, period).regression(["ols", "slx"]))


def lr_tests(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Run likelihood ratio tests of the SDEM against each of its three nested models."""
    *nested_models, full_model = map(
        Study(spark, folder, period).regression().fit, MODEL_KINDS
    )
    return diagnostics.lr_tests(spark, full_model, nested_models)


def breusch_pagan(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Run the Breusch-Pagan test for heteroskedasticity in the SDEM errors."""
    regression = Study(spark, folder, period).regression(["sdem"], keep_design=True)
    return diagnostics.breusch_pagan(regression, regression.fit("sdem"))


def model_fit_statistics(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the error variance, likelihood, AIC, pseudo R-squared and residual quartiles of the four models."""
    regression = Study(spark, folder, period).regression(keep_design=True)
    return diagnostics.fit_statistics(
        regression, [regression.fit(kind) for kind in MODEL_KINDS]
    )


def residual_morans_i(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute global Moran's I of each model's residuals, which is near zero for a well-specified model."""
    study = Study(spark, folder, period)
    regression = study.regression(keep_design=True)
    residuals_df = materialize(
        diagnostics.residuals(
            regression, [regression.fit(kind) for kind in MODEL_KINDS]
        )
    )
    return global_morans_i(residuals_df, study.graph, MODEL_KINDS).withColumnRenamed(
        "variable", "model"
    )


def holdout_accuracy(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Evaluate the four models on the test set."""
    study = Study(spark, folder, period)
    regression = study.regression()
    return evaluation.holdout_accuracy(
        study.scorable,
        study.graph,
        {kind: regression.fit(kind) for kind in MODEL_KINDS},
    )


def targeting_accuracy(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Measure each model's recall of the lowest-index test zones when its estimates are used to target a programme."""
    study = Study(spark, folder, period)
    regression = study.regression()
    fitted_models = {kind: regression.fit(kind) for kind in MODEL_KINDS}
    return evaluation.targeting_accuracy(
        study.scorable, study.graph, fitted_models, TARGETING_PERCENTS
    )


def feature_block_comparison(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compare the contributions of the mobile and satellite feature blocks to the model."""
    study = Study(spark, folder, period)
    return evaluation.feature_block_comparison(
        study.regression(["sdem"]), study.scorable, study.graph
    )


def province_cross_validation(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Cross-validate by province to test whether the models generalise to a province without census data."""
    study = Study(spark, folder, period).with_graph()
    return evaluation.province_cross_validation(
        study.scorable, study.preprocessing.predictors, study.graph
    )


def score_zones_without_census(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Use the saved model to score zones that have predictors but no census index."""
    study = Study(spark, folder, period)
    saved_model = SavedModel.load(spark, _fit_and_save_model(study))
    return saved_model.unindexed_estimates(
        attach_target(study.predictors, study.census_index), study.edges
    )


def estimate_intervals(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return the standard error and 95% prediction interval for test zones and zones without a census index."""
    study = Study(spark, folder, period)
    model = study.fit("sdem")
    return intervals.prediction_intervals(study.scorable, study.graph, model)


def estimate_next_period(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Fit and save a model on the first half of the period, then use it to score each zone in both halves."""
    first_half, second_half = period.halves()
    study = Study(spark, folder, first_half)
    root = allocate_work_folder(spark, "periods")
    model_path = _fit_and_save_model(study)
    inputs = PeriodInputs(*map(study.path, PeriodInputs._fields))
    # Reuse the predictors computed during fitting to avoid re-reading the first half's records.
    estimates_df = SavedModel.load(spark, model_path).estimates(
        study.predictors, study.edges
    )
    before_df, after_df = run_concurrently(
        spark,
        lambda: write_csv(
            estimates_df,
            period_folder(root, PERIOD_ESTIMATES, first_half.start, first_half.end),
        ),
        lambda: estimate_period(
            spark, model_path, inputs, root, second_half.start, second_half.end
        ),
    )
    return (
        before_df.alias("earlier")
        .join(after_df.alias("later"), "gnd_id")
        .selectExpr(
            "gnd_id",
            "earlier.lambda",
            "earlier.neighbour_count AS neighbours_before",
            "later.neighbour_count AS neighbours_after",
            "earlier.estimate AS estimate_before",
            "later.estimate AS estimate_after",
        )
    )


def predict_with_neighbour_residuals(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Score test zones and zones without a census index, adjusting for the residuals of nearby training zones."""
    study = Study(spark, folder, period)
    model = study.fit("sdem")
    return prediction.best_linear_estimates(study.scorable, study.graph, model)


def complete_index_map(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each zone's census index, imputing missing values with the model estimate or else the neighbour mean."""
    study = Study(spark, folder, period)
    model = study.fit("sdem")
    estimates_df = prediction.unindexed_zone_estimates(
        study.scorable, study.graph, model
    )
    return reports.complete_index_map(
        study.mapped_zones, study.census_index, estimates_df, study.edges
    )


def province_estimates(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Compute the population-weighted mean of the zone estimates per province and overall."""
    study = Study(spark, folder, period)
    estimates_df, lam = _compute_estimates(study)
    return reports.province_estimates(
        estimates_df, study.table("satellite_features"), lam
    )


def lowest_decile_zones(
    spark: SparkSession, folder: str, period: Period = STUDY_PERIOD
) -> DataFrame:
    """Return each province's bottom decile of zones by estimate, flagging agreement with the census."""
    return reports.lowest_decile_zones(
        *_compute_estimates(Study(spark, folder, period))
    )


def _fit_and_save_model(study: Study) -> str:
    """Fit the spatial Durbin error model, save it to a new folder and return the folder's path."""
    model = study.fit("sdem")
    folder = allocate_work_folder(study.spark, "model")
    SavedModel(STANDARD_COLUMNS, study.preprocessing, model).save(study.spark, folder)
    return folder


def _compute_estimates(study: Study) -> tuple[DataFrame, float]:
    model = study.fit("sdem")
    return (
        prediction.map_estimates(
            study.table("zone_polygons"), study.scorable, study.graph, model
        ),
        model.lam,
    )


def _fit_coefficient_table(study: Study, kind: str) -> DataFrame:
    regression = study.regression([kind])
    return diagnostics.coefficient_table(
        study.spark, regression.with_lambda_error(regression.fit(kind))
    )
