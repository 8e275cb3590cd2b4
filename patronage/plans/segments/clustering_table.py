"""Build the numeric feature table for clustering from raw customer records."""

from pyspark.sql import DataFrame, SparkSession

from patronage.operators.cleaning import (
    find_low_null_columns,
    fill_nulls,
    fit_fill_values,
)
from patronage.operators.columns import (
    existing_columns,
    restore_column_names,
    unpivot_columns,
    text_columns,
)
from patronage.operators.encoding import (
    fit_indicators,
    ordinal_encode,
    position_encode,
    with_indicators,
)
from patronage.operators.keys import restrict_to_keys
from patronage.operators.scaling import fit_scaler_params, standardize
from patronage.plans.customers import KEY, LABEL, deduplicate_customers
from patronage.plans.job import JobResult, finalize_job
from patronage.plans.segments.scores import ORDINAL_SCALES, with_scores
from patronage.session import concurrent_map, run_concurrently
from patronage.sources.schemas import CUSTOMER_MEASURES, widen_integers_to_double
from patronage.sources.tables import read_table, table_path, write_table
from patronage.sources.workspace import materialize, new_scratch_path

# Features with a null fraction at or above this threshold are dropped.
SPARSE_NULL_THRESHOLD = 0.4

# Unordered categorical columns, which must not be treated as numeric features.
NOMINAL_COLUMNS = (
    "contract_type",
    "legal_entity_type",
    "hq_vs_billing",
    "csm_assigned",
    "onboarding_completed",
    "qbr_completed_last_6m",
)


def read_population(spark: SparkSession, customers: str, scored: str) -> DataFrame:
    """Read the measures of the customers present in ``scored``, deduplicated to the first record per customer."""
    schema = {"row_no": "bigint", KEY: "bigint"} | widen_integers_to_double(
        CUSTOMER_MEASURES
    )
    records = read_table(spark, customers, schema, required=["row_no", KEY])
    scored_ids = read_table(spark, scored, {KEY: "bigint"}, required=[KEY])
    return restrict_to_keys(
        deduplicate_customers(records, *existing_columns(records, CUSTOMER_MEASURES)),
        scored_ids,
        KEY,
    )


def population_paths(data_dir: str) -> tuple[str, str]:
    """Return the paths of the customer table and the usage table, which identifies the scored customers."""
    return table_path(data_dir, "fact_customers"), table_path(
        data_dir, "fact_usage_monthly"
    )


def cleaned_features(population: DataFrame) -> DataFrame:
    """Drop sparse features, impute nulls and encode string columns, returning one numeric row per customer."""
    population = materialize(population)
    features = find_low_null_columns(
        population,
        [name for name in population.columns if name != KEY],
        SPARSE_NULL_THRESHOLD,
    )
    imputed = fill_nulls(
        population.select(KEY, *features), fit_fill_values(population, features)
    )
    ordinal_encoded = ordinal_encode(imputed, ORDINAL_SCALES)
    encoded = position_encode(ordinal_encoded, text_columns(ordinal_encoded))
    return encoded.selectExpr(KEY, *(f"double({name}) AS {name}" for name in features))


def build_feature_stages(population: DataFrame) -> dict[str, DataFrame]:
    """Build the ``engineered`` (with scores), ``encoded`` (one-hot) and ``scaled`` (standardized) feature tables.

    Indicator columns and the customer ID are never scaled.
    """
    engineered = with_scores(cleaned_features(population))
    nominal_columns = existing_columns(engineered, [LABEL, *NOMINAL_COLUMNS])
    numeric_columns = [
        name for name in engineered.columns if name not in (KEY, *nominal_columns)
    ]
    imputed = engineered.fillna(0.0, numeric_columns)
    indicators, scaler_params = run_concurrently(
        population.sparkSession,
        lambda: fit_indicators(imputed, nominal_columns, "double"),
        lambda: fit_scaler_params(imputed, numeric_columns),
    )
    encoded = with_indicators(imputed, indicators).drop(*nominal_columns)
    return {
        "engineered": engineered,
        "encoded": encoded,
        "scaled": standardize(encoded, scaler_params),
    }


def _unpivot_features(df: DataFrame) -> DataFrame:
    features = [name for name in df.columns if name != KEY]
    return restore_column_names(
        unpivot_columns(df, features, "double", keep=[KEY]), features, "feature"
    )


def run_segment_cleaning(
    spark: SparkSession, customers: str, scored: str, output: str
) -> JobResult:
    """Write one imputed, numerically encoded record per scored customer to ``cleaned``."""
    cleaned = write_table(
        cleaned_features(read_population(spark, customers, scored)), f"{output}/cleaned"
    )
    return finalize_job(cleaned.table, output, cleaned=cleaned.shape)


def run_segment_features(
    spark: SparkSession, customers: str, scored: str, output: str
) -> JobResult:
    """Write the scored customers' ``engineered``, ``encoded`` and ``scaled`` tables. Clustering uses ``scaled``."""
    stages = build_feature_stages(read_population(spark, customers, scored))
    write_results = concurrent_map(
        spark, lambda stage: write_table(stages[stage], f"{output}/{stage}"), stages
    )
    return finalize_job(
        write_results["scaled"].table,
        output,
        **{stage: result.shape for stage, result in write_results.items()},
    )


def segment_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored customers' imputed and encoded measures from ``run_segment_cleaning``, in long format."""
    return _unpivot_features(
        run_segment_cleaning(
            spark, *population_paths(data_dir), new_scratch_path(spark, "cleaning")
        ).table
    )


def segment_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled clustering features from ``run_segment_features``, in long format."""
    return _unpivot_features(
        run_segment_features(
            spark, *population_paths(data_dir), new_scratch_path(spark, "features")
        ).table
    )
