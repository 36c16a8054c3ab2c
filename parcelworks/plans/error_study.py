"""Error analysis of the price estimates: hypothesis tests and charts of log error on the training set."""

from __future__ import annotations

from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, when

from parcelworks.functions.sqltext import as_double
from parcelworks.functions.tails import ALTERNATIVES
from parcelworks.models.clusters import fit_clusters
from parcelworks.operators.charts import (
    ColumnBounds,
    compute_category_distribution,
    group_by_grid_cell,
    compute_pair_density,
)
from parcelworks.operators.correlation import rank_by_correlation
from parcelworks.operators.outliers import trim_tails
from parcelworks.operators.rank_tests import COMPARISONS, RankedTarget, mann_whitney
from parcelworks.operators.scaling import fit_standard
from parcelworks.operators.splits import (
    SPLIT_COLUMN,
    TRAIN,
    exact_split,
    separate_splits,
)
from parcelworks.operators.t_tests import group_t_tests
from parcelworks.plans.acquisition import AcquisitionOptions
from parcelworks.plans.analysis_sets import (
    get_measure_columns,
    read_splits,
    scale_sets,
    split_analysis_sets,
)
from parcelworks.plans.preparation import wrangle_properties
from parcelworks.plans.rules import HOME_FLAGS, STUDY_YEAR, TAIL_STAGES
from parcelworks.plans.tables import AREA, LOG_ERROR, PARCEL, VALUE, ZIP
from parcelworks.session import run_concurrently
from parcelworks.sources.literal import create_local_df
from parcelworks.sources.scratch import get_path_or_scratch, scratch_scope
from parcelworks.sources.stored import keep_measured

# Measures that may be correlated with log error, and the cooling types to compare.
CANDIDATE_ERROR_DRIVERS = (VALUE, "yearbuilt", AREA)
COMPARED_COOLING_TYPES = ("None", "Central", "Yes", "Wall Unit")

# Homes are clustered by location, age and size.
CLUSTER_MEASURES = ("latitude", "longitude", "age", AREA)

# Coordinates are in millionths of a degree, and a grid cell is a hundredth of a degree wide.
CELLS_PER_DEGREE = 100
CELL_SIZE = 1_000_000 // CELLS_PER_DEGREE

_COOLING_COLUMN = "airconditioningdesc"


def logerror_hypothesis_tests(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Test whether log error differs by county or cooling type, or correlates with value, year built or area."""
    columns = ["county", _COOLING_COLUMN, *CANDIDATE_ERROR_DRIVERS]
    return hypothesis_tests(read_splits(spark, source_dir, columns, **origin).train)


def logerror_flag_tests(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Test whether log error in old homes, or in homes with a garage, differs from that of other homes."""
    train = read_splits(spark, source_dir, HOME_FLAGS, **origin).train
    return mann_whitney(train, LOG_ERROR, HOME_FLAGS, COMPARISONS, ALTERNATIVES)


def zip_logerror_t_tests(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Test the mean log error of each ZIP code against the overall mean."""
    return zip_t_tests(read_splits(spark, source_dir, [ZIP], **origin).train)


@scratch_scope()
def correlation_ranking(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """For each numeric or flag column, rank all such columns by their correlation with it."""
    return ranked_correlations(read_splits(spark, source_dir, **origin).train)


def logerror_location_map(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Compute the mean and maximum absolute log error on a latitude/longitude grid."""
    return location_map(
        read_splits(spark, source_dir, ["latitude", "longitude"], **origin).train
    )


def logerror_pair_density(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Compute 2D histograms of log error against value, year built and area."""
    return error_densities(
        read_splits(spark, source_dir, CANDIDATE_ERROR_DRIVERS, **origin).train
    )


def logerror_by_air_conditioning(
    spark: SparkSession, source_dir: str, **origin: Unpack[AcquisitionOptions]
) -> DataFrame:
    """Compute the distribution of log error for each cooling type."""
    return errors_by_cooling(
        read_splits(spark, source_dir, [_COOLING_COLUMN], **origin).train
    )


def cluster_homes(
    spark: SparkSession,
    source_dir: str,
    k: int = 8,
    **origin: Unpack[AcquisitionOptions],
) -> DataFrame:
    """Assign each home to one of ``k`` clusters, with a t-test of that cluster's mean log error.

    The scaler, centroids and t-tests are all computed from the training set only.
    """
    split_df = split_analysis_sets(
        spark, source_dir, [PARCEL, *CLUSTER_MEASURES], **origin
    )
    scaled_df = fit_standard(
        separate_splits(split_df).train, CLUSTER_MEASURES
    ).transform(split_df, suffix="")
    homes = fit_clusters(separate_splits(scaled_df).train, CLUSTER_MEASURES, k).assign(
        scaled_df
    )
    # There is one test per cluster, so no more than k rows are broadcast.
    test_results = group_t_tests(separate_splits(homes).train, "cluster", LOG_ERROR)
    return homes.join(broadcast(test_results), "cluster").selectExpr(
        PARCEL,
        SPLIT_COLUMN,
        "cluster",
        "centre",
        "mean AS le_mean",
        "t_test_t",
        "t_test_p",
    )


def run_logerror_study(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
    year: int = STUDY_YEAR,
) -> DataFrame:
    """Write all study tables under ``output_dir`` and return their row and column counts.

    Each table is built from stored upstream tables, so all share the same extract and split.
    Rerunning with the same output directory reuses completed tables and builds the rest.
    """
    output_path = get_path_or_scratch(spark, output_dir)
    get_or_build = partial(keep_measured, spark, output_path)
    homes = get_or_build(
        "wrangle_properties",
        wrangle_properties,
        spark,
        source_dir,
        extract_dir or f"{output_path}/extract",
        year,
    )
    splits = get_or_build(
        "split_analysis_sets",
        lambda: exact_split(trim_tails(homes.table, TAIL_STAGES), PARCEL),
        totals={
            name: _train_bounds_sql(name)
            for name in (LOG_ERROR, *CANDIDATE_ERROR_DRIVERS)
        },
    )
    train = separate_splits(splits.table).train
    steps = {
        "standardize_analysis_sets": (scale_sets, splits.table, fit_standard),
        "logerror_hypothesis_tests": (hypothesis_tests, train),
        "logerror_location_map": (location_map, train),
        "logerror_pair_density": (error_densities, train, splits.totals),
        "logerror_by_air_conditioning": (errors_by_cooling, train, splits.totals),
        "zip_logerror_t_tests": (zip_t_tests, train),
        "correlation_ranking": (ranked_correlations, train),
    }
    tables = dict(
        zip(
            steps,
            run_concurrently(
                spark,
                [partial(get_or_build, name, *step) for name, step in steps.items()],
            ),
        )
    )
    tables |= {"wrangle_properties": homes, "split_analysis_sets": splits}
    sizes = [
        (name, stored.rows, len(stored.table.columns))
        for name, stored in tables.items()
    ]
    return create_local_df(
        spark, sorted(sizes), "table_name string, num_rows bigint, num_columns int"
    )


def hypothesis_tests(train: DataFrame) -> DataFrame:
    """Run Kruskal-Wallis tests for county and cooling type, and Spearman tests for the candidate error drivers."""
    cooling_type = when(
        col(_COOLING_COLUMN).isin(*COMPARED_COOLING_TYPES), col(_COOLING_COLUMN)
    )
    group_columns = ["county", _COOLING_COLUMN]
    ranked = RankedTarget(
        train.withColumn(_COOLING_COLUMN, cooling_type),
        LOG_ERROR,
        [*group_columns, *CANDIDATE_ERROR_DRIVERS],
    )
    kruskal_results = ranked.kruskal_wallis(group_columns).selectExpr(
        "group_column AS variable",
        "'kruskal' AS test_name",
        "n",
        "IF(n > 2, h_statistic, NULL) AS statistic",
        "IF(n > 2, p_value, NULL) AS p_value",
    )
    spearman_results = ranked.spearman(CANDIDATE_ERROR_DRIVERS).selectExpr(
        "variable", "'spearman' AS test_name", "n", "r AS statistic", "p_value"
    )
    return kruskal_results.unionByName(spearman_results)


def zip_t_tests(train: DataFrame) -> DataFrame:
    """Run a t-test of log error for each ZIP code."""
    renames = {ZIP: "zipcode", "n": "zip_count", "mean": "le_mean"}
    return group_t_tests(train, ZIP, LOG_ERROR).withColumnsRenamed(renames)


def ranked_correlations(train: DataFrame) -> DataFrame:
    """Compute pairwise correlations of all numeric and flag columns, ranked per column."""
    return rank_by_correlation(train, get_measure_columns(train))


def location_map(train: DataFrame) -> DataFrame:
    """Aggregate absolute log error per grid cell; ``lat`` and ``lon`` are the cell's south-west corner."""
    return group_by_grid_cell(train, "latitude", "longitude", CELL_SIZE).agg(
        expr(f"lat_cell / {CELLS_PER_DEGREE} AS lat"),
        expr(f"lon_cell / {CELLS_PER_DEGREE} AS lon"),
        expr("count(*) AS num_homes"),
        expr(f"avg(abs({LOG_ERROR})) AS mean_abs_logerror"),
        expr(f"max(abs({LOG_ERROR})) AS max_abs_logerror"),
    )


def error_densities(train: DataFrame, ends: ColumnBounds | None = None) -> DataFrame:
    """Count homes in 2D bins of log error against each candidate error driver."""
    renames = {"target_bin": "logerror_bin", "num_rows": "num_homes"}
    return compute_pair_density(
        train, LOG_ERROR, CANDIDATE_ERROR_DRIVERS, ends=ends
    ).withColumnsRenamed(renames)


def errors_by_cooling(train: DataFrame, ends: ColumnBounds | None = None) -> DataFrame:
    """Count homes by cooling type and log error bin."""
    renames = {"bin": "logerror_bin", "num_rows": "num_homes"}
    return compute_category_distribution(
        train, _COOLING_COLUMN, LOG_ERROR, ends=ends
    ).withColumnsRenamed(renames)


def _train_bounds_sql(column: str) -> str:
    """Build SQL for a column's minimum and maximum over the training rows of a split table."""
    train_value = f"IF({SPLIT_COLUMN} = '{TRAIN}', {as_double(column)}, NULL)"
    return f"struct(min({train_value}), max({train_value}))"
