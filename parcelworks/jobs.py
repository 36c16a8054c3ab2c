"""Registry of jobs that can be run by name. Each takes a Spark session and the source table directory."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from parcelworks.plans import (
    acquisition,
    analysis_sets,
    audit,
    error_study,
    model_selection,
    orders,
    preparation,
    roll_features,
    roll_models,
    roll_profile,
    sales,
    valuation,
    value_study,
)
from parcelworks.streaming import sales as sale_streams

JOBS: dict[str, Callable[..., DataFrame]] = {
    job.__name__: job
    for job in (
        acquisition.extract_from_database,
        acquisition.cached_extract,
        acquisition.acquire_properties,
        preparation.wrangle_properties,
        preparation.prune_single_unit_properties,
        preparation.pruned_single_unit_table,
        preparation.prepare_properties_keyed,
        analysis_sets.home_outlier_flags,
        analysis_sets.trim_outliers_iqr,
        analysis_sets.quarantine_outlier_homes,
        analysis_sets.trim_outliers_quantile,
        analysis_sets.split_analysis_sets,
        analysis_sets.standardize_analysis_sets,
        analysis_sets.minmax_analysis_sets,
        analysis_sets.robust_analysis_sets,
        analysis_sets.one_hot_encode,
        analysis_sets.one_hot_table,
        error_study.run_logerror_study,
        error_study.logerror_hypothesis_tests,
        error_study.logerror_flag_tests,
        error_study.zip_logerror_t_tests,
        error_study.correlation_ranking,
        error_study.logerror_location_map,
        error_study.logerror_pair_density,
        error_study.logerror_by_air_conditioning,
        error_study.cluster_homes,
        value_study.run_value_study,
        value_study.value_trend_report,
        value_study.value_trend_bands,
        value_study.value_location_report,
        value_study.value_distribution,
        valuation.build_model_table,
        valuation.score_property_roll,
        model_selection.mean_baseline,
        model_selection.model_search,
        model_selection.model_search_glm,
        model_selection.select_best_models,
        model_selection.evaluate_small_models,
        model_selection.evaluate_final_models,
        model_selection.evaluate_holdout,
        model_selection.predicted_vs_actual,
        model_selection.holdout_errors_by_value,
        model_selection.logerror_model_comparison,
        roll_profile.profile_acquired_properties,
        roll_profile.acquired_value_counts,
        roll_profile.acquired_histograms,
        roll_profile.profile_csv_export,
        roll_profile.nulls_by_column,
        roll_profile.nulls_by_row,
        roll_profile.text_value_counts,
        roll_profile.numeric_histograms,
        roll_profile.exact_quantiles,
        roll_profile.approx_quantiles,
        roll_profile.outlier_fences,
        roll_profile.outlier_flags,
        roll_profile.correlation_matrix,
        roll_profile.approx_spearman_matrix,
        roll_features.handle_missing_values,
        roll_features.pruned_roll,
        roll_features.scale_minmax,
        roll_features.scale_robust,
        roll_features.encode_with_fitted_levels,
        roll_features.polynomial_features,
        roll_features.approx_stable_split,
        roll_models.linear_regression,
        roll_models.lasso_regression,
        roll_models.tweedie_regression,
        roll_models.polynomial_regression,
        roll_models.zip_value_trends,
        sales.latest_sales_in_source_order,
        sales.sort_sales_by_error,
        sales.average_ranks,
        sales.spearman_test,
        sales.mann_whitney_test,
        sales.kruskal_test,
        sales.regression_metrics,
        sales.zip_month_error_summary,
        sales.approx_trim_outliers,
        sales.approx_trimmed_sales,
        audit.source_quality_report,
        audit.rejected_parcels,
        audit.compare_trim_methods,
        audit.trim_until_shape_holds,
        orders.latest_order_t_tests,
        sale_streams.stream_extract_sales,
        sale_streams.stream_acquire_properties,
        sale_streams.stream_zip_t_tests,
        sale_streams.stream_outlier_alerts,
        sale_streams.stream_score_sales,
    )
}
