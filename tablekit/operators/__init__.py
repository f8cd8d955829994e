"""Relational, profiling, distribution, feature and UDF operators."""

from tablekit.operators.distribution import (
    approx_quantiles,
    exact_quantiles,
    exact_quantiles_of_columns,
    histogram,
    per_batch_histogram,
    quantile_cuts,
    quantile_row,
    quantiles,
)
from tablekit.operators.features import (
    band_counts,
    binarize,
    convert_units,
    flag_outliers,
    iqr_bounds,
    quantile_rank,
    reverse_score,
    standardize,
    threshold_index,
)
from tablekit.operators.profile import (
    conditional_aggregate,
    count_distinct,
    distinct_profile,
    distinct_values,
    group_aggregate,
    group_count,
    grouped_stats,
    null_profile,
    row_count,
    summary_stats,
)
from tablekit.operators.relational import (
    derive_columns,
    drop_columns,
    drop_nulls,
    exclude_sentinel,
    fill_nulls,
    filter_compare,
    filter_date_range,
    filter_equals,
    filter_null,
    filter_year,
    impute_constant,
    inner_join,
    left_join,
    range_join,
    rename_columns,
    replace_sentinel,
    select_columns,
    sort_rows,
    top_k,
    with_band_label,
)
from tablekit.operators.udfs import apply_multi, apply_scalar, map_batches

__all__ = [
    "apply_multi", "apply_scalar", "approx_quantiles", "band_counts", "binarize",
    "conditional_aggregate", "convert_units", "count_distinct", "derive_columns",
    "distinct_profile", "distinct_values", "drop_columns", "drop_nulls",
    "exact_quantiles", "exact_quantiles_of_columns", "exclude_sentinel", "fill_nulls", "filter_compare",
    "filter_date_range", "filter_equals", "filter_null", "filter_year",
    "flag_outliers", "group_aggregate", "group_count", "grouped_stats", "histogram",
    "impute_constant", "inner_join", "iqr_bounds", "left_join", "map_batches",
    "null_profile", "per_batch_histogram", "quantile_cuts", "quantile_rank",
    "quantile_row", "quantiles", "range_join", "rename_columns", "replace_sentinel",
    "reverse_score", "row_count", "select_columns", "sort_rows", "standardize",
    "with_band_label",
    "summary_stats", "threshold_index", "top_k",
]
