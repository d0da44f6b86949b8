"""DataFrame operators used by the report jobs."""

from sitrep.operators.latest import (latest_per_key, latest_rows, first_per_key, distinct_by,
                                     materialize)
from sitrep.operators.grid import (day_span, explode_days, aggregate_on_grid, fill_down, complete,
                                   complete_calendar)
from sitrep.operators.rolling import (rolling, rolling_sum, rolling_mean, cumulative, lag_rows,
                                      growth_ratio, with_growth, compound_growth, attach,
                                      count_changes)
from sitrep.operators.aggregate import (sum0, sum_strict, add_strict, add_zero, with_total_row,
                                        share_of, quantiles_exact, count_by, count_where, bounds,
                                        count_levels, with_group_total, collect_labels,
                                        top_combinations, box_stats, sum_all, headline_figures,
                                        positivity)
from sitrep.operators.joins import (small_side, full_join_null_safe, left_join, with_population,
                                    flag_in, choropleth, assemble, BROADCAST_ROW_LIMIT)
from sitrep.operators.columns import (remove_empty, select_matching, with_columns, across,
                                      expand_struct, clean_values, tag, clean_dates,
                                      option_flags)
from sitrep.operators.filters import in_set, not_in_set, matches, since, vs_global, at_group_max

__all__ = [
    "latest_per_key", "latest_rows", "first_per_key", "distinct_by", "materialize",
    "day_span", "explode_days", "aggregate_on_grid", "fill_down", "complete",
    "complete_calendar",
    "rolling", "rolling_sum", "rolling_mean", "cumulative", "lag_rows", "growth_ratio",
    "with_growth", "compound_growth", "attach", "count_changes",
    
    
    "sum0", "sum_strict", "add_strict", "add_zero", "with_total_row", "share_of",
    "quantiles_exact", "count_by", "count_where", "bounds", "count_levels", "with_group_total",
    "collect_labels", "top_combinations", "box_stats", "sum_all", "headline_figures",
    "positivity",
    "small_side", "full_join_null_safe", "left_join", "with_population", "flag_in", "choropleth",
    "assemble", "BROADCAST_ROW_LIMIT",
    "remove_empty", "select_matching", "with_columns", "across", "expand_struct", "clean_values",
    "tag", "clean_dates", "option_flags",
    "in_set", "not_in_set", "matches", "since", "vs_global", "at_group_max",
    
]
