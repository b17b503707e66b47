"""Reusable table operators, free of domain column names."""

from supplylens.operators.aggregates import date_bounds, event_milestones, sum_by_key, trailing_daily_rate
from supplylens.operators.calendar import add_calendar_fields, calendar_fields, date_spine
from supplylens.operators.dedup import distinct_rows, keep_first
from supplylens.operators.joins import combine_rollups, enrich, find_coverage_gaps, find_orphans
from supplylens.operators.lookup import MappingRules, map_values, map_values_flagged, map_values_scoped
from supplylens.operators.measures import elapsed_days, guarded_ratio
from supplylens.operators.ranking import rank_desc, sorted_sample, top_n, value_range
from supplylens.operators.sets import exclude_records, union_sources

__all__ = [
    "MappingRules",
    "add_calendar_fields",
    "calendar_fields",
    "combine_rollups",
    "date_bounds",
    "date_spine",
    "distinct_rows",
    "elapsed_days",
    "enrich",
    "event_milestones",
    "exclude_records",
    "find_coverage_gaps",
    "find_orphans",
    "guarded_ratio",
    "keep_first",
    "map_values",
    "map_values_flagged",
    "map_values_scoped",
    "rank_desc",
    "sorted_sample",
    "sum_by_key",
    "top_n",
    "trailing_daily_rate",
    "union_sources",
    "value_range",
]
