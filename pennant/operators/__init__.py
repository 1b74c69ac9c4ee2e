"""DataFrame-to-DataFrame operators over finals and their dictionaries."""

from pennant.operators.dictionaries import (
    alias_chains,
    alias_conflicts,
    alias_usage,
    current_aliases,
    dedupe_areas,
    resolve_alias_chains,
    team_areas,
)
from pennant.operators.lookup import TeamLookup, canonicalize_names, rename_and_tag, tag_area
from pennant.operators.ranking import number_within_groups
from pennant.operators.titles import (
    count_titles,
    count_titles_renamed,
    filter_since,
    route_by_area,
    sort_within_route,
)

__all__ = [
    "TeamLookup",
    "alias_chains",
    "alias_conflicts",
    "alias_usage",
    "canonicalize_names",
    "count_titles",
    "count_titles_renamed",
    "current_aliases",
    "dedupe_areas",
    "filter_since",
    "number_within_groups",
    "rename_and_tag",
    "resolve_alias_chains",
    "route_by_area",
    "sort_within_route",
    "tag_area",
    "team_areas",
]
