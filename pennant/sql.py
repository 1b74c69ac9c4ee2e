"""Checking SQL for the jobs, by job name.

Each statement says, in DuckDB SQL over the archive tables registered as
views under their own names, what the job of the same name returns.  The
tests compare every job with its statement.  Jobs whose result cannot be
stated as plain SQL (Unicode normal forms, round-based inference) are checked
against brute-force versions in the tests instead.
"""

from __future__ import annotations

from pennant.operators import areas, asof, clashes, dictionaries, franchises, lookup, profiles, reigns, summaries, teams, \
    titles
from pennant.plans import cleaning, counting, upsert
from pennant.sinks import text as sinks
from pennant.sources import cleaned, finals

QUERY_SQL: dict[str, str] = {
    "season_coverage": profiles.SEASON_COVERAGE_SQL,
    "repeated_deliveries": profiles.REPEATED_DELIVERIES_SQL,
    "conflicting_seasons": profiles.CONFLICTING_SEASONS_SQL,
    "latest_finals": profiles.LATEST_FINALS_SQL,
    "field_count_profile": profiles.FIELD_COUNT_PROFILE_SQL,
    "upsert_cleaned_finals": upsert.UPSERT_CLEANED_FINALS_SQL,
    "finals_appearances": teams.FINALS_APPEARANCES_SQL,
    "matchup_counts": teams.MATCHUP_COUNTS_SQL,
    "mvp_awards": teams.MVP_AWARDS_SQL,
    "titles_by_competition": teams.TITLES_BY_COMPETITION_SQL,
    "unlisted_champions": teams.UNLISTED_CHAMPIONS_SQL,
    "titles_per_decade": teams.TITLES_PER_DECADE_SQL,
    "approx_distinct_champions_by_area": teams.DISTINCT_CHAMPIONS_BY_AREA_SQL,
    "title_streaks": teams.TITLE_STREAKS_SQL,
    "route_summary": counting.ROUTE_SUMMARY_SQL,
    "clean_finals_quarantined": cleaning.CLEAN_FINALS_QUARANTINED_SQL,
    "titles_by_area": counting.TITLES_BY_AREA_SQL,
    "titles_to_named_files": counting.TITLES_TO_NAMED_FILES_SQL,
    "titles_since": counting.TITLES_SINCE_SQL,
    "titles_since_to_named_files": counting.TITLES_SINCE_TO_NAMED_FILES_SQL,
    "clean_and_count_titles": counting.CLEAN_AND_COUNT_TITLES_SQL,
    "clean_and_count_since": counting.CLEAN_AND_COUNT_SINCE_SQL,
    "clean_and_count_to_named_files": counting.CLEAN_AND_COUNT_TO_NAMED_FILES_SQL,
    "read_finals": finals.READ_FINALS_SQL,
    "read_cleaned": cleaned.READ_CLEANED_SQL,
    "validate_final_lines": finals.VALIDATE_FINAL_LINES_SQL,
    "filter_since": titles.FILTER_SINCE_SQL,
    "canonicalize_names": lookup.CANONICALIZE_NAMES_SQL,
    "tag_area": lookup.TAG_AREA_SQL,
    "count_titles": titles.COUNT_TITLES_SQL,
    "route_by_area": titles.ROUTE_BY_AREA_SQL,
    "sort_within_route": titles.SORT_WITHIN_ROUTE_SQL,
    "write_cleaned": sinks.WRITE_CLEANED_SQL,
    "write_partitioned": sinks.WRITE_PARTITIONED_SQL,
    "write_named": sinks.WRITE_NAMED_SQL,
    "current_aliases": dictionaries.CURRENT_ALIASES_SQL,
    "alias_conflicts": dictionaries.ALIAS_CONFLICTS_SQL,
    "dedupe_areas": dictionaries.DEDUPE_AREAS_SQL,
    "alias_chains": dictionaries.ALIAS_CHAINS_SQL,
    "alias_usage": dictionaries.ALIAS_USAGE_SQL,
    "resolve_alias_chains": dictionaries.RESOLVE_ALIAS_CHAINS_SQL,
    "franchise_names": franchises.FRANCHISE_NAMES_SQL,
    "title_record_holders": reigns.TITLE_RECORD_HOLDERS_SQL,
    "names_as_delivered": asof.NAMES_AS_DELIVERED_SQL,
    "clashing_finals": clashes.CLASHING_FINALS_SQL,
    "titles_rollup": summaries.TITLES_ROLLUP_SQL,
    "same_area_finals": areas.SAME_AREA_FINALS_SQL,
    "stream_clean_finals": cleaning.CLEAN_FINALS_QUARANTINED_SQL,
    "stream_upsert_cleaned": upsert.UPSERT_CLEANED_FINALS_SQL,
    "stream_titles_by_area": counting.STREAM_TITLES_BY_AREA_SQL,
    "stream_titles_since": counting.STREAM_TITLES_SINCE_SQL,
}
