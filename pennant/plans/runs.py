"""Jobs over a folder of archive tables, one function per job.

Every function takes a session and the folder holding ``final_lines``,
``checked_lines``, ``cleaned_lines``, ``championships``, ``aliases`` and ``areas`` as Parquet,
runs one job over the whole tables and returns its result as a DataFrame.
Jobs that write files write them to a new folder under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pennant.operators import areas as area_ops
from pennant.operators import asof, clashes, dictionaries, franchises, profiles, ratings, reigns, reports, summaries, \
    teams, variants
from pennant.operators.lookup import DEFAULT_SINCE, TeamLookup, canonicalize_names, rename_and_tag
from pennant.operators.titles import (
    count_titles_renamed,
    filter_since,
    route_by_area,
    sort_within_route,
)
from pennant.plans import cleaning, counting, upsert
from pennant.session import fresh_folder
from pennant.files import require_new_folder
from pennant.sinks.text import write_cleaned, write_named, write_partitioned
from pennant.sources.cleaned import read_cleaned
from pennant.sources.finals import read_finals, valid_finals, validate_final_lines
from pennant.storage import stored
from pennant.tables import load_table

RECORD_COLUMNS = ("record_id", "competition", "season", "date_range", "champion", "score",
                  "runner_up", "mvp")


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_finals(_t(spark, tables_dir, "final_lines"))


def _cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_cleaned(_t(spark, tables_dir, "cleaned_lines"))


# --- readers and validation -------------------------------------------------

def run_read_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive lines parsed into typed finals rows."""
    return read_finals(_t(spark, tables_dir, "final_lines"))


def run_read_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ragged cleaned lines parsed into year, champion and area."""
    return _cleaned(spark, tables_dir).select("line_id", "src_file", "year", "champion", "area",
                                              "n_fields")


def run_validate_final_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every blank or malformed raw line with its reason."""
    output = fresh_folder(spark, "validate_final_lines")
    require_new_folder(spark, output)
    validate_final_lines(_t(spark, tables_dir, "final_lines")).write.mode("errorifexists") \
        .parquet(output)
    return spark.read.parquet(output)


def run_field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines per field count and how many carry a tag."""
    return profiles.field_count_profile(_t(spark, tables_dir, "cleaned_lines"))


# --- archive profiles -------------------------------------------------------

def run_season_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive file, first and last year, seasons present, missing years and lines held."""
    return profiles.season_coverage(_valid(spark, tables_dir))


def run_season_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stretch of missing seasons of an archive file, however long."""
    return profiles.season_gaps(_valid(spark, tables_dir))


def run_repeated_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive lines delivered more than once at the same place of the same file."""
    return profiles.repeated_deliveries(_t(spark, tables_dir, "final_lines"))


def run_conflicting_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasons of one file recorded in two or more versions, with the last delivered line."""
    return profiles.conflicting_seasons(_valid(spark, tables_dir))


def run_latest_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed row per file and season, the version delivered last."""
    return profiles.latest_finals(_valid(spark, tables_dir))


def run_names_as_delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The team names that each archive line got when it arrived."""
    return asof.names_as_delivered(_valid(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_clashing_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teams that would have had to play several finals at the same time."""
    lines = _t(spark, tables_dir, "final_lines").unionByName(_t(spark, tables_dir, "checked_lines"))
    return clashes.clashing_finals(profiles.latest_finals(valid_finals(lines)), _t(spark, tables_dir, "aliases"))


def run_season_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each season with the period in which it was the valid one."""
    return profiles.season_history(_valid(spark, tables_dir))


# --- dictionaries -----------------------------------------------------------

def run_current_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alias dictionary in force."""
    return dictionaries.current_aliases(_t(spark, tables_dir, "aliases"))


def run_alias_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Old names with two or more targets and the one in force."""
    return dictionaries.alias_conflicts(_t(spark, tables_dir, "aliases"))


def run_dedupe_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One area per team, East winning."""
    return dictionaries.dedupe_areas(_t(spark, tables_dir, "areas"))


def run_alias_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aliases whose target is itself aliased."""
    return dictionaries.alias_chains(_t(spark, tables_dir, "aliases"))


def run_resolve_alias_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every alias chain followed to its end, loops marked."""
    return dictionaries.resolve_alias_chains(_t(spark, tables_dir, "aliases"))


def run_alias_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines each alias renames as champion and as runner-up."""
    return dictionaries.alias_usage(_valid(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_unlisted_champions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champions from 1970 on that no area list contains."""
    return teams.unlisted_champions(_valid(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                    _t(spark, tables_dir, "areas"))


def run_area_list_fixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed teams that untagged champions match but for case, spacing or Unicode form."""
    return reports.area_list_fixes(run_unlisted_champions(spark, tables_dir), _t(spark, tables_dir, "areas"))


def run_same_area_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finals from 1970 on whose two teams are listed in the same area."""
    aliases, areas = _t(spark, tables_dir, "aliases"), _t(spark, tables_dir, "areas")
    return area_ops.same_area_finals(_valid(spark, tables_dir), aliases, areas,
                                     lookup=TeamLookup.store(aliases, areas))


def run_propagate_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas inferred round by round for unlisted teams from their opponents."""
    return area_ops.propagate_areas(_t(spark, tables_dir, "championships"),
                                    _t(spark, tables_dir, "aliases"),
                                    _t(spark, tables_dir, "areas"))


def run_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names that differ only in case, spacing or Unicode form."""
    valid = _valid(spark, tables_dir)
    aliases = _t(spark, tables_dir, "aliases")
    names = variants.distinct_names(
        variants.names_of(valid, "champion", "runner_up"),
        variants.names_of(aliases, "old_name", "new_name"),
        variants.names_of(_t(spark, tables_dir, "areas"), "team"),
    )
    return variants.name_variants(names)


def run_near_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normal forms one edit apart, found through deletion keys without comparing all pairs."""
    valid = _valid(spark, tables_dir)
    names = variants.distinct_names(variants.names_of(valid, "champion", "runner_up"))
    return variants.near_name_variants(names)


# --- typed records ----------------------------------------------------------

def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _t(spark, tables_dir, "championships")


def run_filter_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records from the cut-off season on."""
    return filter_since(_records(spark, tables_dir), DEFAULT_SINCE)


def run_canonicalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Champion and runner-up renamed one hop by the aliases in force."""
    aliases = _t(spark, tables_dir, "aliases")
    return canonicalize_names(_records(spark, tables_dir), aliases,
                              lookup=TeamLookup.store(aliases, None))


def _tagged_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    aliases, areas = _t(spark, tables_dir, "aliases"), _t(spark, tables_dir, "areas")
    return rename_and_tag(_records(spark, tables_dir), aliases, areas, season_col="season",
                          lookup=TeamLookup.store(aliases, areas))


def run_tag_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed champions tagged East or West from the cut-off season on."""
    return _tagged_records(spark, tables_dir).select(*RECORD_COLUMNS, "area")


def run_count_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per renamed champion and area, counted on raw names before renaming."""
    return count_titles_renamed(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                _t(spark, tables_dir, "areas"))


def run_route_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The output route of each title count."""
    return route_by_area(run_count_titles(spark, tables_dir))


def run_sort_within_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte-order positions of the title counts within each route."""
    return sort_within_route(run_route_by_area(spark, tables_dir)).select(
        "champion", "area", "titles", "route", "key_text", "pos")


def run_write_cleaned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renamed and tagged records written as cleaned text, failing on unsafe values."""
    return write_cleaned(_tagged_records(spark, tables_dir), fresh_folder(spark, "write_cleaned"))


def run_write_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title counts written as one numbered output per route."""
    return write_partitioned(run_sort_within_route(spark, tables_dir),
                             fresh_folder(spark, "write_partitioned"))


def run_write_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title counts written to the three named area files."""
    return write_named(run_sort_within_route(spark, tables_dir),
                       fresh_folder(spark, "write_named"))


def run_finals_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles, finals lost and appearances per renamed team."""
    return teams.finals_appearances(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_matchup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Finals per renamed champion and runner-up pair with first and last season."""
    return teams.matchup_counts(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_mvp_awards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Awards and distinct competitions per MVP text."""
    return teams.mvp_awards(_records(spark, tables_dir))


def run_titles_by_competition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per competition, renamed champion and area."""
    return teams.titles_by_competition(_records(spark, tables_dir),
                                       _t(spark, tables_dir, "aliases"),
                                       _t(spark, tables_dir, "areas"))


def run_title_leaders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten teams with the most titles in each area, level ones included."""
    records = teams.distinct_records(_records(spark, tables_dir).select("record_id", "season", "champion"))
    return teams.title_leaders(count_titles_renamed(records, _t(spark, tables_dir, "aliases"),
                                                    _t(spark, tables_dir, "areas")))


def run_titles_per_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per renamed team and decade, each record once, to follow dynasties across renames."""
    return teams.titles_per_decade(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_titles_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles and different champions by area, competition and decade, with subtotals."""
    return summaries.titles_rollup(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                   _t(spark, tables_dir, "areas"))


def run_champion_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated different champions of each season, and of it and all later ones."""
    sketches = summaries.champion_sketches(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))
    return summaries.champions_since(stored(sketches, "champion_sketches"))


def run_franchise_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every team name with its seasons and titles, and the titles of its whole franchise."""
    return franchises.franchise_names(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_franchise_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles of each franchise and area from the raw archive, written as numbered route outputs."""
    return counting.franchise_titles_by_area(
        _t(spark, tables_dir, "final_lines"), _t(spark, tables_dir, "aliases"), _t(spark, tables_dir, "areas"),
        fresh_folder(spark, "franchise_titles"))


def run_title_record_holders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which teams held the record for most titles, and from which season to which."""
    return reigns.title_record_holders(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_team_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Strength of each team by whom it beat in finals."""
    return ratings.team_ratings(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_title_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive title seasons per competition and renamed team."""
    return teams.title_streaks(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"))


def run_approx_distinct_champions_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct champions and titles per area, counted exactly from the renamed groups."""
    return teams.approx_distinct_champions_by_area(_records(spark, tables_dir),
                                                   _t(spark, tables_dir, "aliases"),
                                                   _t(spark, tables_dir, "areas"))


# --- reports over dates, dictionaries and sources ---------------------------

def run_title_count_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title counts that differ between a report of the start of 2025 and today's."""
    return reports.title_count_changes(_valid(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                       _t(spark, tables_dir, "areas"))


def run_alias_effect_on_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per team and route before and after renaming."""
    return reports.alias_effect_on_counts(_records(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                          _t(spark, tables_dir, "areas"))


def run_titles_all_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per team and area over all sources, each final once, written per route."""
    folder = F.regexp_replace("src_file", "[^/]*$", "").alias("src_file")
    cleaned = read_cleaned(_t(spark, tables_dir, "cleaned_lines").select(folder, "line").distinct())
    archives = [valid_finals(_t(spark, tables_dir, name)) for name in ("final_lines", "checked_lines")]
    counts = reports.titles_all_sources(archives, cleaned, _records(spark, tables_dir), _t(spark, tables_dir, "aliases"),
                                        _t(spark, tables_dir, "areas")).checkpoint()
    write_partitioned(sort_within_route(counts), fresh_folder(spark, "titles_all_sources"))
    return counts


def run_retag_cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned lines with their area tags brought up to date."""
    return cleaning.retag_cleaned_lines(_t(spark, tables_dir, "cleaned_lines"), _t(spark, tables_dir, "areas"),
                                        fresh_folder(spark, "retag_cleaned_lines"))


# --- cleaning and counting jobs ---------------------------------------------

def _archive(spark: SparkSession, tables_dir: str):
    return (_t(spark, tables_dir, "final_lines"), _t(spark, tables_dir, "aliases"),
            _t(spark, tables_dir, "areas"))


def run_clean_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the checked archive files into cleaned text, failing on any malformed line before writing."""
    return cleaning.clean_finals(_t(spark, tables_dir, "checked_lines"), _t(spark, tables_dir, "aliases"),
                                 _t(spark, tables_dir, "areas"), fresh_folder(spark, "clean_finals"))


def run_clean_finals_quarantined(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the raw archive, setting malformed lines aside with a reason."""
    lines, aliases, areas = _archive(spark, tables_dir)
    root = fresh_folder(spark, "clean_finals_quarantined")
    return cleaning.clean_finals_quarantined(lines, aliases, areas, f"{root}/cleaned",
                                             f"{root}/quarantine")


def run_upsert_cleaned_finals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned table keyed by file and season; the newest delivery wins."""
    lines, aliases, areas = _archive(spark, tables_dir)
    table = upsert.CleanedTable(spark, fresh_folder(spark, "upsert_cleaned_finals"))
    table.merge(lines, aliases, areas)
    return table.read()


def run_titles_by_area(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per team and area from cleaned text, written as numbered route outputs."""
    return counting.titles_by_area(_cleaned(spark, tables_dir),
                                   fresh_folder(spark, "titles_by_area"))


def run_titles_to_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles per team and area from cleaned text, written to the three named files."""
    return counting.titles_to_named_files(_cleaned(spark, tables_dir),
                                          fresh_folder(spark, "titles_to_named_files"))


def run_titles_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles from 1970 on from cleaned text, written as numbered route outputs."""
    return counting.titles_by_area(_cleaned(spark, tables_dir),
                                   fresh_folder(spark, "titles_since"), since=DEFAULT_SINCE)


def run_titles_since_to_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles from 1970 on from cleaned text, written to the three named files."""
    return counting.titles_to_named_files(_cleaned(spark, tables_dir),
                                          fresh_folder(spark, "titles_since_to_named_files"),
                                          since=DEFAULT_SINCE)


def run_route_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups and titles in each of the three routes, empty ones included."""
    return counting.route_summary(counting.titles_from_cleaned(_cleaned(spark, tables_dir)))


def run_clean_and_count_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive to cleaned text, quarantine and numbered title outputs in one job."""
    lines, aliases, areas = _archive(spark, tables_dir)
    return counting.clean_and_count(lines, aliases, areas,
                                    fresh_folder(spark, "clean_and_count_titles"))


def run_clean_and_count_since(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive to title outputs for 1970 on in one job."""
    lines, aliases, areas = _archive(spark, tables_dir)
    return counting.clean_and_count(lines, aliases, areas,
                                    fresh_folder(spark, "clean_and_count_since"),
                                    since=DEFAULT_SINCE, write_cleaned=False)


def run_clean_and_count_to_named_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw archive to the three named title files in one job."""
    lines, aliases, areas = _archive(spark, tables_dir)
    return counting.clean_and_count(lines, aliases, areas,
                                    fresh_folder(spark, "clean_and_count_to_named_files"),
                                    named=True, write_cleaned=False)
