"""Teams that would have had to play several finals at once, a sign of a wrong date or name.

Finals that overlap are counted, not listed in pairs: of a team's finals in one
year, those that clash with a given one are all that begin by its last day, less
those that ended before its first day, less itself.  Both numbers are running
counts over the first and last days of that team's year, so a final is moved once
to the others of its team and year, and all else happens there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pennant.functions.sql_parts import ALIASES_CTE, FINALS_CTE, with_parts
from pennant.operators.lookup import TeamLookup, canonicalize_names

# month.day-month.day, each number of one or two digits
DATE_RANGE = r"^([0-9]{1,2})\.([0-9]{1,2})-([0-9]{1,2})\.([0-9]{1,2})\z"


def _day(first_group: int) -> Column:
    """A day of ``year`` from two groups of the date range; null if there is no such day."""
    part = lambda group: F.regexp_extract("date_range", DATE_RANGE, group).try_cast("int")
    text = F.format_string("%04d-%02d-%02d", "year", part(first_group), part(first_group + 1))
    return F.when(F.col("year").between(1, 9999), text.try_cast("date"))


def clashing_finals(finals: DataFrame, aliases: DataFrame) -> DataFrame:
    """``src_file, year, team, first_day, last_day, clashes`` for every final and team with a clash.

    ``finals`` has one row per file and year.  Names are renamed one hop; empty
    and null names are left out, and a name on both sides is one team.  Finals
    whose dates do not exist, or end before they begin, are left out.  Finals
    clash when they share at least one day.
    """
    team = F.explode(F.array_distinct(F.array("champion", "runner_up"))).alias("team")
    dated = finals.withColumns({"first_day": _day(1), "last_day": _day(3)}).where("first_day <= last_day") \
        .select("src_file", "year", "first_day", "last_day", team)
    played = canonicalize_names(dated, aliases, ["team"], lookup=TeamLookup.store(aliases, None)).where("team <> ''")
    # both names of a final may have become one; the groupings and the window need no further shuffle
    final = ["team", "year", "src_file", "first_day", "last_day"]
    days = played.repartition("team", "year").select(*final).distinct().select(*final, F.explode(F.array(
        F.struct(F.col("first_day").alias("day"), F.lit(0).alias("ends")),
        F.struct(F.col("last_day").alias("day"), F.lit(1).alias("ends")))).alias("d")).select(*final, "d.*")
    # on a day's own place in the order, finals begin before others end
    so_far = Window.partitionBy("team", "year").orderBy("day", "ends")
    counts = days.select(*final, "ends", F.sum(1 - F.col("ends")).over(so_far).alias("begun"),
                         F.sum("ends").over(so_far).alias("over"))
    clashes = F.max(F.when(F.col("ends") == 1, F.col("begun"))) - F.max(F.when(F.col("ends") == 0, F.col("over"))) - 1
    return counts.groupBy(*final).agg(clashes.alias("clashes")).where("clashes > 0") \
        .select("src_file", "year", "team", "first_day", "last_day", "clashes")


# Checking SQL (DuckDB), comparing every two finals of a team.
CLASHING_FINALS_SQL = with_parts(FINALS_CTE.replace("FROM final_lines", r"""FROM (
    SELECT * FROM final_lines UNION ALL BY NAME SELECT * FROM checked_lines)"""), ALIASES_CTE) + r"""
, latest AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY src_file, year
                                                ORDER BY arrived_at DESC, line_id DESC) AS rn FROM valid)
    WHERE rn = 1 AND regexp_full_match(date_range, '[0-9]{1,2}\.[0-9]{1,2}-[0-9]{1,2}\.[0-9]{1,2}')
          AND year BETWEEN 1 AND 9999),
parts AS (
    SELECT src_file, year, COALESCE(c.new_name, l.champion) AS champion, COALESCE(r.new_name, l.runner_up) AS runner_up,
           string_split(replace(date_range, '-', '.'), '.') AS d
    FROM latest l LEFT JOIN cur c ON l.champion = c.old_name LEFT JOIN cur r ON l.runner_up = r.old_name),
dated AS (
    SELECT src_file, year, champion, runner_up,
           TRY_CAST(printf('%04d-%02d-%02d', year, CAST(d[1] AS INT), CAST(d[2] AS INT)) AS DATE) AS first_day,
           TRY_CAST(printf('%04d-%02d-%02d', year, CAST(d[3] AS INT), CAST(d[4] AS INT)) AS DATE) AS last_day
    FROM parts),
played AS (
    SELECT src_file, year, champion AS team, first_day, last_day FROM dated WHERE first_day <= last_day AND champion <> ''
    UNION
    SELECT src_file, year, runner_up, first_day, last_day FROM dated WHERE first_day <= last_day AND runner_up <> '')
SELECT a.src_file, a.year, a.team, a.first_day, a.last_day, CAST(count(*) AS BIGINT) AS clashes
FROM played a JOIN played b ON a.team = b.team AND (a.src_file, a.year) <> (b.src_file, b.year)
     AND a.first_day <= b.last_day AND b.first_day <= a.last_day
GROUP BY ALL
"""
