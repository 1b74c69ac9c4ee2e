"""Common table expressions shared by the checking SQL of the jobs.

The statements are written for DuckDB over the archive tables registered as
views under their table names.  Each piece ends without a trailing comma so
that statements can join them with ``,``.
"""

# final_lines parsed: one carriage return dropped, fields split at commas,
# year trimmed of spaces and read as an int, reason for blank or malformed lines.
FINALS_CTE = r"""
fl_txt AS (
    SELECT *, CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1)
                   ELSE line END AS txt
    FROM final_lines),
fl_split AS (
    SELECT *, string_split(txt, ',') AS f, regexp_full_match(txt, '\s*') AS blank FROM fl_txt),
classified AS (
    SELECT line_id, src_file, line_no, arrived_at, line, blank,
           CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS year,
           f[2] AS date_range, f[3] AS champion, f[4] AS score, f[5] AS runner_up,
           NULLIF(f[6], '') AS mvp, CAST(len(f) AS INTEGER) AS n_fields
    FROM fl_split),
reasons AS (
    SELECT *, CASE WHEN blank THEN 'blank'
                   WHEN n_fields < 5 THEN 'too_few_fields'
                   WHEN year IS NULL THEN 'bad_year' END AS reason
    FROM classified),
valid AS (SELECT * FROM reasons WHERE reason IS NULL)"""

# The alias in force per old_name: latest added_at, then smallest new_name.
ALIASES_CTE = r"""
cur AS (
    SELECT old_name, new_name, added_at FROM (
        SELECT *, row_number() OVER (PARTITION BY old_name
                                     ORDER BY added_at DESC, new_name ASC) AS rn
        FROM aliases) WHERE rn = 1)"""

# One area per team, East winning; ta keeps only teams with an area.
AREAS_CTE = r"""
dedup AS (
    SELECT team,
           CASE WHEN bool_or(area = 'E') THEN 'E' WHEN bool_or(area = 'W') THEN 'W' END AS area,
           bool_or(area = 'E') AND bool_or(area = 'W') AS in_both,
           CAST(count(*) AS BIGINT) AS n_rows
    FROM areas GROUP BY team),
ta AS (SELECT team, area FROM dedup WHERE area IS NOT NULL)"""

# championships renamed one hop (champion and runner_up) and tagged from 1970.
RECORDS_CTE = r"""
renamed_records AS (
    SELECT r.record_id, r.competition, r.season, r.date_range,
           COALESCE(c1.new_name, r.champion) AS champion, r.score,
           COALESCE(c2.new_name, r.runner_up) AS runner_up, r.mvp
    FROM championships r
    LEFT JOIN cur c1 ON r.champion = c1.old_name
    LEFT JOIN cur c2 ON r.runner_up = c2.old_name),
tagged_records AS (
    SELECT rr.*, CASE WHEN rr.season >= 1970 THEN ta.area END AS area
    FROM renamed_records rr LEFT JOIN ta ON rr.champion = ta.team)"""

# cleaned_lines read: blank lines skipped, trailing commas dropped, area only from 7 fields.
CLEANED_CTE = r"""
cl_split AS (
    SELECT line_id, src_file, line, string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM cleaned_lines WHERE NOT regexp_full_match(line, '\s*')),
cleaned AS (
    SELECT line_id, src_file,
           CASE WHEN regexp_full_match(trim(f[1]), '[+-]?[0-9]+')
                THEN TRY_CAST(trim(f[1]) AS INTEGER) END AS year,
           f[3] AS champion, CASE WHEN len(f) = 7 THEN f[7] END AS area,
           CAST(len(f) AS INTEGER) AS n_fields
    FROM cl_split)"""

# valid final lines renamed and tagged, with their cleaned text.
CLEAN_LINES_CTE = r"""
clean_lines AS (
    SELECT v.line_id, v.src_file, v.line_no, v.arrived_at, v.year,
           COALESCE(c1.new_name, v.champion) AS champion,
           COALESCE(c2.new_name, v.runner_up) AS runner_up,
           CASE WHEN v.year >= 1970 THEN ta.area END AS area,
           regexp_replace(concat_ws(',', CAST(v.year AS VARCHAR), COALESCE(v.date_range, ''),
                     COALESCE(COALESCE(c1.new_name, v.champion), ''), COALESCE(v.score, ''),
                     COALESCE(COALESCE(c2.new_name, v.runner_up), ''), COALESCE(v.mvp, ''),
                     COALESCE(CASE WHEN v.year >= 1970 THEN ta.area END, '')), ',+$', '')
               AS clean_line
    FROM valid v
    LEFT JOIN cur c1 ON v.champion = c1.old_name
    LEFT JOIN cur c2 ON v.runner_up = c2.old_name
    LEFT JOIN ta ON COALESCE(c1.new_name, v.champion) = ta.team)"""

# Title counts of some (champion, area) rows in output order.
RANKED_SELECT = r"""
SELECT CAST(CASE WHEN area = 'E' THEN 0 WHEN area = 'W' THEN 1 ELSE 2 END AS INTEGER) AS route,
       champion, area, titles, key_text,
       CAST(row_number() OVER (
           PARTITION BY CASE WHEN area = 'E' THEN 0 WHEN area = 'W' THEN 1 ELSE 2 END
           ORDER BY key_text) AS INTEGER) AS pos
FROM (SELECT champion, area, titles,
             CASE WHEN area IS NULL THEN COALESCE(champion, '')
                  ELSE COALESCE(champion, '') || ',' || area END AS key_text
      FROM counts)"""


def with_parts(*parts: str) -> str:
    """``WITH`` followed by the given pieces joined by commas."""
    return "WITH " + ",\n".join(p.strip() for p in parts) + "\n"
