"""Shared pieces of the DuckDB reference SQL used to check the jobs.

The reference SQL states each job's result independently of the Spark code, over
views named after the raw line tables (``release_lines``, ``label_lines``,
``rollup_lines``, ``release_csv``). These fragments parse the raw text the same
way the jobs' docstrings state, in DuckDB's dialect.
"""

from __future__ import annotations

from groovebase.functions.text import UNICODE_DIGIT_VALUES, UNICODE_DIGITS

# Characters up to U+0020, as a DuckDB expression (a literal cannot hold U+0000).
CTRL_SQL = "(" + " || ".join(f"chr({i})" for i in range(33)) + ")"


def strict_int_sql(expr: str, unicode_digits: bool = True, dtype: str = "INTEGER") -> str:
    s = f"translate({expr}, '{UNICODE_DIGITS}', '{UNICODE_DIGIT_VALUES}')" if unicode_digits else expr
    return f"(CASE WHEN regexp_full_match({s}, '[+-]?[0-9]+') THEN TRY_CAST({s} AS {dtype}) END)"


RELEASES_CTE = f"""
rl_split AS (
  SELECT path, byte_pos, line, arrived,
         string_split(rtrim(regexp_replace(line, '\\r$', ''), chr(1)), chr(1)) AS f
  FROM release_lines
),
rl_typed AS (
  SELECT *,
         {strict_int_sql('f[5]')} AS artist_id,
         {strict_int_sql('f[7]')} AS label_id,
         {strict_int_sql('f[12]')} AS release_date
  FROM rl_split
),
rl_classified AS (
  SELECT *,
         CASE WHEN len(f) <> 12 THEN 'field_count'
              WHEN artist_id IS NULL OR label_id IS NULL OR release_date IS NULL THEN 'bad_integer'
         END AS reason
  FROM rl_typed
),
accepted AS (
  SELECT path, byte_pos, line, arrived,
         f[1] AS id, f[2] AS release_id, f[3] AS status, f[4] AS title,
         artist_id, f[6] AS artist_name, label_id, f[8] AS format,
         trim(f[9], {CTRL_SQL}) AS genre, f[9] AS raw_genre,
         f[10] AS style, f[11] AS country, release_date,
         CAST(release_date - (release_date % 10) AS INTEGER) AS decade,
         CAST(release_date AS BIGINT) - (((CAST(release_date AS BIGINT) % 10) + 10) % 10) AS decade_floored,
         rtrim(regexp_replace(line, '\\r$', ''), chr(1)) AS core
  FROM rl_classified WHERE reason IS NULL
)"""

LABELS_CTE = f"""
lb_split AS (
  SELECT path, byte_pos, line, string_split(regexp_replace(line, '\\r$', ''), chr(1)) AS f FROM label_lines
),
labels_parsed AS (
  SELECT path, byte_pos,
         {strict_int_sql('f[1]', unicode_digits=False)} AS label_id,
         CASE WHEN len(f) < 2 OR f[2] = '\\N' THEN NULL ELSE f[2] END AS label_name
  FROM lb_split
),
labels_clean AS (
  SELECT label_id, CASE WHEN count(*) > count(label_name) THEN NULL ELSE min(label_name) END AS label_name
  FROM labels_parsed WHERE label_id IS NOT NULL GROUP BY label_id
)"""

ROLLUPS_CTE = f"""
ru_split AS (
  SELECT path, byte_pos, line, string_split(regexp_replace(line, '\\r$', ''), chr(9)) AS f FROM rollup_lines
),
ru_nulled AS (
  SELECT path, byte_pos, line, f,
         list_transform(f, lambda x: CASE WHEN x = '\\N' THEN NULL ELSE x END) AS g
  FROM ru_split
),
rollup_parsed AS (
  SELECT path, byte_pos,
         {strict_int_sql('g[1]', unicode_digits=False)} AS label_id,
         {strict_int_sql('g[2]', unicode_digits=False)} AS artist_id,
         g[3] AS artist_name,
         {strict_int_sql('g[4]', unicode_digits=False)} AS decade,
         {strict_int_sql('g[5]', unicode_digits=False)} AS albums_count,
         g[6] AS genres_list
  FROM ru_nulled
)"""


def with_ctes(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + body
