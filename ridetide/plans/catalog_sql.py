"""DuckDB reference queries for the catalog jobs.

The queries support well-formed pages and the `&amp;` and `&nbsp;` entities. Other markup is tested against
Python's HTML parser.
"""

from ridetide.plans.inputs_sql import RAW_ROWS

MONTHS = """['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October',
    'November', 'December']"""


def _extract_text(html_expr: str) -> str:
    decoded = f"replace(replace(regexp_replace({html_expr}, '<[^>]*>', '', 'g'), '&nbsp;', chr(160)), '&amp;', '&')"
    return rf"regexp_replace({decoded}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _extract_year(heading_expr: str) -> str:
    return f"try_cast(regexp_extract({_extract_text(heading_expr)}, '^[0-9]{{4}}$') AS INT)"


_PAGE_PARTS = r"""
SELECT page_id, fetched_at,
       regexp_extract_all(page, '(?is)<div[^>]*faq-questions[^>]*>.*?<p\b[^>]*>(.*?)</p>', 1) AS headings,
       regexp_extract_all(page, '(?is)<table\b.*?</table>') AS grids
FROM (SELECT *, regexp_replace(html, '(?s)<!--.*?-->', '', 'g') AS page FROM index_pages)"""

_HREF = r"""regexp_extract(part, '(?is)<a\b[^>]*href=["'']([^"'']*)', 1)"""
_LINK = r"regexp_extract(part, '(?is)<a\b.*?</a>')"

PAGE_LINKS = rf"""
WITH pairs AS (
    SELECT page_id, fetched_at, {_extract_year("heading")} AS file_year, arg_max(grid, place) AS grid
    FROM (SELECT page_id, fetched_at, unnest(headings) AS heading, unnest(grids) AS grid,
                 unnest(range(len(grids))) AS place FROM ({_PAGE_PARTS}))
    WHERE grid IS NOT NULL AND {_extract_year("heading")} IS NOT NULL GROUP BY ALL),
parts AS (
    SELECT page_id, fetched_at, file_year, unnest(found) AS part, unnest(range(len(found))) AS place
    FROM (SELECT *, regexp_extract_all(grid, '(?is)<td\b|<strong\b.*?</strong>|<li\b.*?</li>') AS found FROM pairs)),
sections AS (
    SELECT *, max(CASE WHEN part NOT ILIKE '<li%' THEN place END)
              OVER (PARTITION BY page_id, file_year ORDER BY place) AS section
    FROM parts),
months AS (
    SELECT page_id, file_year, {_extract_text("part")} AS month_name, max(place) AS section
    FROM parts WHERE part ILIKE '<strong%' GROUP BY ALL)
SELECT page_id, fetched_at, file_year, month_name, {_extract_text(_LINK)} AS title, arg_max({_extract_text(_HREF)}, place) AS url
FROM sections JOIN months USING (page_id, file_year, section)
WHERE part ILIKE '<li%href=%' GROUP BY ALL"""

LINK_CATALOG = f"SELECT * EXCLUDE (fetched_at) FROM ({PAGE_LINKS})"

_LAST_MONTH = r"regexp_extract_all(grids[1], '(?is)<strong\b.*?</strong>')[-1]"

LATEST_PUBLISHED_PERIOD = f"""
SELECT page_id, fetched_at, {_extract_year("headings[1]")} AS file_year, {_extract_text(_LAST_MONTH)} AS month_name
FROM ({_PAGE_PARTS})"""

CATALOG_LINK_HISTORY = f"""
WITH changes AS (
    SELECT *, url IS DISTINCT FROM lag(url) OVER entry AS changed FROM ({PAGE_LINKS})
    WINDOW entry AS (PARTITION BY file_year, month_name, title ORDER BY fetched_at, page_id)),
numbered AS (
    SELECT *, (sum(changed::INT) OVER (entry ORDER BY fetched_at, page_id))::INT AS version_number,
           sum(changed::INT) OVER entry AS versions
    FROM changes WINDOW entry AS (PARTITION BY file_year, month_name, title))
SELECT file_year, month_name, title, version_number, url, min(fetched_at) AS first_seen,
       max(fetched_at) AS last_seen, count(*) AS n_pages, bool_and(version_number = versions) AS is_current
FROM numbered GROUP BY ALL"""

LISTED_FILES = f"""
SELECT * FROM (
    SELECT file_year, list_position({MONTHS}, month_name) AS file_month,
           CASE title WHEN 'Yellow Taxi Trip Records' THEN 'yellow' WHEN 'Green Taxi Trip Records' THEN 'green'
                WHEN 'For-Hire Vehicle Trip Records' THEN 'fhv'
                WHEN 'High Volume For-Hire Vehicle Trip Records' THEN 'hvfhv' END AS feed, url
    FROM ({PAGE_LINKS}) QUALIFY rank() OVER (ORDER BY fetched_at DESC, page_id DESC) = 1)
WHERE file_month > 0 AND feed IS NOT NULL"""

INGEST_MANIFEST = f"""
SELECT file_year, file_month, feed, url, coalesce(n, 0) AS landed_rows,
       CASE WHEN url IS NULL THEN 'not_listed' WHEN n IS NULL THEN 'not_landed' ELSE 'ready' END AS status
FROM ({LISTED_FILES})
FULL JOIN (SELECT file_year, file_month, feed, count(*) AS n FROM ({RAW_ROWS}) GROUP BY ALL)
USING (file_year, file_month, feed)"""
