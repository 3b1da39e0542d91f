"""Reference SQL (DuckDB dialect) stating what the frame catalog jobs return, over a
view named ``frame_files``."""

_FRAMES = """
named AS (
  SELECT path, modification_time,
         regexp_extract(path, '^(.*/)', 1) AS folder,
         regexp_extract(path, '[^/]*$') AS name
  FROM frame_files
),
parsed AS (
  SELECT *, CASE WHEN strpos(name, 'frame_') > 0
                 THEN split_part(substr(name, strpos(name, 'frame_') + 6), '.', 1) END AS digits
  FROM named
),
frames AS (
  SELECT folder, path, modification_time, TRY_CAST(digits AS INTEGER) AS frame_no
  FROM parsed
  WHERE regexp_matches(name, '\\.(png|jpg|jpeg)$') AND regexp_full_match(digits, '[0-9]+')
    AND TRY_CAST(digits AS INTEGER) IS NOT NULL
)
"""

FRAME_CATALOG_SQL = f"""
WITH {_FRAMES}
SELECT folder, path, frame_no,
       row_number() OVER (PARTITION BY folder ORDER BY frame_no, path)::INTEGER AS seq
FROM frames
"""

MISSING_FRAMES_SQL = f"""
WITH {_FRAMES},
bounds AS (SELECT folder, min(frame_no) AS lo, max(frame_no) AS hi FROM frames GROUP BY folder),
every AS (SELECT folder, unnest(range(lo, hi + 1))::INTEGER AS frame_no FROM bounds)
SELECT folder, frame_no FROM every
WHERE NOT EXISTS (SELECT 1 FROM frames f WHERE f.folder = every.folder AND f.frame_no = every.frame_no)
"""

DUPLICATE_FRAME_NUMBERS_SQL = f"""
WITH {_FRAMES}
SELECT folder, frame_no, count(*)::BIGINT AS files, list_sort(list(path)) AS paths
FROM frames GROUP BY folder, frame_no HAVING count(*) >= 2
"""

FRAME_CATALOG_STREAM_SQL = f"""
WITH {_FRAMES}
SELECT folder, path, frame_no, modification_time FROM frames
"""
