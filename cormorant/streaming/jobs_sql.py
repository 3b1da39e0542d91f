"""Reference SQL (DuckDB dialect) for the streaming jobs.

A streaming job's final state equals a batch computation over the whole table, so most
constants here are the batch statements of the same result.
"""

from cormorant.plans import corpus_sql, flock_sql, frames_sql

STREAMING_WORD_COUNT_SQL = corpus_sql.WORD_FREQUENCIES_SQL
STREAMING_BIGRAM_COUNT_WITHIN_LINES_SQL = corpus_sql.BIGRAM_FREQUENCIES_WITHIN_LINES_SQL
STREAMING_FLOCK_FRAME_STATS_SQL = flock_sql.FLOCK_CENTROID_PER_FRAME_SQL
FRAME_CATALOG_STREAM_SQL = frames_sql.FRAME_CATALOG_STREAM_SQL

STREAMING_LINE_DEDUP_SQL = """
SELECT line_id, book_id, line_no, file_path, value, ingested_at
FROM book_lines
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1
"""

HOURLY_WORD_COUNTS_STREAM_SQL = """
WITH lines AS (
  SELECT * FROM book_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY ingested_at) = 1
),
t AS (
  SELECT date_trunc('hour', ingested_at) AS window_start,
         unnest(regexp_extract_all(lower(value), '[a-z0-9_]+')) AS word
  FROM lines
)
SELECT window_start, word, count(*)::BIGINT AS count FROM t GROUP BY window_start, word
"""
