"""Reference SQL (DuckDB dialect) stating what the corpus jobs return.

Each constant computes the same table as the job of the same name in
``cormorant.plans.corpus``, directly and without any distribution tricks, over a view
named ``book_lines``. The test suite runs both and compares the results.
"""

from cormorant.functions.text import DEFAULT_STOP_WORDS, TITLE_STOP_WORDS


def _list(words) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


_LINES = "lines AS (SELECT DISTINCT * FROM book_lines)"
_WORDS = "regexp_extract_all(lower(value), '[a-z0-9_]+')"
_LETTERS = "regexp_extract_all(lower(regexp_replace(value, '[^A-Za-z \\t\\n\\x0B\\f\\r]', '', 'g')), '[a-z]+')"


def _content(extra=()) -> str:
    stop = _list(list(dict.fromkeys([*DEFAULT_STOP_WORDS, *extra])))
    return f"coalesce(list_filter({_LETTERS}, lambda x: NOT list_contains({stop}, x)), [])"


WORD_FREQUENCIES_SQL = f"""
WITH {_LINES},
t AS (SELECT unnest({_WORDS}) AS word FROM lines)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word ORDER BY count DESC, word
"""

WORD_COUNT_TOP20_SQL = WORD_FREQUENCIES_SQL + " LIMIT 20"

CONTENT_WORD_FREQUENCIES_SQL = f"""
WITH {_LINES},
t AS (SELECT unnest({_content()}) AS word FROM lines)
SELECT word, count(*)::BIGINT AS count FROM t GROUP BY word ORDER BY count DESC, word
"""

CONTENT_WORD_COUNT_TOP15_SQL = CONTENT_WORD_FREQUENCIES_SQL + " LIMIT 15"

WORD_TOKENS_SQL = f"""
WITH {_LINES}
SELECT line_id, book_id, line_no, coalesce({_WORDS}, []) AS tokens FROM lines
"""

LETTER_TOKENS_SQL = f"""
WITH {_LINES}
SELECT line_id, book_id, line_no, coalesce({_LETTERS}, []) AS tokens FROM lines
"""

CONTENT_TOKENS_SQL = f"""
WITH {_LINES}
SELECT line_id, book_id, line_no, {_content()} AS tokens FROM lines
"""

CONTENT_TOKENS_CUSTOM_SQL = f"""
WITH {_LINES}
SELECT line_id, book_id, line_no, {_content(TITLE_STOP_WORDS)} AS tokens FROM lines
"""


def _successors(extra=()) -> str:
    return f"""
WITH {_LINES},
tok AS (SELECT book_id, line_no, line_id, {_content(extra)} AS t FROM lines),
u AS (SELECT book_id, line_no, line_id, unnest(t) AS word,
             unnest(range(len(t)))::INTEGER AS pos FROM tok),
s AS (SELECT book_id, line_id, pos, word,
             lead(word) OVER (PARTITION BY book_id ORDER BY line_no, line_id, pos) AS next_word
      FROM u)
SELECT book_id, line_id, pos, word, next_word FROM s WHERE next_word IS NOT NULL
"""


TOKEN_SUCCESSORS_SQL = _successors()

BIGRAM_FREQUENCIES_SQL = f"""
WITH p AS ({_successors()})
SELECT word || ' ' || next_word AS bigram, count(*)::BIGINT AS count
FROM p GROUP BY 1 ORDER BY count DESC, bigram
"""

BIGRAM_ASSOCIATIONS_SQL = f"""
WITH p AS ({_successors()}),
counts AS (
  SELECT word, next_word, count(*)::BIGINT AS count, sum(count(*)) OVER (PARTITION BY word)::DOUBLE AS a,
         sum(count(*)) OVER (PARTITION BY next_word)::DOUBLE AS b, sum(count(*)) OVER ()::DOUBLE AS n
  FROM p GROUP BY word, next_word
),
cells AS (
  SELECT *, unnest([count, a - count, b - count, n - a - b + count]) AS seen,
         unnest([a * b / n, a * (n - b) / n, (n - a) * b / n, (n - a) * (n - b) / n]) AS expected
  FROM counts WHERE count > a * b / n
)
SELECT word, next_word, any_value(count) AS count, 2 * sum(CASE WHEN seen > 0 THEN seen * ln(seen / expected) ELSE 0 END) AS score
FROM cells GROUP BY word, next_word HAVING score >= 10.83
"""

BIGRAM_COUNT_TOP10_SQL = BIGRAM_FREQUENCIES_SQL + " LIMIT 10"

BIGRAM_FREQUENCIES_CUSTOM_SQL = f"""
WITH p AS ({_successors(TITLE_STOP_WORDS)})
SELECT word || ' ' || next_word AS bigram, count(*)::BIGINT AS count
FROM p GROUP BY 1 ORDER BY count DESC, bigram
"""

BIGRAM_COUNT_CUSTOM_TOP10_SQL = BIGRAM_FREQUENCIES_CUSTOM_SQL + " LIMIT 10"

PER_BOOK_BIGRAM_COUNTS_SQL = f"""
WITH p AS ({_successors()})
SELECT book_id, word || ' ' || next_word AS bigram, count(*)::BIGINT AS count
FROM p GROUP BY 1, 2
"""

BIGRAM_FREQUENCIES_WITHIN_LINES_SQL = f"""
WITH {_LINES},
tok AS (SELECT line_id, {_content()} AS t FROM lines),
u AS (SELECT line_id, unnest(t) AS word, unnest(range(len(t))) AS pos FROM tok),
s AS (SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY pos) AS next_word FROM u)
SELECT word || ' ' || next_word AS bigram, count(*)::BIGINT AS count
FROM s WHERE next_word IS NOT NULL GROUP BY 1 ORDER BY count DESC, bigram
"""

PER_BOOK_WORD_COUNTS_SQL = f"""
WITH {_LINES},
t AS (SELECT book_id, unnest({_WORDS}) AS word FROM lines)
SELECT book_id, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2
"""

VOCABULARY_SIZE_SQL = f"""
WITH {_LINES},
t AS (SELECT unnest({_WORDS}) AS word FROM lines)
SELECT count(DISTINCT word)::BIGINT AS distinct_words, count(word)::BIGINT AS total_tokens FROM t
"""

BOOK_LINE_COUNTS_SQL = f"""
WITH {_LINES},
r AS (SELECT book_id, count(*)::BIGINT AS rows FROM book_lines GROUP BY 1),
l AS (SELECT book_id, count(*)::BIGINT AS lines,
             count(*) FILTER (WHERE value IS NULL)::BIGINT AS null_lines,
             count(*) FILTER (WHERE regexp_replace(value, '[ \\t\\n\\x0B\\f\\r]', '', 'g') = '')::BIGINT AS blank_lines,
             coalesce(sum(len({_WORDS})), 0)::BIGINT AS tokens
      FROM lines GROUP BY 1)
SELECT r.book_id, rows, lines, null_lines, blank_lines, tokens FROM r JOIN l USING (book_id)
"""

LOAD_BOOK_LINES_SQL = """
SELECT DISTINCT line_id, book_id, line_no, file_path, value, ingested_at FROM book_lines
"""
