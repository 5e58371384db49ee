"""Jobs over the sentence topic: enrichment, cleaned words, counts and top words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logweave.functions.text import STOP_WORDS
from logweave.operators import words as ops
from logweave.plans import job
from logweave.sources.tables import LOG, read_table

SENTENCES = "text.sentences"


def _texts(spark, base):
    return ops.texts(read_table(spark, base, LOG), SENTENCES)


@job
def enrich_text(spark: SparkSession, base: str) -> DataFrame:
    """Each sentence with its upper-case form, word count, character count and processing time."""
    return ops.enrich_text(_texts(spark, base))


_STOP_LIST = "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"
# Token pattern in DuckDB's regex dialect: Unicode white space plus U+001C..U+001F separate tokens.
_DUCK_TOKEN = r"[^\s\x0b\x1c-\x1f\x85\p{Z}]+"
_TEXTS_SQL = f"""
texts AS (SELECT DISTINCT "partition", "offset", try(decode(value)) AS text
          FROM log_records WHERE topic = '{SENTENCES}' AND try(decode(value)) IS NOT NULL),
ws AS (SELECT "partition", "offset",
              list_filter(regexp_extract_all(translate(lower(text), '.,!?;:"''()-', ''), '{_DUCK_TOKEN}'),
                          lambda w: NOT list_contains({_STOP_LIST}, w)) AS ws FROM texts),
words AS (SELECT "partition", "offset", CAST(generate_subscripts(ws, 1) AS INTEGER) AS position,
                 unnest(ws) AS word FROM ws)
"""

# Every column but processed_at, the time of processing.
ENRICH_TEXT_SQL = f"""
WITH {_TEXTS_SQL}
SELECT "partition", "offset", text AS original, upper(replace(text, 'ß', 'ss')) AS upper,
       CAST(len(regexp_extract_all(text, '{_DUCK_TOKEN}')) AS INTEGER) AS word_count,
       CAST(length(text) AS INTEGER) AS char_count
FROM texts
"""


@job
def clean_words(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned words of each sentence with their position."""
    return ops.clean_words(_texts(spark, base))


CLEAN_WORDS_SQL = f"""
WITH {_TEXTS_SQL}
SELECT "partition", "offset", position, word FROM words
"""


@job
def word_count(spark: SparkSession, base: str) -> DataFrame:
    """Occurrences of each cleaned word over all sentences."""
    return ops.word_count(ops.clean_words(_texts(spark, base)))


WORD_COUNT_SQL = f"""
WITH {_TEXTS_SQL}
SELECT word, count(*) AS count FROM words GROUP BY word
"""


@job
def top_words(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent cleaned words, ties to the word seen first."""
    return ops.top_words(ops.clean_words(_texts(spark, base)), 10)


TOP_WORDS_SQL = f"""
WITH {_TEXTS_SQL},
firsts AS (SELECT word, "partition", "offset", position,
                  row_number() OVER (PARTITION BY word ORDER BY "partition", "offset", position) AS rn FROM words),
stats AS (SELECT w.word, count(*) AS count, any_value(f."partition") AS fp, any_value(f."offset") AS fo,
                 any_value(f.position) AS fq
          FROM words w JOIN firsts f ON f.word = w.word AND f.rn = 1 GROUP BY w.word)
SELECT CAST(row_number() OVER (ORDER BY count DESC, fp, fo, fq) AS INTEGER) AS rank, word, count
FROM stats ORDER BY count DESC, fp, fo, fq LIMIT 10
"""


@job
def running_word_count(spark: SparkSession, base: str) -> DataFrame:
    """Each word's running count after each sentence that contains it."""
    return ops.running_word_count(ops.clean_words(_texts(spark, base)))


RUNNING_WORD_COUNT_SQL = f"""
WITH {_TEXTS_SQL},
per AS (SELECT "partition", "offset", word, count(*) AS n FROM words GROUP BY 1, 2, 3)
SELECT "partition", "offset", word,
       CAST(sum(n) OVER (PARTITION BY word ORDER BY "partition", "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS count
FROM per
"""


@job
def top_words_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """After every sentence, the running top ten words with their counts."""
    return ops.top_words_snapshots(_texts(spark, base), 10)
