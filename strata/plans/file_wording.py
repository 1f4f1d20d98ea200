"""Wording of the file corpus: each file's keywords, and the corpus's fixed phrases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import is_letters_only, longer_than, whitespace_tokens
from strata.operators import wording as W
from strata.plans.file_topics import DOC_IDS_SQL, KEPT_TOKENS_SQL, file_job, text_files_corpus
from strata.session import spread


def file_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each file apart most from the rest of the corpus."""
    return W.keywords(file_job(spark, root).documents)


def corpus_phrases(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring words that occur together far more often than chance.

    Only long words made of letters count; any other token separates its neighbours.
    """
    words = F.transform(
        whitespace_tokens("text"), lambda t: F.when(longer_than(t, 3) & is_letters_only(t), t)
    )
    return W.phrases(spread(text_files_corpus(spark, root)).select(words.alias("tokens")))


# -- reference SQL (DuckDB), each over text_files as a view -----------------------

FILE_KEYWORDS_SQL = f"""
WITH kept AS ({KEPT_TOKENS_SQL}), ids AS ({DOC_IDS_SQL}),
words AS (SELECT doc_id, unnest(tokens) AS term FROM kept JOIN ids USING (path)),
counts AS (SELECT doc_id, term, count(*)::BIGINT AS n FROM words GROUP BY ALL),
held AS (SELECT *, count(*) OVER (PARTITION BY term)::BIGINT AS documents FROM counts),
scored AS (SELECT *, round(n * ln(((SELECT count(*) FROM ids) + 1) / (documents + 1)), 6) AS score FROM held)
SELECT doc_id, (row_number() OVER best - 1)::INTEGER AS rank, term, n, documents, score
FROM scored WINDOW best AS (PARTITION BY doc_id ORDER BY score DESC, term)
QUALIFY row_number() OVER best <= 10
"""

CORPUS_PHRASES_SQL = r"""
WITH split AS (
  SELECT list_transform(string_split_regex(lower(content), '[ \t\n\v\f\r]+'),
           lambda w: CASE WHEN length(w) > 3 AND regexp_full_match(w, '\p{L}+')
                               AND NOT regexp_matches(w, '[\x{10000}-\x{10FFFF}]') THEN w END) AS words
  FROM text_files
),
pairs AS (SELECT unnest(words[:-2]) AS first, unnest(words[2:]) AS second FROM split WHERE len(words) > 1),
counts AS (SELECT first, second, count(*)::DOUBLE AS n FROM pairs WHERE first IS NOT NULL AND second IS NOT NULL GROUP BY ALL),
sums AS (
  SELECT *, sum(n) OVER (PARTITION BY first) AS f, sum(n) OVER (PARTITION BY second) AS s, sum(n) OVER () AS t FROM counts
),
cells AS (
  SELECT *, [[n, f, s], [f - n, f, t - s], [s - n, t - f, s], [t - f - s + n, t - f, t - s]] AS cells FROM sums WHERE n >= 5
),
scored AS (
  SELECT *, 2 * list_sum(list_transform(cells, lambda c: CASE WHEN c[1] > 0 THEN c[1] * ln(c[1] * t / (c[2] * c[3])) ELSE 0 END)) AS score
  FROM cells
)
SELECT first, second, n::BIGINT AS n, f * s / t AS expected, score FROM scored WHERE n > f * s / t AND score > 10.83
"""
