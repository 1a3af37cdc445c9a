"""What the unfiltered feed talks about: terms that the lexicon lacks, and the feed's subjects."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigia.functions.text import padded_words, word_ngrams
from vigia.schemas import LEXICON
from vigia.sources.tables import read_table


def distinct_posts(posts: DataFrame) -> DataFrame:
    """One (id, text) per post; of several texts the greatest, and an empty one for null."""
    return posts.where("id IS NOT NULL").groupBy("id").agg(F.coalesce(F.max("text"), F.lit("")).alias("text"))


def lexicon_candidates(posts: DataFrame, terms: Iterable[str] = LEXICON, more_than: int = 20, least_score: float = 10.83) -> DataFrame:
    """Words and pairs of neighbouring words that mark posts on the topic but are no part of a lexicon entry.

    A post is on topic if it holds an entry as whole words. The score is the
    log-likelihood ratio of term and topic; 10.83 is passed by chance once in a
    thousand terms. Entries are cut out of the text first, so no pair spans one.
    """
    entries = "|".join(re.escape(t) for t in sorted(terms, key=len, reverse=True))
    rest = F.regexp_replace(padded_words("text"), f"(?<= )(?:{entries})(?= )", "|")
    words = distinct_posts(posts).select(F.filter(F.split(rest, " "), lambda w: w != "").alias("words"))
    marked = words.select(F.array_contains("words", "|").alias("on_topic"), word_ngrams("words").alias("terms"))
    sizes = marked.agg(F.count_if("on_topic").alias("topic"), F.count_if(~F.col("on_topic")).alias("other"))
    size = sizes.select(F.struct("topic", "other")).scalar()

    found = marked.select("on_topic", F.explode("terms").alias("term")).where(~F.contains("term", F.lit("|")))
    counts = found.groupBy("term").agg(F.count_if("on_topic").alias("topic_posts"), F.count_if(~F.col("on_topic")).alias("other_posts"))
    counts = counts.where(F.col("topic_posts") + F.col("other_posts") > more_than).withColumn("size", size)
    a, b, topic, other = (F.col(c).cast("double") for c in ("topic_posts", "other_posts", "size.topic", "size.other"))
    score = F.lit(0.0)
    for group, with_term in ((topic, a), (other, b)):
        for observed, column in ((with_term, a + b), (group - with_term, topic + other - a - b)):
            score += F.when(observed > 0, observed * F.ln(observed * (topic + other) / (group * column))).otherwise(0.0)
    scored = counts.where(a * other > b * topic).select("term", "topic_posts", "other_posts", (2 * score).alias("score"))
    return scored.where(F.col("score") >= least_score)


LEXICON_CANDIDATES_SQL = f"""
WITH p AS (SELECT id, string_split(trim(regexp_replace(lower(coalesce(max(text), '')), '[^\\p{{L}}\\p{{M}}\\p{{N}}_]+', ' ', 'g')), ' ') AS w
           FROM feed_posts WHERE id IS NOT NULL GROUP BY id),
e AS (SELECT string_split(unnest({list(LEXICON)}), ' ') AS e),
n AS (SELECT id, w, unnest(range(1, len(w) + 1)) AS i FROM p),
hit AS (SELECT DISTINCT n.id, unnest(range(n.i, n.i + len(e.e))) AS i FROM n JOIN e ON n.w[n.i] = e.e[1] AND n.w[n.i : n.i + len(e.e) - 1] = e.e),
free AS (SELECT n.id, n.i, n.w[n.i] AS word FROM n ANTI JOIN hit ON hit.id = n.id AND hit.i = n.i WHERE n.w[n.i] <> ''),
t AS (SELECT id, word AS term FROM free UNION
      SELECT a.id, a.word || ' ' || b.word FROM free a JOIN free b ON b.id = a.id AND b.i = a.i + 1),
s AS (SELECT count(*) AS posts, count(*) FILTER (WHERE id IN (SELECT id FROM hit)) AS topic FROM p),
c AS (SELECT term, count(*) FILTER (WHERE id IN (SELECT id FROM hit)) AS a, count(*) AS n FROM t GROUP BY term HAVING count(*) > 20),
g AS (SELECT term, a, n - a AS b, unnest([{{'o': a, 'e': n * topic / posts}}, {{'o': n - a, 'e': n * (posts - topic) / posts}},
             {{'o': topic - a, 'e': (posts - n) * topic / posts}}, {{'o': posts - topic - n + a, 'e': (posts - n) * (posts - topic) / posts}}]) AS x
      FROM c, s WHERE a * (posts - topic) > (n - a) * topic)
SELECT term, a AS topic_posts, b AS other_posts, 2 * sum(CASE WHEN x.o > 0 THEN x.o * ln(x.o / x.e) ELSE 0 END) AS score
FROM g GROUP BY ALL HAVING score >= 10.83
"""


def run_lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Terms worth adding to the collector's lexicon."""
    return lexicon_candidates(read_table(spark, folder, "feed_posts"))
