"""Words that set the texts of one group apart from those of the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators import index as ix
from quarry.operators.ordering import significant
from quarry.session import durable


def distinctive_words(texts: DataFrame, key: str, k: int = 10) -> DataFrame:
    """(key, rank, word, tf, df, score): the ``k`` words of each group with the highest tf·ln(N / df) above 0.

    ``texts`` is (key, text), any number of rows for a group. tf counts a word in the group's texts, df
    the groups that use it, and N all groups, those without words too. Scores tie when their first nine
    digits agree; then the smaller word comes first. Counts are combined before every shuffle, and
    each task keeps only its best words of a group, so a group with very many texts needs no task of its own.
    """
    n_groups = texts.select(key).distinct().count()
    counts = durable(ix.term_counts(texts, (key,)))
    scored = (
        counts.join(ix.term_idf(counts, n_groups), "word")
        .withColumn("score", F.col("tf") * F.col("idf"))
        .where(F.col("score") > 0)
    )
    order = Window.partitionBy(key).orderBy(significant("score").desc(), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        key, "rank", "word", "tf", "df", "score"
    )
