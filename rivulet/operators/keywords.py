"""Words that set documents apart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.operators.windows import top_k
from rivulet.session import stored

#: A word is common if more than one in so many documents holds it.
COMMON = 1000


def keywords(docs: DataFrame, k: int = 10) -> DataFrame:
    """``doc_id, rank, word, tf, score``: each document's ``k`` words with the highest tf-idf.

    Words are split at white space and otherwise kept as written. Ties go to the smaller word.

    Whole texts are dealt out by document, which moves less than their single words. The counts are written once.
    Words that many documents hold are few, so every task gets their spread; only the other counts are dealt out by word.
    """
    texts = docs.where("text is not null").select("doc_id", "text").repartition("doc_id")
    words = texts.select("doc_id", F.explode(F.split("text", r"[\x20\x09-\x0D]+")).alias("word")).where("word != ''")
    counts = stored(words.groupBy("doc_id", "word").agg(F.count("*").alias("tf")), "document-words")
    spread = stored(counts.groupBy("word").agg(F.count("*").alias("df")), "word-spread")
    total = counts.agg(F.count_distinct("doc_id")).first()[0]
    is_common = F.col("df") * COMMON > total
    common = F.broadcast(spread.where(is_common))
    known = counts.join(common, "word").unionByName(
        counts.join(common, "word", "left_anti").join(spread.where(~is_common), "word"))
    scored = known.withColumn("score", F.round(F.col("tf") * F.log(F.lit(total) / F.col("df")), 6))
    return top_k(scored, ["doc_id"], [F.desc("score"), F.asc("word")], k).select(
        "doc_id", F.col("rank").cast("int"), "word", "tf", "score")
