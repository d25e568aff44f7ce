"""Bounded samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Up to ``most`` documents of each ``label`` value, those of smallest hashed id.

    ``labels`` gives the ``label`` of a ``doc_id``. Rows without label, id or text are left
    out. A count of each value first tells below which hash its sample must lie, so few more
    than that are ranked, however many rows share a value. Texts are read last and never
    shuffled; those that are null make the sample smaller.
    """
    named = docs.select("doc_id").join(labels.select("doc_id", label), "doc_id") if labels is not docs else docs.select("doc_id", label)
    named = named.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    sizes = named.groupBy(F.col(label).alias("value")).agg(F.count("*").alias("size"))
    keys = named.withColumn("pick", F.xxhash64("doc_id")).join(F.broadcast(sizes), F.col(label) == F.col("value"))
    keys = keys.where((F.col("pick") / 2.0**64 + 0.5) * F.col("size") <= 2 * most + 50)
    order = Window.partitionBy(label).orderBy("pick", "doc_id")
    keys = keys.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    texts = docs.where(F.col("text").isNotNull())
    if labels is docs:
        return texts.select("doc_id", "text", label).where(F.col(label).isNotNull()).join(F.broadcast(keys.select("doc_id").distinct()), "doc_id")
    return texts.select("doc_id", "text").join(F.broadcast(keys.select("doc_id", label).distinct()), "doc_id")
