"""What filtering does to the make-up of a corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The same for DuckDB, over views named `documents` and `labels`.
LANGUAGE_MIX = """
WITH judged AS (
  SELECT doc_id, bool_or(coalesce(quality = 0, false) OR coalesce(toxic = 1, false)) AS bad
  FROM labels WHERE doc_id IS NOT NULL GROUP BY doc_id),
counted AS (
  SELECT source, lang, count(*) AS documents, count(j.doc_id) AS labelled, count(*) FILTER (WHERE bad) AS rejected
  FROM documents d LEFT JOIN judged j ON d.doc_id = j.doc_id GROUP BY source, lang)
SELECT source, lang, documents, labelled, rejected, rejected / nullif(labelled, 0) AS rejected_share,
  documents / sum(documents) OVER (PARTITION BY source) AS share_before,
  (documents - rejected) / nullif(sum(documents - rejected) OVER (PARTITION BY source), 0) AS share_after
FROM counted
"""


def language_mix(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each source's languages, before and after documents with a bad label are dropped.

    docs has doc_id, source and lang, labels has doc_id, quality and toxic. A label of quality 0 or toxic 1
    rejects its document; of several labels one such is enough, and documents without any stay. Returns for
    each source and lang, nulls being values of their own: documents, labelled, rejected, rejected_share (of the labelled ones; null
    if there are none), share_before and share_after (of the source's documents; the latter null if none is left).
    """
    bad = F.coalesce(F.col("quality") == 0, F.lit(False)) | F.coalesce(F.col("toxic") == 1, F.lit(False))
    judged = labels.where("doc_id is not null").groupBy("doc_id").agg(F.bool_or(bad).alias("_bad"))
    counted = docs.select("doc_id", "source", "lang").join(judged, "doc_id", "left").groupBy("source", "lang").agg(
        F.count(F.lit(1)).alias("documents"), F.count("_bad").alias("labelled"), F.count_if("_bad").alias("rejected"))
    source, left = Window.partitionBy("source"), F.col("documents") - F.col("rejected")
    return counted.select(
        "source", "lang", "documents", "labelled", "rejected", F.try_divide("rejected", "labelled").alias("rejected_share"),
        (F.col("documents") / F.sum("documents").over(source)).alias("share_before"), F.try_divide(left, F.sum(left).over(source)).alias("share_after"))
