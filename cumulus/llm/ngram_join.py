"""Texts linked by an exact join on the Jaccard similarity of their word n-grams.

Candidates must share a prefix n-gram under several different orders of all
n-grams: the first puts rare ones first and finds the candidates, the others go
by unrelated hashes and thin them out before any full sets are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cumulus.llm.near_duplicates import confirmed
from cumulus.llm.rare_first import open_pairs, rare_prefixes, reaches, share_prefix
from cumulus.llm.staging import stored
from cumulus.operators.graph import linked_components


def jaccard_groups(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", k: int = 4, similar: int = 85, orders: int = 3
) -> DataFrame:
    """The group that each text belongs to by links of at least ``similar`` hundredths.

    Two texts link when ``100 * common >= similar * all`` holds for their sets
    of distinct ``k``-word n-grams; no link is missed.  Returns ``(doc_id,
    n_shingles, component_id)`` per row, ``component_id`` being the smallest id
    reachable over links.

    Texts with equal sets are compared once.  The holders of a prefix n-gram
    are first compared with the most central of them; after that only pairs
    from different groups are, so many copies of a text make no more pairs than
    there are copies.  Texts of fewer words have their whole sequence as one
    n-gram.  Texts without words, and rows with a null id, are linked with
    nothing.  Ids should not repeat; of rows that share one, one is compared.
    """
    sized = rare_prefixes(docs, doc_id, text, k, similar, orders)
    sets = sized.groupBy("set_a", "set_b").agg(F.min("id").alias("rep"))
    members = stored(sized.select("id", "size", "set_a", "set_b").join(sets, ["set_a", "set_b"]).select("id", "size", "rep"), "ngram-sets")
    reps = sized.dropDuplicates(["id"]).join(members.where("id = rep").select("id").distinct(), "id", "left_semi")
    entries = reps.select("id", "size", F.inline(F.col("prefixes")[0]))
    central = F.min_by(F.struct("id", "size", "place"), F.struct(F.col("place") / F.col("size"), "id"))
    buckets = entries.groupBy("shingle").agg(F.count(F.lit(1)).alias("n"), central.alias("hub")).where("n > 1")
    entries = stored(entries.join(buckets.drop("n"), "shingle"), "ngram-entries")
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).dropDuplicates(["id"])

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the candidate pairs that pass the other orders and then the full comparison."""
        some = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        known = reps.join(some, "id", "left_semi").select("id", F.struct("size", "prefixes").alias("own"))
        both = pairs.join(known.select(F.col("id").alias("a"), F.col("own").alias("x")), "a").join(
            known.select(F.col("id").alias("b"), F.col("own").alias("y")), "b")
        for order in range(1, orders):
            both = both.where(share_prefix("x", "y", order, similar))
        left = stored(both.select("a", "b"), "ngram-pairs")
        some = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        return stored(confirmed(left, texts.join(some, "id", "left_semi"), k, similar), "ngram-links")

    near_hub = entries.where("id != hub.id").where(reaches(F.col("size"), F.col("place"), F.col("hub.size"), similar)).where(
        reaches(F.col("hub.size"), F.col("hub.place"), F.col("size"), similar))
    links = linked(near_hub.select(F.greatest("id", "hub.id").alias("a"), F.least("id", "hub.id").alias("b")).distinct())
    groups = linked_components(links, "a", "b").withColumnRenamed("node", "id")
    labelled = entries.drop("hub").join(groups, "id", "left").withColumn("label", F.coalesce("component_id", "id"))
    rest = stored(open_pairs(labelled.drop("component_id"), similar), "ngram-open")
    groups = linked_components(links.unionByName(linked(rest)), "a", "b").withColumnRenamed("node", "rep")
    found = members.join(groups, "rep", "left").select("id", "size", F.coalesce("component_id", "rep").alias("component_id"))
    return docs.select(F.col(doc_id).alias("id")).join(found.dropDuplicates(["id"]), "id", "left").select(
        F.col("id").alias(doc_id), F.coalesce("size", F.lit(0)).cast("long").alias("n_shingles"),
        F.coalesce("component_id", "id").alias("component_id"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word sequences."""
    return jaccard_groups(spark.read.parquet(f"{folder}/documents.parquet"))
