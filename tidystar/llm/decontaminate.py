"""Find documents that contain benchmark items, however long the documents are.

An item counts as contained when at least a given share of its distinct word shingles occur
in the document.  Items are partitioned by size.  The sketch of an item is a bottom-k MinHash,
its shingles with the smallest hashes, and k follows from the largest item of the partition: more than the shingles
that a contained item may miss.  So every document that contains an item holds a shingle of its
sketch, whatever its own length.  These candidates are then verified on all shingles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidystar.llm.expressions import let, shingle_hashes, split_words
from tidystar.session import materialize

#: A sketch table of more rows (16 bytes each) is joined by a shuffle instead of broadcast.
BROADCAST_ROWS = 500_000
_GAP = r"[^\p{L}\p{N}]+"


def _shingles(text: str, size: int) -> Column:
    """Hashes of runs of words; case and everything between letters and digits is ignored."""
    return let(split_words(F.lower(text), _GAP), lambda words: shingle_hashes(words, size))


def contained_items(docs: DataFrame, items: DataFrame, size: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", item_id: str = "item_id", text: str = "text"
                    ) -> DataFrame:
    """(doc_id, item_id, n_shared, n_item, containment) for each item found in a document.

    Items of fewer than ``size`` words have no shingle and are found nowhere; neither are rows
    with a null id.  Rows that share an id are judged one by one and reported once.
    """
    partition = F.floor(F.log2(F.size("shingles"))).cast("int")
    items = (items.filter(F.col(item_id).isNotNull())
             .select(F.col(item_id).alias("item_id"),
                     F.sort_array(F.array_distinct(_shingles(text, size))).alias("shingles"))
             .filter(F.size("shingles") > 0).withColumn("partition", partition))
    items = materialize(items, "benchmark-shingles")
    largest = F.pow(2, F.col("partition") + 1) - 1
    sketch_size = (F.floor(largest * (100 - percent) / 100) + 1).cast("int")
    sketches = materialize(items.select(
        "item_id", F.size("shingles").alias("n_item"),
        F.explode(F.slice("shingles", F.lit(1), sketch_size)).alias("shingle")), "sketches")
    if sketches.count() <= BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    docs = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"),
                                                         F.col(text).alias("text"))
    probes = docs.select("doc_id", _shingles("text", size).alias("own")) \
        .select("doc_id", F.size("own").alias("n_doc"), F.explode("own").alias("shingle"))
    pairs = materialize(probes.join(sketches, "shingle")
                        .filter(F.col("n_doc") * 100 >= F.col("n_item") * percent)
                        .select("doc_id", "item_id").distinct(), "containment-candidates")
    texts = docs.join(pairs.select("doc_id").distinct(), "doc_id", "left_semi") \
        .select("doc_id", _shingles("text", size).alias("own"))
    shared = F.size(F.array_intersect("shingles", "own"))
    return (texts.join(pairs, "doc_id").join(items, "item_id")
            .select("doc_id", "item_id", shared.alias("n_shared"), F.size("shingles").alias("n_item"))
            .filter(F.col("n_shared") * 100 >= F.col("n_item") * percent)
            .groupBy("doc_id", "item_id", "n_item").agg(F.max("n_shared").alias("n_shared"))
            .select("doc_id", "item_id", F.col("n_shared").cast("long").alias("n_shared"),
                    F.col("n_item").cast("long").alias("n_item"),
                    (F.col("n_shared") / F.col("n_item")).alias("containment")))
