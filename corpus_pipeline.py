"""Turn a table of documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, docs, sf_dir), where
``sf_dir`` is the folder of tables, works on all that the step before kept, and
returns documents with the same columns; the last returns packed pieces.
``run`` stores the result of each step, so a lost executor never costs more than
the step it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm import mixing, near_duplicates, packing, pii, quality_classifier
from pricegap.llm.tables import read_table, stored, word_count


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    found = quality_classifier.classify(docs, read_table(spark, sf_dir, "labels"))
    return found.filter("kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest doc_id.

    Rows that repeat a doc_id stay or go together.
    """
    kept = near_duplicates.near_duplicates(docs).filter("kept").select(F.col("doc_id").alias("kept_id")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return pii.redact(pii.find_personal_data(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.emit_copies(mixing.mix_sources(docs, word_count(docs["text"])))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each piece of each document with its token ids, and where it lies in the training sequences."""
    pieces = packing.cut_documents(docs, packing.default_tokenizer(), with_ids=True)
    return packing.pack_pieces(stored(pieces, "packing-pieces"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("near duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
