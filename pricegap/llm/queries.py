"""Every operator applied to the stored tables with production parameters.

Each job takes (spark, root), where ``root`` is a folder of tables, and returns
its result over all rows.  Jobs keep intermediate tables in new folders under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricegap.llm import (collocations, language_id, language_model, mixing, near_duplicates, packing, pii,
                          quality_classifier, ranked_search, repeated_passages, rules, sharding, topk)
from pricegap.llm.tables import read_table, stored, word_count

SHARDS = 8


def mix_by_source(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    docs = read_table(spark, root, "documents")
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes")
    mixed = mixing.mix_sources(sizes, F.col("size"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken", "copies")


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in each document: counts by kind and all spans."""
    found = pii.find_personal_data(read_table(spark, root, "documents").select("doc_id", "text"))
    spans = F.col("spans")
    counts = [pii.count_spans(spans, kind).alias(f"n_{kind}") for kind in pii.CERTAIN]
    base = F.filter(spans, lambda s: s["kind"].isin(*pii.CERTAIN))
    return found.select("document.doc_id", *counts,
                        F.sha2(pii.span_text(base), 256).alias("base_sha256"),
                        pii.span_text(spans).alias("spans"))


def packed_sequences(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    pieces = packing.cut_documents(docs, tokenizer or packing.default_tokenizer())
    return packing.pack_pieces(stored(pieces, "packing-pieces"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def balanced_shards(spark: SparkSession, root: str, last_map: str | None = None,
                    next_map: str | None = None) -> DataFrame:
    """Each document's shard of eight, nearly equal in bytes, and its place there.

    ``last_map`` is the folder of the slot map that an earlier run wrote, to go on from.  The map with
    its next version goes to ``next_map``, a new folder, or else among the intermediate tables.
    """
    docs = read_table(spark, root, "documents")
    text = F.coalesce("text", F.lit(""))
    records = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                          F.crc32(text).alias("text_crc32"))
    records = stored(sharding.with_virtual_slot(records, ["doc_id", "text_crc32"]), "shard-records")
    placed, slot_map = sharding.shard_records(records, SHARDS, ["doc_id", "text_crc32", "size"],
                                              last=spark.read.parquet(last_map) if last_map else None)
    if next_map:
        slot_map.write.parquet(next_map)
    else:
        stored(slot_map, "shard-map")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches, by integer inner product, of every fiftieth vector."""
    vectors = read_table(spark, root, "embeddings").select(
        "vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("real"))
    finite = vectors.filter(~F.exists("real", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = finite.select("vec_id", F.transform("real", lambda x: F.floor(256 * x)).alias("vector"))
    return topk.top_k(whole, F.col("vec_id") % 50 == 0, 5)


def unrepeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What remains of each document without passages of 100 bytes that occur earlier."""
    done = repeated_passages.remove_repeated_passages(read_table(spark, root, "documents"))
    return done.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failure bits and the current policy's verdict for each document."""
    ledger = rules.rule_ledger(read_table(spark, root, "documents").select("doc_id", "text"))
    kept = rules.apply_policy(ledger, max(rules.POLICIES))
    base = F.col("failures").bitwiseAND(F.lit(rules.policy_mask(1))) != 0
    return kept.select("document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                       "n_repeat_words", base.alias("base_failed"), "kept", "failures")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The co-trained classifier's scores and verdict for each document."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang", "source")
    found = quality_classifier.classify(docs, read_table(spark, root, "labels"))
    return found.select("document.doc_id", "content_score", "metadata_score", "score", "kept")


def language_model_scores(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """How likely each document's text is, by word counts and with the attention model."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return language_model.score_texts(docs, vocabulary or language_model.default_vocabulary())


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from those outside a held-out quarter."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    found = language_id.identify_languages(docs.withColumn("held_out", held_out), ~F.col("held_out"))
    return found.select("document.doc_id", "document.held_out", "lang_pred", "score", "accepted")


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.mine_collocations(read_table(spark, root, "documents"))


def benchmark_matches(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
