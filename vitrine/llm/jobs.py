"""Jobs over a folder of corpus tables; each takes (spark, folder) and reports on every document."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, contamination, languages, lines, near_duplicates, passages, quality, secrets, sharding, toxicity, word_bpe

SHARDS = 24


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def _remainder(n: int) -> Column:
    """The part of n that a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(n))


def _sha256(text: Column) -> Column:
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words per document, how many lie in passages that occur earlier, and a digest of the rest."""
    kept = passages.remove_repeated_passages(_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_words", "n_removed", _sha256(F.col("text")).alias("kept_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them are held out from training."""
    docs = _table(spark, root, "documents").withColumn("held_out", F.coalesce(_remainder(4) == 2, F.lit(False)))
    model = languages.train_language_model(docs.where("not held_out"))
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def shard_places(spark: SparkSession, root: str) -> DataFrame:
    """Each document's shard of SHARDS and its slot there, by a reproducible shuffle of all rows."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, root, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = sharding.assign_shards(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts by format, and all spans with those of random-looking strings."""
    found = secrets.find_secrets(_table(spark, root, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    every = F.array_sort(F.concat("known", "random"), lambda a, b: a["start"] - b["start"])
    return found.select("doc_id", *map(count, ("assign", "access", "hex")), _sha256(secrets.written(F.col("known"))).alias("base_sha256"), secrets.written(every).alias("spans"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a document is toxic; a fifth of them are held out from training."""
    docs = _table(spark, root, "documents").select("doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), "text")
    model = toxicity.train_toxicity_model(docs, _table(spark, root, "labels").where(_remainder(5) != 0))
    scored = toxicity.score_toxicity(docs, model).drop("text")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words per document that also stand in benchmark passages, and whether they are a twentieth or more."""
    found = contamination.find_benchmark_passages(_table(spark, root, "documents").select("doc_id", "text"), _table(spark, root, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), _sha256(F.array_join("items", ",")).alias("items_sha256"), contamination.contaminated().alias("contaminated"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines per document, how many go because many documents share them, and a digest of the rest."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    index = lines.insert_documents(lines.empty_index(spark), docs)
    kept = lines.remove_shared_lines(index, docs, indexed=True)
    return kept.select("doc_id", "n_lines", "n_dropped", _sha256(F.col("text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures of every document, and whether it and its source pass the rules."""
    judged = quality.judge_documents(_table(spark, root, "documents"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    encoded = byte_bpe.encode_documents(_table(spark, root, "documents").select("doc_id", "text"))
    return encoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), "decoded_sha256")


def word_token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids with word ends, and of what they decode to."""
    encoded = word_bpe.encode_documents(_table(spark, root, "documents").select("doc_id", "text"))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return encoded.select("doc_id", "n_tokens", F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to, and whether it is the one kept."""
    return near_duplicates.near_duplicate_groups(_table(spark, root, "documents"))
