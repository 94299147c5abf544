"""From raw documents to token ids: the steps that prepare a training corpus, in order.

Every stage takes (spark, docs, folder of the tables) and returns a DataFrame; its result is written
as Parquet and read again for the next one.  All stages but the last return the columns of
``documents``, with ``n_chars`` kept true to the text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import byte_bpe, contamination, languages, lines, near_duplicates
from vitrine.llm.texts import checkpoint_folder


def readable_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in a language that the model can tell: one that is likelier than all others together.

    Those without any letter or text go too.  The rest without a ``lang`` get the language found.  If no
    document has a ``lang`` to learn from, all documents with letters stay as they are.
    """
    model = languages.train_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify_languages(docs, model)
    known = found.where((F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") > 0.5))
    return known.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many of them share; the last document with such a line keeps it."""
    index = lines.insert_documents(lines.empty_index(spark), docs)
    kept = lines.remove_shared_lines(index, docs, indexed=True).withColumn("n_chars", F.length("text").cast("long"))
    return kept.select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id."""
    return near_duplicates.keep_one_of_each_group(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    items = spark.read.parquet(f"{root}/benchmark.parquet")
    found = contamination.find_benchmark_passages(docs, items)
    return found.where(~contamination.contaminated()).select(*docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids per document, with a digest of the text that they decode to."""
    encoded = byte_bpe.encode_documents(docs)
    return encoded.select("doc_id", "lang", "source", "n_tokens", "token_ids", "decoded_sha256")


STAGES = [
    ("language identification", readable_languages),
    ("line deduplication", without_shared_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("byte-level BPE", as_token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over ``<root>/documents.parquet``; results are written to the shared checkpoint folder."""
    folder = f"{checkpoint_folder(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
