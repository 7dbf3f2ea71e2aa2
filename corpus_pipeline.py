"""From raw documents to token ids: the corpus operators as one pipeline.

Each stage is a function of (session, documents, folder of tables). Its result
is written as Parquet and read again as the next stage's documents, so a stage
that fails can start over from what the one before it has kept. Stages keep
every column of the documents as it is, whatever its name; rows that share an
id but not their text are documents of their own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.byte_bpe import ByteBpe, encode_texts
from ledgerwise.llm.decontaminate import find_contamination
from ledgerwise.llm.exact_dedup import distinct_texts
from ledgerwise.llm.jaccard_join import similar_groups
from ledgerwise.llm.language import UNDETERMINED, fit_language_model, predict_language
from ledgerwise.llm.queries import BYTE_BPE, held_out, table, tokenizer_file
from ledgerwise.session import work_folder

LEAST_LANGUAGE_SCORE = 0.5
KEPT = "kept_columns"


def packed(docs: DataFrame) -> DataFrame:
    """Ids and texts, and the other columns in one of their own, where an operator's new columns can't replace them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("here"), *others).alias(KEPT))


def unpacked(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``found`` with the columns of ``docs``."""
    return found.select(*(F.col(c) if c in ("doc_id", "text") else F.col(f"{KEPT}.`{c}`") for c in docs.columns))


def identify_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the documents whose language can be told; null and empty texts, and those without letters, go."""
    model = fit_language_model(docs.filter(~held_out()))
    found = predict_language(packed(docs), model)
    known = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return unpacked(found.filter(known), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep one of the documents that are equal but for their white space."""
    return unpacked(distinct_texts(packed(docs)), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    key = F.struct(F.coalesce("doc_id", F.lit((1 << 63) - 1)).alias("id"), F.xxhash64("text").alias("version"))
    groups = similar_groups(docs.select(key.alias("key"), "text"), key="key")
    others = groups.filter("key != component_id").select(F.col("key").alias("other")).distinct()
    return docs.join(others, key == F.col("other"), "left_anti")


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the documents that share no passage with the benchmark."""
    found = find_contamination(packed(docs), table(spark, path, "benchmark"))
    return unpacked(found.filter("n_hit = 0"), docs)


def encode(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Token ids of each document, their number, and whether decoding them gives back the text."""
    bpe = ByteBpe.from_file(tokenizer_file(f"{BYTE_BPE}.tiktoken"))
    return encode_texts(docs, bpe, keep=[c for c in docs.columns if c != "text"])


STAGES = [
    ("identify language", identify_language),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("drop benchmark texts", drop_benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents in ``path``."""
    docs, folder = table(spark, path, "documents"), work_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        out = os.path.join(folder, str(number))
        stage(spark, docs, path).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
