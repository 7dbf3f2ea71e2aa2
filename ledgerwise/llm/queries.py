"""The corpus jobs over a folder of tables: each takes (session, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.byte_bpe import ByteBpe, encoding_digests
from ledgerwise.llm.decontaminate import find_contamination
from ledgerwise.llm.exact_dedup import duplicate_groups
from ledgerwise.llm.jaccard_join import similar_groups
from ledgerwise.llm.language import fit_language_model, predict_language
from ledgerwise.llm.main_text import extract_main_text
from ledgerwise.llm.piece_bpe import PieceBpe, piece_digests
from ledgerwise.llm.quality import fit_quality_model, score_quality
from ledgerwise.llm.ranked_search import search
from ledgerwise.llm.repeated_lines import without_repeated_passages
from ledgerwise.llm.token_files import read_token_files, write_token_files
from ledgerwise.llm.url_rules import Rule, judge_urls
from ledgerwise.session import ensure_checkpoint_dir, work_folder

BYTE_BPE = "byte_bpe_50k"
PIECE_BPE = "piece_bpe_32k.model"
END_TOKEN = 2
URL_RULES = (
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def held_out(key: str = "doc_id") -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 5 == 0, F.lit(False)).alias("held_out")


def table(spark: SparkSession, path: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{path}/{name}.parquet")


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's text without the passages that earlier documents have, and the lines taken out."""
    docs = table(spark, path, "documents").select("doc_id", "text")
    found = without_repeated_passages(docs)
    return found.select("doc_id", "text", "removed", F.size("removed").alias("n_removed"))


def exact_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return duplicate_groups(table(spark, path, "documents"))


def token_files(spark: SparkSession, path: str) -> DataFrame:
    """Write the corpus as token files and list the documents that the files hold."""
    docs, out = table(spark, path, "documents"), work_folder(spark, "token_files")
    with open(tokenizer_file(f"{BYTE_BPE}.json"), encoding="utf-8") as tokenizer:
        write_token_files(docs, tokenizer.read(), out, END_TOKEN)
    return read_token_files(spark, out)


def url_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Allow or block every page by its URL."""
    return judge_urls(table(spark, path, "pages"), URL_RULES, keep=["page_id"])


def text_quality(spark: SparkSession, path: str) -> DataFrame:
    """Score every document's quality with a model learned from the labelled ones."""
    docs, labels = table(spark, path, "documents"), table(spark, path, "labels")
    model = fit_quality_model(docs.select("doc_id", "text"), labels.filter(~held_out()))
    rows = docs.select("doc_id", held_out(), "text")
    return score_quality(rows, model, keep=["doc_id", "held_out"])


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """For every document the first one of its group of similar documents."""
    return similar_groups(table(spark, path, "documents"))


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Encode and decode every document, with digests of its token ids and of the decoded bytes."""
    bpe = ByteBpe.from_file(tokenizer_file(f"{BYTE_BPE}.tiktoken"))
    return encoding_digests(table(spark, path, "documents"), bpe, keep=["doc_id"])


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page."""
    return extract_main_text(table(spark, path, "pages"), keep=["page_id", "url"])


def languages(spark: SparkSession, path: str) -> DataFrame:
    """Predict every document's language with a model learned from the labelled ones."""
    docs = table(spark, path, "documents").select("doc_id", held_out(), "text", "lang")
    model = fit_language_model(docs.filter("NOT held_out"))
    return predict_language(docs, model, keep=["doc_id", "held_out"])


def benchmark_hits(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document stands in the benchmark, and in which of its items."""
    found = find_contamination(table(spark, path, "documents"), table(spark, path, "benchmark"), keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def piece_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Encode and decode every document with a SentencePiece model, with digests of its ids and of the decoded text."""
    bpe = PieceBpe.from_file(tokenizer_file(PIECE_BPE))
    return piece_digests(table(spark, path, "documents"), bpe, keep=["doc_id"])


def benchmark_neighbours(spark: SparkSession, path: str) -> DataFrame:
    """The documents that have most in common with each benchmark item, to see what a model may have learned it from."""
    return search(table(spark, path, "documents"), table(spark, path, "benchmark"))
