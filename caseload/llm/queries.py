"""Named jobs (spark, data_dir) -> DataFrame over the text tables of a folder.

Vocabulary files come from the folder that the environment variable
TOKENIZER_DIR names. Digests in the results stand for long values, so that
two runs can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import ball_search, decontaminate, fertility, language, merkle, page_text, passages, pieces
from caseload.llm import secrets, simhash, token_files, toxicity
from caseload.session import new_work_dir

SHINGLE_WORDS, MOST_BITS = 4, 4
#: Words that a passage must share with an earlier document to be removed.
REPEAT_WORDS = 13
BEST_DOCUMENTS = 10
#: The id that ends each document in token files.
END_ID = 2
TOXIC_FROM = 0.3


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def piece_model() -> bytes:
    """The SentencePiece vocabulary."""
    return pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out() -> Column:
    """Whether a document is kept from training, to measure models on: a quarter, by the id's checksum."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def _digest(parts: Column) -> Column:
    return F.sha2(F.array_join(parts, ","), 256)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page and its length in characters."""
    pages = _read(spark, data_dir, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("bigint").alias("n_chars"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts per kind and all places, with a digest of the pattern matches."""
    found = secrets.find_secrets(_read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")

    def places(spans: Column) -> Column:
        return F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"].isin(*secrets.PATTERNS))
    return found.select("doc_id", *map(count, secrets.PATTERNS), _digest(places(by_pattern)).alias("base_sha256"),
                        F.array_join(places(F.col("secrets")), ",").alias("spans"))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text decoded from them, as counts and digests."""
    found = _read(spark, data_dir, "documents").select(
        "doc_id", pieces.round_trip(F.col("text"), piece_model()).alias("found"))
    return found.select("doc_id", F.size("found.ids").cast("bigint").alias("n_tokens"),
                        _digest(F.col("found.ids").cast("array<string>")).alias("ids_sha256"),
                        F.sha2("found.decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents hold passages of benchmark items, how many of their words, and of which items."""
    found = decontaminate.find_items(_read(spark, data_dir, "documents").select("doc_id", "text"),
                                     _read(spark, data_dir, "benchmark"))
    return found.select("doc_id", "found.n_words", "found.n_hit",
                        F.size("found.items").cast("bigint").alias("n_items"),
                        _digest(F.col("found.items")).alias("items_sha256"),
                        (F.col("found.n_hit") > 0).alias("contaminated"))


def document_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token file and describe each one as read back from it."""
    vocabulary = pieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    path = new_work_dir(spark, "token-file")
    token_files.write_token_file(_read(spark, data_dir, "documents"), path, vocabulary, END_ID)
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_fertility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repetition and tokenizer measures of every document, and whether it passes the quality rules."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "lang", "text")
    return fertility.judge_fertility(docs, piece_model()).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", *fertility.MEASURES)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document and the group of near-duplicates that it belongs to."""
    found = simhash.near_duplicates(_read(spark, data_dir, "documents"), SHINGLE_WORDS, MOST_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the held-out quarter."""
    docs = _read(spark, data_dir, "documents")
    model = language.fit_language_model(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"),
                        language.predict_language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, by a model that never saw the held-out quarter's labels."""
    docs = _read(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read(spark, data_dir, "labels").where(~held_out()).select("doc_id", "toxic")
    model = toxicity.fit_toxicity_model(docs.join(labels, "doc_id"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The Merkle proof of every document, and whether it still leads to the root after some texts were altered.

    The documents with an even checksum of their id are checked with all line
    ends deleted from their text, as a careless copy of the table might.
    """
    docs = _read(spark, data_dir, "documents")
    fields = [docs[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    altered = merkle.row_hash(*fields[:-1], F.translate("text", "\n", ""))
    is_altered = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    leaves = docs.select("doc_id", "source", merkle.row_hash(*fields).alias("leaf"),
                         F.when(is_altered, altered).alias("altered"))
    proven = merkle.prove_rows(leaves, F.col("source"), F.col("doc_id"), F.col("leaf"))
    siblings = F.transform("proof", lambda step: F.lower(F.hex(F.concat(step["left"], step["right"]))))
    folded = merkle.fold_proof(F.coalesce("row.altered", "leaf"), F.col("proof"))
    return (proven.withColumn("folded_root", folded)
            .select("row.doc_id", "leaf", "subroot", "root", F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
                    "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document are left without the passages that earlier documents have."""
    found = passages.remove_repeats(_read(spark, data_dir, "documents"), REPEAT_WORDS)
    removed = F.aggregate("repeats", F.lit(0).cast("bigint"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2("clean_text", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their terms."""
    return ball_search.rank_documents(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"),
                                      BEST_DOCUMENTS, "item_id")
