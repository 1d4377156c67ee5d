"""Cleans a table of documents and encodes what is left for training.

Each stage works on all documents that the one before it kept, and passes on
the columns of the table. `run` applies them in order, each result written to
the folder that the cluster shares before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.llm import decontaminate, language, pieces, secrets, simhash
from caseload.llm.queries import MOST_BITS, SHINGLE_WORDS, piece_model
from caseload.llm.staging import stage


def rows(docs: DataFrame) -> DataFrame:
    """The documents as one column `row`, so that no column of theirs can clash with one that a stage adds."""
    return docs.select(F.struct("*").alias("row"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that resemble no known language; fill in missing languages."""
    model = language.fit_language_model(docs)
    found = rows(docs).withColumn("found", language.predict_language(F.col("row.text"), model, reject_unlike=True))
    known = F.col("found.lang") != language.UNKNOWN
    filled = F.col("row").withField("lang", F.coalesce("row.lang", "found.lang"))
    return found.where(known).select(filled.alias("row")).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near-duplicates: that with the smallest id, or any if none has one.

    Rows are told apart by a key of their own, so that missing and repeated
    ids neither join different texts nor part equal ones.
    """
    # Written once, as the numbers may differ when they are computed again.
    keyed = stage(rows(docs).withColumn("number", F.monotonically_increasing_id()), "numbered")
    key = F.struct(F.col("row.doc_id").isNull().alias("no_id"), F.col("row.doc_id").alias("id"), "number")
    groups = simhash.near_duplicates(keyed.select(key.alias("key"), F.col("row.text").alias("text")),
                                     SHINGLE_WORDS, MOST_BITS, id_col="key")
    kept = groups.where("key = component_id").select(F.col("key.number").alias("number"))
    return keyed.join(kept, "number", "left_semi").select("row.*")


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item; those without text hold none and stay."""
    found = decontaminate.find_items(rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"), "row.text")
    return found.where("found.n_hit = 0").select("row.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark; every document stays."""
    found = secrets.find_secrets(rows(docs), "row.text")
    text = secrets.redact(F.col("row.text"), F.col("secrets"))
    clean = found.select(F.col("row").withField("text", text).alias("row"))
    return clean.select(F.col("row").withField("n_chars", F.length("row.text").cast("bigint")).alias("row")).select("row.*")


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document's id, language and source with its SentencePiece ids, for training."""
    ids = pieces.encode_pieces(F.col("text"), piece_model())
    return docs.select("doc_id", "lang", "source", ids.alias("ids")).withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("language", identify_language),
    ("near-duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("secrets", redact_secrets),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name)
    return docs
