"""Turns raw documents into token ids for training, in five stages.

Each stage is a function of (spark, docs, sf_dir): it gets the documents that the
stage before it kept and returns its own, with the columns of ``documents``; the
last returns token ids. ``sf_dir`` is the folder of the other tables. Between
stages the documents are written to the shared folder, so a lost executor costs
at most one stage.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.llm import leaks, near_copies, pieces, privacy, quality
from salesmart.sources.shared import stored

KEY_SETTING = "salesmart.privacy.key"


def reject_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that pass the quality rules."""
    return quality.keep_good(docs, quality.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document, that with the least id, of each group of near copies."""
    return near_copies.keep_one_each(docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that hold no benchmark item."""
    return leaks.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Puts surrogates in place of personal data.

    The session setting ``salesmart.privacy.key`` holds the secret key. Without it a run makes its
    own and forgets it, so the same person gets other surrogates in the next run.
    """
    return privacy.pseudonymise(docs, spark.conf.get(KEY_SETTING, None) or token_hex(32)).withColumn("n_chars", F.length("text").cast("bigint"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents that are left."""
    return pieces.encode_texts(docs, pieces.load_pieces(pieces.default_model()))


STAGES = [
    ("quality rules", reject_junk),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_items),
    ("personal data", replace_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
