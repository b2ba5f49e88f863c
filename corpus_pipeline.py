"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents its predecessor kept and returns documents with
the same columns; the last returns packed token ids.  :func:`run` writes every
stage's result as Parquet to the session's shared folder and reads it back, so
a failed run loses at most one stage.

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/sequences")

The input folder holds ``documents.parquet`` (doc_id, text, lang, source,
n_chars) and ``labels.parquet`` (doc_id, quality, toxic).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songlens.llm import jaccard_join, line_dedup, line_quality, mixing, packing
from songlens.runtime import store


def _with_length(docs: DataFrame) -> DataFrame:
    """``n_chars`` brought in line with a changed text."""
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or consist mostly of boilerplate lines."""
    model = line_quality.train_line_field(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return line_quality.judge_quality(docs, model).where("kept").select(docs.columns)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that ten or more documents share."""
    return _with_length(line_dedup.drop_shared_lines(docs).select(docs.columns))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates; rows without an id stay."""
    classes = jaccard_join.near_duplicate_classes(docs)
    return docs.join(classes.where("doc_id != class_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents from the sources to their target weights; a document taken twice gives two rows."""
    quality = mixing.label_weights(spark.read.parquet(f"{sf_dir}/labels.parquet"))
    mix = mixing.mix_sources(docs, quality=quality).groupBy(F.col("doc_id").alias("id")).agg(F.max("copies").alias("copies"))
    taken = docs.join(mix.where("copies > 0"), F.col("doc_id").eqNullSafe(F.col("id")))
    return taken.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select([docs[c] for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 2048 ids."""
    return packing.pack_documents(docs, packing.tokenizer_path())


STAGES = [
    ("quality rules", keep_good_documents),
    ("shared lines", remove_shared_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
