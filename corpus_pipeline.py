"""Build packed training sequences from raw documents.

    spark-submit --py-files rowtide.zip corpus_pipeline.py <data folder> <output folder>

The pipeline removes toxic documents, exact duplicates, near duplicates and documents that overlap
the benchmark, then tokenizes and packs the rest. Each stage writes Parquet that the next one reads.
All stages but the last preserve their input columns, regardless of name. Null text is treated as
empty, ids may be null, duplicate rows are removed by the second stage, and empty input produces no
sequences.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rowtide.llm.corpus import Corpus
from rowtide.llm.decontamination import drop_contaminated
from rowtide.llm.exact_dedup import drop_exact_duplicates
from rowtide.llm.near_dedup import drop_near_duplicates
from rowtide.llm.packing import pack_pieces
from rowtide.llm.queries import TOXICITY_THRESHOLD, WORD_TOKENIZER
from rowtide.llm.tokens import tokenize_documents, resolve_tokenizer_path
from rowtide.llm.toxicity import drop_toxic, train_toxicity
from rowtide.session import build_session, create_scratch_folder
from rowtide.sources.files import HadoopPath, write_once


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on ``docs`` and the labels in ``sf_dir``, then drop toxic documents."""
    model = train_toxicity(docs, Corpus(spark, sf_dir).labels("toxic"))
    return drop_toxic(docs, model, TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents whose text differs only in whitespace, keeping the first."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each cluster of near duplicates."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with the benchmark in ``sf_dir``."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).table("benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, sequence and offset."""
    pieces = tokenize_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), by_word=True
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids"))).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's result is written under ``output``, so a rerun skips completed stages. If
    ``output`` is omitted, results go to a temporary directory removed when the application ends.
    """
    output_dir = output or create_scratch_folder(spark, "corpus")
    docs = Corpus(spark, sf_dir).whole_documents()
    for name, stage in STAGES:
        target = HadoopPath(spark, f"{output_dir}/{name}")
        if not target.is_complete():
            write_once(stage(spark, docs, sf_dir), target.path)
        docs = spark.read.parquet(target.path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
