"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the corpus
directory, which also contains the labels. Every stage except the last returns a subset of ``docs``, unmodified. Columns
other than ``doc_id`` and ``text`` may have any name and don't affect the result. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
import hashlib
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from clipwise.llm import packing, simhash
from clipwise.llm.corpus import files_checksum, read_table, filter_trusted_documents
from clipwise.llm.quality_classifier import MIN_SCORE, QualityClassifier
from clipwise.llm.quality_rules import QualityRules
from clipwise.llm.tokens import resolve_vocabulary_path
from clipwise.session import build_session
from clipwise.sources.scratch import new_scratch_path
from clipwise.sources.store import Store

SETTINGS = {
    "min_score": MIN_SCORE,
    "shingle_words": 3,
    "max_distance": 2,
    "capacity": 1024,
}
VOCABULARY_FILE = "byte_bpe_50k.json"


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the trusted subset of ``docs``.

    Each full text is scored independently, including duplicate rows and rows with a null id. Null text is treated as
    empty. If there are no trusted documents, all rows are kept.
    """
    return QualityClassifier.fit(filter_trusted_documents(docs, sf_dir), docs).keep(
        docs, SETTINGS["min_score"]
    )


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, are repetitive, or have n-grams unlike those of the trusted documents.

    Null and empty texts count as too short. Each full text is evaluated independently, including duplicate rows and
    rows with a null id. If there are no trusted documents, only the first two rules apply.
    """
    return QualityRules.fit(filter_trusted_documents(docs, sf_dir), docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per connected component of SimHash fingerprints within Hamming distance 2.

    The document with the smallest id is kept, once even if its row is duplicated. Full texts are hashed, and null text
    is treated as empty. Rows with a null id are always kept.
    """
    return simhash.drop_near_duplicates(
        docs, SETTINGS["shingle_words"], SETTINGS["max_distance"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's token ids, checksum and position.

    Long texts are split into several pieces. A null or empty text yields one piece containing only the EOS token.
    Duplicate rows and rows with a null id are packed like any other.
    """
    pieces = packing.split_into_pieces(
        docs,
        SETTINGS["capacity"],
        tokenizer_path=resolve_vocabulary_path(None, VOCABULARY_FILE),
    )
    packed = packing.pack_pieces(pieces, SETTINGS["capacity"]).withColumn(
        "ids_crc32", crc32("ids")
    )
    return packed.select(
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
    ("quality_classifier", filter_by_classifier),
    ("quality_rules", filter_by_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def prepare_corpus(spark: SparkSession, sf_dir: str, output_dir: str) -> Store:
    """Run all stages on the ``documents`` table. Each stage writes its output as Parquet for the next stage to read.

    Each output is committed under its stage name, so an interrupted run resumes after the last completed stage. The
    pipeline restarts from scratch if the input files, vocabulary, settings or stage list have changed.
    """
    docs = read_table(spark, sf_dir, "documents")
    store = Store(spark, output_dir)
    inputs = {
        name: files_checksum(spark, sf_dir, name) for name in ("documents", "labels")
    }
    vocabulary_hash = hashlib.sha256(
        Path(resolve_vocabulary_path(None, VOCABULARY_FILE)).read_bytes()
    ).hexdigest()
    inputs |= {
        "vocabulary": vocabulary_hash,
        "settings": SETTINGS,
        "stages": [name for name, _ in STAGES],
    }
    if store.notes.get("inputs") != inputs:
        store.reset()
    for name, stage in STAGES:
        if name not in store:
            store.replace(name, stage(spark, docs, sf_dir))
            store.commit(inputs=inputs)
        docs = store.read(name)
    return store


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline in a new shared scratch directory and return the output of the final stage."""
    final_stage, _ = STAGES[-1]
    return prepare_corpus(spark, sf_dir, new_scratch_path(spark, "corpus")).read(
        final_stage
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus. Resumes if it was stopped."
    )
    parser.add_argument(
        "corpus", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder for the result of each stage")
    parser.add_argument(
        "--master", help="where Spark runs, unless spark-submit says so"
    )
    args = parser.parse_args(argv)
    store = prepare_corpus(
        build_session("corpus", args.master), args.corpus, args.output
    )
    for name, _ in STAGES:
        print(f"{name}: {store.read(name).count()} rows")


if __name__ == "__main__":
    main()
