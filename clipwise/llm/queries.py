"""Queries that apply each corpus operator to a full table, with the signature ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from clipwise.llm import (
    embedding_dedup,
    licenses,
    packing,
    sentence_pieces,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from clipwise.llm.alignment import Alignment
from clipwise.llm.bit_search import BitIndex
from clipwise.llm.corpus import (
    is_held_out,
    read_table,
    read_training_labels,
    filter_trusted_documents,
)
from clipwise.llm.license_templates import BASE_PHRASES
from clipwise.llm.quality_classifier import MIN_SCORE, QualityClassifier
from clipwise.llm.quality_rules import QualityRules
from clipwise.operators.joins import join_lookup_tables
from clipwise.sources.scratch import materialize, new_scratch_path

MIN_TOXIC_PROBABILITY = 0.5
ABUSE_TYPE_COLUMNS = ("p_kind_1", "p_kind_2", "p_kind_3", "p_kind_4")

# Embeddings whose id is a multiple of this value are used as nearest-neighbour queries.
QUERY_STRIDE = 20

_RESPONSE_BYTES = 256


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive and return each page's payload size, digest and record type."""
    archive_dir = new_scratch_path(spark, "archive")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir)
    content = struct(
        length("payload").cast("long").alias("bytes"),
        sha2("payload", 256).alias("digest"),
    )
    records = warc.read_archive(spark, archive_dir).withColumn("content", content)
    records = materialize(
        records.select(
            "page_id", "record_id", "record_type", "refers_to_record", "content"
        )
    )

    # Revisit records have no payload, so look up the size and digest from the response they reference.
    responses, revisits = (
        records.filter(col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.selectExpr(
        "record_id AS refers_to_record", "page_id AS refers_to", "content"
    ).distinct()
    join_key = "refers_to_record"
    resolved = join_lookup_tables(
        revisits.drop("content"),
        {join_key: originals},
        "record_id",
        row_bytes={join_key: _RESPONSE_BYTES},
    )
    return responses.unionByName(resolved, allowMissingColumns=True).selectExpr(
        "page_id",
        "content.bytes AS payload_bytes",
        "content.digest AS payload_digest",
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained on positive labels and the unlabelled corpus."""
    docs = read_table(spark, data_dir, "documents")
    score = QualityClassifier.fit(filter_trusted_documents(docs, data_dir), docs).score(
        col("text")
    )
    scored = docs.select(
        "doc_id", is_held_out(col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= MIN_SCORE).cast("int"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and probability of each learned abuse type."""
    docs = read_table(spark, data_dir, "documents")
    examples = toxicity.build_labelled_examples(
        docs, read_training_labels(spark, data_dir), ["toxic"]
    )
    probabilities = toxicity.ToxicityChain.fit(
        examples, ["toxic"], learned=ABUSE_TYPE_COLUMNS
    ).predict(docs)
    is_toxic = (col("toxic") >= MIN_TOXIC_PROBABILITY).eqNullSafe(True)
    return probabilities.select(
        "doc_id",
        col("toxic").alias("score"),
        is_toxic.alias("toxic"),
        *ABUSE_TYPE_COLUMNS,
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbour count at cosine similarity >= 0.9 and its near-duplicate group."""
    return embedding_dedup.find_near_duplicates(
        read_table(spark, data_dir, "embeddings")
    )


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, its token count and whether the ids decode to the original text."""
    encoded = sentence_pieces.encode(read_table(spark, data_dir, "documents"))
    return encoded.select(
        "doc_id", size("ids").cast("long").alias("n_tokens"), "ids", "lossless"
    )


def line_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens allocated to each line of each document, including the title line."""
    text = col("text")
    return token_counts.count_by_section(
        read_table(spark, data_dir, "documents"), text, token_counts.line_sections(text)
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group at Hamming distance <= 2."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, top similarity and match positions for the four most common licenses."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    findings = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin([phrase.label for phrase in BASE_PHRASES]),
    )
    return findings.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start_word").alias("first_word"),
        array_max("base.start_word").alias("last_word"),
        format_labels(col("base")).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("score"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition counts, its n-gram likelihood ratio and whether it passes the quality rules."""
    docs = read_table(spark, data_dir, "documents")
    return QualityRules.fit(filter_trusted_documents(docs, data_dir), docs).judge(docs)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 1024-token sequences and return each piece's position and token id checksum."""
    pieces = packing.split_into_pieces(read_table(spark, data_dir, "documents"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizers on each document and return alignment and link frequency stats with a digest of the groups."""

    def hash_groups(groups: Column) -> Column:
        return when(groups != "", sha2(groups, 256)).otherwise("")

    alignment = Alignment.of(read_table(spark, data_dir, "documents"))
    return alignment.documents(alignment.link_counts(), hash_groups).withColumnRenamed(
        "groups", "groups_sha256"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th embedding, using one-bit quantisation."""
    vectors = read_table(spark, data_dir, "embeddings")
    return BitIndex.build(vectors).search(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), k=20
    )
