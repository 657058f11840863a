"""Tests for the corpus queries and pipeline on sample, empty and edge-case tables."""

import zlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, col, expr, when

import corpus_pipeline
from clipwise.llm import queries, queries_sql
from clipwise.llm.corpus import is_held_out, read_table
from clipwise.session import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_documents,
    prose,
    words,
)

QUERIES = [
    queries.archived_pages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.embedding_duplicates,
    queries.sentencepiece_ids,
    queries.line_token_counts,
    queries.simhash_duplicates,
    queries.license_findings,
    queries.quality_verdicts,
    queries.packed_pieces,
    queries.token_alignments,
    queries.nearest_embeddings,
    corpus_pipeline.run,
]


def write_corpus(folder, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def verdict_rates_by_label(results_df, data_dir, verdict_col, label_col):
    """Return the positive rate of ``verdict_col`` per label on the held-out documents."""
    labels_df = read_table(results_df.sparkSession, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )
    held_out_df = results_df.join(labels_df.where(is_held_out(col("doc_id"))), "doc_id")
    return dict(
        held_out_df.groupBy("label").agg(avg(col(verdict_col).cast("int"))).collect()
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, sample_dir, tmp_path_factory):
    names = ("documents", "labels", "pages", "embeddings")
    tables = {name: read_table(spark, sample_dir, name).limit(0) for name in names}
    return write_corpus(tmp_path_factory.mktemp("empty"), **tables)


@pytest.mark.parametrize("query", QUERIES)
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


def test_archived_pages_match_reference_sql(
    spark, sample_dir, tmp_path, without_broadcasts
):
    html = expr(
        "CASE WHEN page_id % 3 = 1 THEN repeat('é', 50) WHEN page_id % 9 != 0 THEN html END"
    )
    folder = write_corpus(
        tmp_path, pages=read_table(spark, sample_dir, "pages").withColumn("html", html)
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{folder}/pages.parquet/*.parquet'"
        )
        expected = connection.sql(queries_sql.ARCHIVED_PAGES).to_arrow_table()
    assert_same_rows(queries.archived_pages(spark, folder).toArrow(), expected)


@pytest.mark.parametrize(
    ("query", "verdict", "label", "least_of_ones", "most_of_zeros"),
    [
        (queries.quality_scores, "predicted", "quality", 0.99, 0.05),
        (queries.quality_verdicts, "kept", "quality", 0.85, 0.05),
        (queries.toxicity_scores, "toxic", "toxic", 0.92, 0.01),
    ],
)
def test_predictions_match_held_out_labels(
    spark, large_dir, query, verdict, label, least_of_ones, most_of_zeros
):
    positive_rates = verdict_rates_by_label(
        query(spark, large_dir), large_dir, verdict, label
    )
    assert positive_rates[1] >= least_of_ones and positive_rates[0] <= most_of_zeros


def test_detects_and_classifies_abuse_in_every_language(spark, large_dir):
    labels = read_table(spark, large_dir, "labels").where(is_held_out(col("doc_id")))
    docs = read_table(spark, large_dir, "documents").join(
        labels.selectExpr("doc_id", "toxic AS label"), "doc_id"
    )
    scored = (
        queries.toxicity_scores(spark, large_dir)
        .join(docs.drop("text"), "doc_id")
        .toPandas()
    )
    abuse_flags = scored[list(queries.ABUSE_TYPE_COLUMNS)] >= 0.5
    rates = (
        scored.assign(has_kind=abuse_flags.any(axis=1))
        .groupby(["label", "lang"])[["toxic", "has_kind"]]
        .mean()
    )
    assert (
        abuse_flags.any().all()
        and (rates.loc[1] >= 0.5).all(axis=None)
        and (rates.loc[0] <= 0.03).all(axis=None)
    )


def test_quality_scores_ignore_held_out_labels_and_other_columns(
    spark, sample_dir, tmp_path
):
    flipped = when(is_held_out(col("doc_id")), 1 - col("quality")).otherwise(
        col("quality")
    )
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    docs = docs.select("doc_id", "text")
    labels = labels.withColumn("quality", flipped)
    folders = (sample_dir, write_corpus(tmp_path, documents=docs, labels=labels))
    before, after = (
        queries.quality_scores(spark, folder).select("doc_id", "score").collect()
        for folder in folders
    )
    assert dict(after) == pytest.approx(dict(before), abs=1e-6)


def test_license_fingerprint_and_checksum_columns(spark, tmp_path):
    folder = write_corpus(
        tmp_path,
        documents=documents(
            spark, [(1, None), (2, "Under CC BY-NC or the MIT License")]
        ),
    )
    assert sorted(collect_row_counts(queries.license_findings(spark, folder))) == [
        (1, 0, 0, None, None, "", "", 0.0),
        (2, 8, 2, 1, 6, "cc-by,mit", "cc-by,cc-by-nc,mit", 1.0),
    ]
    assert min(collect_row_counts(queries.simhash_duplicates(spark, folder))) == (
        1,
        "0" * 16,
        1,
    )
    assert min(collect_row_counts(queries.packed_pieces(spark, folder)))[:5] == (
        1,
        0,
        0,
        1,
        zlib.crc32(bytes([2, 0, 0, 0])),
    )


def test_pipeline_filters_and_deduplicates_documents(spark, tmp_path):
    clean = [(1000 + seed, prose(1000 + seed, 300)) for seed in range(300)]
    duplicates = [
        (doc_id + 1000, text + " " * (doc_id % 2)) for doc_id, text in clean[:40]
    ]
    noisy = [(doc_id + 2000, text.replace(" ", "$$$ ")) for doc_id, text in clean[:60]]
    repetitive = [(doc_id + 3000, f"{text} {text}") for doc_id, text in clean[:5]]
    null_id_doc = (None, prose(7000, 300))
    long_doc = (500, prose(7001, 6000))
    rows = [
        *clean,
        clean[0],
        *duplicates,
        *noisy,
        *repetitive,
        *make_edge_case_documents(),
        null_id_doc,
        null_id_doc,
        long_doc,
    ]
    labels = create_local_df(
        spark,
        [(doc_id, 1) for doc_id, _ in clean[::2] + repetitive],
        "doc_id long, quality int",
    )
    folder = write_corpus(
        tmp_path,
        documents=documents(spark, rows, ("score", "kept", "fingerprint")),
        labels=labels,
    )
    store = corpus_pipeline.prepare_corpus(spark, folder, f"{tmp_path}/output")
    classified, rule_filtered, deduplicated, pieces = (
        store.read(name) for name, _ in corpus_pipeline.STAGES
    )
    first_piece_counts = Counter(
        row.doc_id for row in pieces.where("piece = 0").collect()
    )
    assert sorted(
        doc_id
        for doc_id in first_piece_counts.elements()
        if 1000 <= (doc_id or 0) <= 9999
    ) == list(dict(clean))

    classified, rule_filtered, deduplicated = (
        collect_row_counts(df.select("doc_id", "text"))
        for df in (classified, rule_filtered, deduplicated)
    )
    assert Counter(rows) >= classified >= rule_filtered >= deduplicated
    assert first_piece_counts == Counter(
        doc_id for doc_id, _ in deduplicated.elements()
    )
    assert all(len(words(text)) >= 10 for _, text in rule_filtered)
    assert (
        rule_filtered[clean[0]],
        deduplicated[clean[0]],
        deduplicated[null_id_doc],
        deduplicated[long_doc],
    ) == (2, 1, 2, 1)
    lengths = [
        row.length
        for row in pieces.where(col("doc_id") == long_doc[0]).orderBy("piece").collect()
    ]
    assert len(lengths) > 10 and set(lengths[1:]) == {1024}


def test_interrupted_pipeline_resumes_unless_inputs_changed(
    spark, tmp_path, monkeypatch, capsys
):
    docs = documents(
        spark, [(doc_id, "text") for doc_id in range(5)], ("write", "_metadata")
    )
    folder = write_corpus(
        tmp_path,
        documents=docs,
        labels=create_local_df(spark, [], "doc_id long, quality int"),
    )
    args = [folder, f"{tmp_path}/output"]
    input_counts = []

    def drop_last_document(spark, docs, sf_dir):
        input_counts.append(docs.count())
        if len(input_counts) == 2:
            raise InterruptedError
        return docs.where(col("doc_id") != input_counts[-1] - 1)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", drop_last_document), ("second", drop_last_document)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.main(args)
    corpus_pipeline.main(args)
    assert (
        input_counts == [5, 4, 4]
        and capsys.readouterr().out == "first: 4 rows\nsecond: 3 rows\n"
    )

    documents(spark, [(5, "text")], ("write", "_metadata")).write.parquet(
        f"{folder}/documents.parquet", "append"
    )
    assert (
        corpus_pipeline.prepare_corpus(spark, *args).read("second").columns
        == docs.columns
    )
    assert input_counts[3:] == [6, 5]

    monkeypatch.setitem(corpus_pipeline.SETTINGS, "capacity", 512)
    corpus_pipeline.prepare_corpus(spark, *args)
    (tmp_path / corpus_pipeline.VOCABULARY_FILE).write_text("another vocabulary")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    for _ in range(2):
        corpus_pipeline.prepare_corpus(spark, *args)
    assert input_counts[5:] == [6, 5, 6, 5]
