"""Tests for the corpus queries on the shared tables, and on edge-case and empty tables."""

import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from fleetlake.llm import queries
from fleetlake.llm.tokens import get_tokenizer_path
from tests.llm.test_simhash import reference_simhash
from tests.support import assert_rows, table


@pytest.fixture(scope="module")
def docs(medium_tables):
    return {row["doc_id"]: row for row in table(medium_tables, "documents")}


@pytest.fixture(scope="module")
def quality(medium_tables):
    return {row["doc_id"]: row["quality"] for row in table(medium_tables, "labels")}


def expected_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def test_packed_piece_checksums_match_token_ids(spark, medium_tables, docs):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER_FILENAME)))
    token_ids = {
        doc_id: [*tokenizer.encode(row["text"], add_special_tokens=False).ids, 1]
        for doc_id, row in docs.items()
    }
    pieces = queries.packed_pieces(spark, medium_tables).collect()
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            np.array(token_ids[row.doc_id][row.start : row.start + row.length], "<u4")
        )
    total_tokens = sum(map(len, token_ids.values()))
    assert (
        sum(row.length for row in pieces)
        == total_tokens
        > 0.99 * 2048 * len({row.sequence_id for row in pieces})
    )


def test_language_predictions_are_accurate_on_held_out_fold(spark, medium_tables, docs):
    actual = queries.document_languages(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: expected_fold(doc_id, 4) == 2 for doc_id in docs
    }
    assert (
        np.mean(
            [
                row.lang_pred == docs[row.doc_id]["lang"]
                for row in actual
                if row.held_out
            ]
        )
        > 0.98
    )


def test_url_verdicts_match_reference_sql(spark, medium_tables):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{medium_tables}/pages.parquet'"
        )
        assert_rows(
            queries.url_verdicts(spark, medium_tables),
            connection.sql(queries.URL_VERDICTS_SQL).fetchall(),
        )


def test_fingerprints_are_sixteen_hex_digits(spark, small_tables):
    expected = [
        (row["doc_id"], f"{reference_simhash(row['text']):016x}")
        for row in table(small_tables, "documents")
    ]
    assert_rows(
        queries.simhash_groups(spark, small_tables).select("doc_id", "fingerprint"),
        expected,
    )


def test_mixing_rates_match_target_weights_by_true_language(spark, medium_tables, docs):
    actual = queries.mixing_rates(spark, medium_tables).collect()
    token_shares = Counter()
    total_tokens = sum(row.n_tokens for row in actual)
    for row in actual:
        token_shares[docs[row.doc_id]["lang"]] += row.rate * row.n_tokens / total_tokens
    assert len(actual) == len(docs)
    assert token_shares == pytest.approx(queries.TARGET_WEIGHTS, abs=0.005)


def test_embedding_duplicates_returns_one_row_per_vector(spark, small_tables):
    result_df = queries.embedding_duplicates(spark, small_tables)
    assert result_df.columns == ["vec_id", "n_links", "component_id", "kept"]
    assert result_df.count() == len(table(small_tables, "embeddings"))


def test_additional_quality_rules_reject_only_low_quality_or_unlabeled_documents(
    spark, medium_tables, quality
):
    actual = queries.quality_ledger(spark, medium_tables).collect()
    assert all(
        row.base_failed == (row.n_words < 10 or 5 * row.n_repeat_words > row.n_words)
        for row in actual
    )
    assert not any(row.base_failed and row.kept for row in actual)
    assert {
        quality.get(row.doc_id)
        for row in actual
        if not row.kept and not row.base_failed
    } == {0, None}


def test_quality_predictions_are_accurate_on_held_out_fold(
    spark, medium_tables, docs, quality
):
    actual = queries.quality_scores(spark, medium_tables).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        doc_id: expected_fold(doc_id, 5) == 0 for doc_id in docs
    }
    labeled_holdout = [row for row in actual if row.held_out and row.doc_id in quality]
    assert (
        np.mean([row.predicted == quality[row.doc_id] for row in labeled_holdout])
        > 0.97
    )
