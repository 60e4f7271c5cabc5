from collections import Counter

import pytest

import corpus_pipeline
from fleetlake.storage import materialize
from tests.llm.corpus import (
    LABELLED_DOCS_SCHEMA,
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_low_quality_text,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import make_df

LANGS = ["en"] * 6 + ["de"] * 2 + ["es"] * 2


def write_input_tables(spark, data_dir, docs, labels):
    docs.write.parquet(f"{data_dir}/documents.parquet")
    make_df(spark, "doc_id bigint, quality int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = [
        (doc_id, generate_prose(doc_id, 80, LANGS[doc_id % 10]), LANGS[doc_id % 10])
        for doc_id in range(400)
    ]
    clean += [(None, generate_prose(-1), None), (400, generate_prose(-2, 3000), "en")]
    low_quality = [
        (doc_id, generate_low_quality_text(doc_id), "en")
        for doc_id in range(1000, 1080)
    ]
    menu_like = [row for row in low_quality if " | " in row[1]]
    duplicates = [
        clean[0],
        (2000, clean[1][1], "en"),
        (2001, f"{clean[-1][1]} more.", "en"),
    ]
    rows = [
        *clean,
        *low_quality,
        *duplicates,
        *((*row, None) for row in EDGE_CASE_DOCS),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows, LABELLED_DOCS_SCHEMA),
        "n_words",
        "strength",
        "fate",
        "rate",
        "copies",
        "start",
    )
    data_dir = write_input_tables(
        spark,
        tmp_path,
        docs,
        [(row[0], int(row in clean)) for row in clean[:100] + low_quality[:40]],
    )

    ids_by_stage, input_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir), name)
        ids_by_stage[name] = Counter(row.doc_id for row in docs.collect())

    assert ids_by_stage["quality_rules"] == Counter(
        row[0] for row in clean + duplicates + menu_like
    )
    assert ids_by_stage["quality_classifier"] == Counter(
        row[0] for row in clean + duplicates
    )
    assert ids_by_stage["simhash_near_dedup"] == Counter(row[0] for row in clean)
    assert ids_by_stage["mixing"] < ids_by_stage["simhash_near_dedup"]
    # German limits the output size: it has the least data relative to its weight (0.18 of these three languages' 0.82).
    words_by_lang = Counter(lang for _, text, lang in clean for _ in text.split())
    assert ids_by_stage["mixing"].total() == pytest.approx(
        words_by_lang["de"] / words_by_lang.total() / (0.18 / 0.82) * len(clean),
        rel=0.12,
    )
    assert set(ids_by_stage["packing"]) == set(ids_by_stage["mixing"])


@pytest.mark.parametrize("english", [250, 400, 1000])
def test_mixing_downsamples_only_overrepresented_languages(spark, english):
    balanced_counts = Counter(en=250, de=90, fr=90, es=70)
    langs = list((balanced_counts | Counter(en=english)).elements())
    # The French text is synthetic, like the other languages.
    texts = (
        "eau oui çà été " * 20 if lang == "fr" else generate_prose(doc_id, 80, lang)
        for doc_id, lang in enumerate(langs)
    )
    docs = make_documents_df(
        spark, list(zip(range(len(langs)), texts, langs)), LABELLED_DOCS_SCHEMA
    )
    mixed_rows = corpus_pipeline.mix_to_target_weights(spark, docs, "").collect()
    counts_by_lang = Counter(row.lang for row in mixed_rows)
    assert len(mixed_rows) == len(set(mixed_rows))
    assert counts_by_lang == {
        **balanced_counts,
        "en": pytest.approx(250, rel=0.12 if english > 250 else 0),
    }


def test_empty_corpus_returns_no_chunks(spark, tmp_path):
    chunks_df = corpus_pipeline.run(
        spark,
        write_input_tables(
            spark, tmp_path, make_documents_df(spark, [], LABELLED_DOCS_SCHEMA), []
        ),
    )
    assert chunks_df.columns == [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    ]
    assert chunks_df.collect() == []
