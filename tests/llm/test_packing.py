from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlake.llm import tokens
from fleetlake.llm.packing import best_fit_decreasing, pack_documents, unpack_sequences
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_documents_df,
    generate_prose,
    with_conflicting_columns,
)

BYTE_LEVEL_TOKENIZER = tokens.get_tokenizer_path("byte_bpe_50k.json")
FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x1f\x85\u00a0\u2003\u180e\u200b!.'aé9漢🙂",
    "  ",
    "\n\n",
    "'s",
    "the",
    "<|endoftext|>",
]


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    tokenizer_json = tokens.get_tokenizer_path(request.param).read_text(
        encoding="utf-8"
    )
    return tokens.Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join) | st.text())
def test_encoder_matches_reference_tokenizer(both_encoders, text):
    encoder, tokenizer = both_encoders
    assert (
        unpack_token_ids(encoder.encode(text))
        == tokenizer.encode(text, add_special_tokens=False).ids
    )


def test_encoder_matches_reference_on_long_runs_rare_letters_and_random_tokens(
    both_encoders,
):
    encoder, tokenizer = both_encoders
    random_text = tokenizer.decode(
        np.random.default_rng(0).integers(0, 49_000, 20_000).tolist()
    )
    rare_letter_texts = [
        f"{chr(code_point)}'s"
        for code_point in (0x1C89, 0xA7CB, 0x10D40, 0x11DB0, 0x2EBF0, 0x323B0)
    ]
    for text in ("ab" * 20_000, " " * 20_000 + "a", random_text, *rare_letter_texts):
        assert (
            unpack_token_ids(encoder.encode(text))
            == tokenizer.encode(text, add_special_tokens=False).ids
        )


@settings(deadline=None)
@given(
    st.integers(1, 40).flatmap(
        lambda size: st.tuples(
            st.just(size), st.lists(st.integers(1, size), max_size=60)
        )
    )
)
def test_best_fit_decreasing_matches_brute_force(case):
    window, lengths = case
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in bin_loads if load + length <= window]
        if candidate_loads:
            bin_loads.remove(max(candidate_loads))
        bin_loads.append(max(candidate_loads, default=0) + length)
    bins = best_fit_decreasing(lengths, window)
    assert sorted(index for indexes in bins for index in indexes) == list(
        range(len(lengths))
    )
    assert sorted(
        sum(lengths[index] for index in indexes) for indexes in bins
    ) == sorted(bin_loads)


def test_documents_round_trip_through_pack_and_unpack(spark):
    rows = [
        *((doc_id, generate_prose(doc_id, 1 + doc_id % 40)) for doc_id in range(400)),
        (999, generate_prose(0, 30_000)),
        *EDGE_CASE_DOCS,
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows),
        "start",
        "length",
        "offset",
        "ids",
        "sequence_id",
    )
    sequences = pack_documents(
        docs, BYTE_LEVEL_TOKENIZER, end_id=1, pad_id=7, window=64, pool_tokens=20_000
    ).cache()
    tokenizer = Tokenizer.from_file(str(BYTE_LEVEL_TOKENIZER))

    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start, len(ids), tuple(ids[start : start + 64]))
            for start in range(0, len(ids), 64)
        )
    chunks = unpack_sequences(sequences).collect()
    assert (
        Counter(
            (row.doc_id, row.start, row.doc_tokens, tuple(unpack_token_ids(row.ids)))
            for row in chunks
        )
        == expected
    )

    tokens_per_sequence = defaultdict(int)
    for row in sequences.collect():
        *offsets, end = accumulate((chunk.length for chunk in row.pieces), initial=0)
        assert [chunk.offset for chunk in row.pieces] == offsets
        assert unpack_token_ids(row.input_ids)[end:] == [7] * (64 - end)
        tokens_per_sequence[row.sequence_id] += end
    assert max(tokens_per_sequence.values()) == 64
    assert sum(tokens_per_sequence.values()) > 0.99 * 64 * len(tokens_per_sequence)


def test_packing_is_independent_of_input_partitioning(spark):
    docs = make_documents_df(
        spark, [(doc_id, generate_prose(doc_id % 7, 9)) for doc_id in range(60)]
    )
    baseline_df, repartitioned_df = (
        pack_documents(df, BYTE_LEVEL_TOKENIZER, end_id=1, window=64)
        for df in (docs, docs.repartition(7))
    )
    assert baseline_df.collect() == repartitioned_df.collect()


def test_empty_input_returns_no_sequences(spark):
    assert (
        unpack_sequences(
            pack_documents(make_documents_df(spark, []), BYTE_LEVEL_TOKENIZER, end_id=1)
        ).collect()
        == []
    )
