import random
import zlib
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from curbcast.llm import packing
from curbcast.llm.datasets import read_corpus, tokenizer_file
from curbcast.llm.packing import (
    PackingSettings,
    find_allowed_cuts,
    find_optimal_cuts,
    pack_sequences,
)
from curbcast.llm.queries import packed_pieces
from curbcast.llm.tokens import Encoder
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text, sort_rows

CORPUS = [
    (number * 37, generate_text(number, number % 90)) for number in range(200)
] + EDGE_CASE_DOCUMENTS
VOCABULARIES = ["word_bpe_49k.json", "byte_bpe_50k.json"]


def encode_document(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


@pytest.mark.parametrize("seed", range(20))
def test_optimal_cuts_match_quadratic_dp_cost(seed):
    rng, window = random.Random(seed), 20
    positions = [
        0,
        *accumulate(rng.randint(1, rng.choice([4, window])) for _ in range(80)),
    ]
    penalty = {position: rng.choice([0, 3, 30]) for position in positions}
    min_cost = {0: 0}
    for end in positions[1:]:
        reachable = (start for start in min_cost if end - start <= window)
        min_cost[end] = penalty[end] + min(
            min_cost[start] + window - (end - start) for start in reachable
        )
    cuts = find_optimal_cuts(positions, list(penalty.values()), window)
    assert (cuts[0], cuts[-1]) == (0, positions[-1]) and max(np.diff(cuts)) <= window
    assert (
        sum(window - (end - start) + penalty[end] for start, end in pairwise(cuts))
        == min_cost[positions[-1]]
    )


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_only_overlong_sentences_can_be_split(vocabulary):
    texts = pa.array(["a b. c d!", "", "a b c d e"])
    stream = Encoder(tokenizer_file(vocabulary), 1).encode(pa.array([1, 2, 3]), texts)
    positions, penalties = find_allowed_cuts(
        stream, PackingSettings(window=256, longest_sentence=4)
    )
    assert dict(zip(positions, penalties)) == {
        0: 0,
        3: 16,
        7: 0,
        8: 0,
        10: 64,
        12: 64,
        14: 0,
    }


@pytest.mark.parametrize("vocabulary", VOCABULARIES)
def test_sequences_contain_every_token_once_in_order(spark, monkeypatch, vocabulary):
    monkeypatch.setattr(packing, "_PORTION_BYTES", 700)
    settings = PackingSettings(window=100, pad_id=7, documents_per_run=50)
    tokenizer = Tokenizer.from_file(tokenizer_file(vocabulary))
    rebuilt = []
    for row in sorted(
        pack_sequences(
            documents(spark, CORPUS), tokenizer_file(vocabulary), settings
        ).collect()
    ):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids[row.n_tokens :] == [7] * (
            0 if row.n_tokens.bit_count() == 1 else 100 - row.n_tokens
        )
        assert [*(piece.offset for piece in row.pieces), row.n_tokens] == [
            0,
            *accumulate(p.length for p in row.pieces),
        ]
        for piece in row.pieces:
            if not piece.start:
                rebuilt.append((piece.doc_id, piece.doc_tokens, []))
            assert (piece.doc_id, piece.start) == (rebuilt[-1][0], len(rebuilt[-1][2]))
            rebuilt[-1][2].extend(ids[piece.offset : piece.offset + piece.length])
    sorted_docs = sorted(
        CORPUS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert rebuilt == [
        (doc_id, len(ids := encode_document(tokenizer, text)), ids)
        for doc_id, text in sorted_docs
    ]


def test_cached_word_encoding_matches_full_text_tokenization():
    encoder = Encoder(tokenizer_file(), 1)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    parts = st.sampled_from(
        [*"aZÉßİΣ1'.,!)* \n\u0301\u00a0\u0958", "'S", "<|endoftext|>", "<|ENDOFTEXT|>"]
    )

    @hypothesis_settings(deadline=None, database=None, max_examples=500)
    @given(st.lists(parts).map("".join))
    def assert_matches_tokenizer(text):
        assert encoder.encode(
            pa.array([1]), pa.array([text])
        ).ids.tolist() == encode_document(tokenizer, text)

    assert_matches_tokenizer()


def test_packing_does_not_depend_on_partitioning(spark):
    settings = PackingSettings(window=128, documents_per_run=40)
    partitioned_dfs = (
        documents(spark, CORPUS[:200], num_partitions) for num_partitions in (1, 6)
    )
    first, second = (
        pack_sequences(docs, tokenizer_file(), settings) for docs in partitioned_dfs
    )
    assert sort_rows(first) == sort_rows(second)
    assert pack_sequences(documents(spark, []), tokenizer_file()).isEmpty()


def test_sample_corpus_manifest_matches_tokens_with_minimal_padding(spark, folders):
    tokenizer = Tokenizer.from_file(tokenizer_file())
    docs = read_corpus(spark, folders["medium"], "documents")
    ids = {row.doc_id: encode_document(tokenizer, row.text) for row in docs.collect()}
    pieces = packed_pieces(spark, folders["medium"]).collect()
    for piece in pieces:
        piece_ids = np.array(
            ids[piece.doc_id][piece.start : piece.start + piece.length], "<u4"
        )
        assert (piece.ids_crc32, piece.doc_tokens) == (
            zlib.crc32(piece_ids.tobytes()),
            len(ids[piece.doc_id]),
        )
    total_tokens = sum(piece.length for piece in pieces)
    assert total_tokens == sum(map(len, ids.values()))
    assert total_tokens / len({piece.sequence_id for piece in pieces}) > 0.98 * 2_048
