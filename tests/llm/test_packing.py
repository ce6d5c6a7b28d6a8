import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from playtally.llm.packing import (
    SequenceLimits,
    conversation_examples,
    document_examples,
    bin_pack_pieces,
    pack_examples,
)
from playtally.llm.queries import packed_sequences
from playtally.llm.tokens import tokenizer_file
from playtally.operators.tables import create_metrics_table
from playtally.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_query_plan

TURN_SCHEMA = "conv_id long, turn int, role string, text string"


def group_pieces(pieces: list, group_key: str, sort_key: str) -> dict[int, list]:
    groups = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece[sort_key]):
        groups[piece[group_key]].append(piece)
    return groups


def check_sequences(pieces: list, limits: SequenceLimits) -> dict[int, list]:
    sequences = group_pieces(pieces, "sequence_id", "offset")
    for sequence in sequences.values():
        *offsets, n_tokens = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets
        assert n_tokens <= limits.tokens and len(sequence) <= limits.segments
    return sequences


def decode_token_ids(pieces: list) -> list[int]:
    return np.frombuffer(b"".join(piece.token_ids for piece in pieces), "<u4").tolist()


def test_bin_packing_pairs_complementary_examples():
    prompts = [[70, 1, 5]] * 20
    answers = [[30, 1, 25]] * 20
    sequences = bin_pack_pieces(np.array(answers + prompts), SequenceLimits(100, 4, 30))
    assert (
        sorted(
            sorted(piece_index // 20 for piece_index in sequence)
            for sequence in sequences
        )
        == [[0, 1]] * 20
    )


def test_packs_edge_case_rows_deterministically_without_shuffle(spark, plain_ids):
    texts = [generate_text(1, 40_000), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    limits = SequenceLimits(512, 3, 512)
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, *[None, 2] * len(EDGE_CASE_TEXTS)])
    )
    packed = pack_examples(document_examples(docs), tokenizer_file(), 2, limits)
    pieces = packed.collect()
    check_sequences(pieces, limits)
    assert decode_token_ids(group_pieces(pieces, "doc_id", "start")[1]) == plain_ids(
        texts[0]
    )
    assert sorted(
        decode_token_ids([piece]) for piece in pieces if piece.doc_id != 1
    ) == sorted(map(plain_ids, texts[1:]))
    assert "Exchange" not in get_query_plan(packed)
    assert_same_rows(
        pack_examples(
            document_examples(docs.repartition(5)), tokenizer_file(), 2, limits
        ),
        packed,
    )


@pytest.mark.parametrize(
    "limits", [SequenceLimits(1024, 4, 300), SequenceLimits(200, 50, 40)]
)
def test_conversation_packing_respects_limits_and_preserves_loss_masks(
    spark, crawl, plain_ids, limits
):
    turns = read_table(spark, crawl, "conversations")
    pieces = pack_examples(
        conversation_examples(turns), tokenizer_file(), 2, limits
    ).collect()
    for sequence in check_sequences(pieces, limits).values():
        assert sum(piece.n_loss_tokens for piece in sequence) <= limits.loss_tokens
    pieces_by_conv = group_pieces(pieces, "doc_id", "start")
    for conv_id, conv_turns in group_pieces(turns.collect(), "conv_id", "turn").items():
        assert decode_token_ids(pieces_by_conv[conv_id]) == [
            token for turn in conv_turns for token in plain_ids(turn.text)
        ]
        expected_mask = bytes(
            turn.role == "assistant"
            for turn in conv_turns
            for _ in plain_ids(turn.text)
        )
        assert (
            b"".join(piece.loss_mask for piece in pieces_by_conv[conv_id])
            == expected_mask
        )
        assert (
            len(pieces_by_conv[conv_id]) == 1
            or len(expected_mask) > limits.tokens
            or sum(expected_mask) > limits.loss_tokens
        )
    assert all(piece.n_loss_tokens == sum(piece.loss_mask) for piece in pieces)


def test_handles_edge_case_turns_and_splits_long_conversations(spark):
    # These chat turns are synthetic test data.
    turns = [
        (1, 1, "assistant", "hello"),
        (1, 1, "assistant", "hello"),
        (1, 0, None, None),
        (None, None, "user", "hi"),
    ]
    turns += [(2, turn, "user", "again") for turn in range(600)]
    examples = conversation_examples(
        create_metrics_table(spark, turns, TURN_SCHEMA)
    ).collect()
    assert (1, ["", "hello"], [False, True]) in examples and (
        None,
        ["hi"],
        [False],
    ) in examples
    assert sorted(
        len(example.parts) for example in examples if example.doc_id == 2
    ) == [88, 256, 256]


def test_handles_empty_input(spark):
    assert (
        pack_examples(
            document_examples(documents(spark, [])), tokenizer_file(), 2
        ).collect()
        == []
    )


def test_packed_sequences_query_includes_each_token_exactly_once(
    spark, crawl, plain_ids
):
    pieces = packed_sequences(spark, crawl).collect()
    pieces_by_doc = group_pieces(pieces, "doc_id", "start")
    for doc in read_table(spark, crawl, "documents").collect():
        token_ids, doc_pieces = np.array(plain_ids(doc.text), "<u4"), pieces_by_doc.pop(
            doc.doc_id
        )
        assert [*(piece.start for piece in doc_pieces), len(token_ids)] == list(
            accumulate((piece.length for piece in doc_pieces), initial=0)
        )
        for piece in doc_pieces:
            assert (piece.ids_crc32, piece.doc_tokens) == (
                zlib.crc32(token_ids[piece.start :][: piece.length]),
                len(token_ids),
            )
    assert not pieces_by_doc


def test_packed_sequences_query_keeps_padding_low_across_pools(spark, large_crawl):
    pieces = packed_sequences(spark, large_crawl).collect()
    sequences = check_sequences(pieces, SequenceLimits())
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.length
    assert len(token_counts) == 10_000 and all(
        token_counts[piece.doc_id] == piece.doc_tokens for piece in pieces
    )
    assert token_counts.total() > 0.995 * 4096 * len(sequences)
