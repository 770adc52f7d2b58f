"""Round-trip and padding-efficiency tests for sequence packing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tableferry.llm import Limits, pack_sequences
from tableferry.llm.jobs import load_vocabulary
from tableferry.llm.packing import pack_bins
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, random_text
from tests.support import collect_multiset


def assemble_sequences(pieces, limits):
    """Group pieces by sequence ID, asserting that each sequence is contiguous and within limits."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        sequences[piece.sequence_id].append(piece)
    for sequence in sequences.values():
        *offsets, total_tokens = accumulate(
            (piece.length for piece in sequence), initial=0
        )
        assert [piece.offset for piece in sequence] == offsets
        assert total_tokens <= limits.tokens and len(sequence) <= limits.segments
        assert sum(piece.loss_tokens for piece in sequence) <= limits.loss_tokens
    return sequences


def extract_examples(pieces):
    """Reassemble examples into a multiset of (doc ID, token IDs, loss token count)."""
    token_ids = defaultdict(list)
    loss_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        key = piece.doc_id, piece.doc_tokens, piece.copy
        assert piece.start == len(token_ids[key])
        token_ids[key] += np.frombuffer(piece.token_ids, "<u4").tolist()
        loss_counts[key] += piece.loss_tokens
    return Counter(
        (key[0], tuple(token_ids[key]), loss_counts[key]) for key in token_ids
    )


def test_packs_each_token_exactly_once_with_low_padding(spark, documents, encode):
    rng = random.Random(8)
    rows = [(i, random_text(rng, int(rng.lognormvariate(3, 1)))) for i in range(800)]
    rows += [*EDGE_CASE_DOCUMENTS, (5000, random_text(rng, 5000))]
    limits = Limits(256, 16, 256)
    vocabulary = load_vocabulary(spark, 1)
    pieces = pack_sequences(
        documents(rows), vocabulary, limits, pool_pieces=900
    ).collect()
    assert extract_examples(pieces) == Counter(
        (doc_id, (*encode(text), 1), len(encode(text)) + 1) for doc_id, text in rows
    )
    assert sum(piece.length for piece in pieces) > 0.98 * 256 * len(
        assemble_sequences(pieces, limits)
    )
    repacked_df = pack_sequences(
        documents(rows).repartition(11), vocabulary, limits, pool_pieces=900
    )
    assert collect_multiset(repacked_df) == Counter(map(tuple, pieces))


@pytest.mark.parametrize(
    "limits", [Limits(64, 8, 12), Limits(200, 2, 200), Limits(1, 1, 1)]
)
def test_excludes_prompts_from_loss_and_respects_limits(spark, frame, encode, limits):
    rng = random.Random(9)
    # Synthetic prompts and responses.
    rows = [
        (i, random_text(rng, rng.randrange(20)), random_text(rng, rng.randrange(9)))
        for i in range(60)
    ]
    rows += [(60, None, "an answer"), (61, "a question", None)]
    docs = frame("doc_id long, question string, text string", *rows)
    pieces = pack_sequences(
        docs, load_vocabulary(spark, 1), limits, prompt="question"
    ).collect()
    assemble_sequences(pieces, limits)
    assert extract_examples(pieces) == Counter(
        (doc_id, (*encode(question), *encode(text), 1), len(encode(text)) + 1)
        for doc_id, question, text in rows
    )


def test_packs_complementary_items_into_same_bin():
    demands = np.array([[8, 2], [2, 8], [2, 2], [8, 8]] * 5)
    bins = list(pack_bins(demands, np.array([10, 10])))
    assert [demands[items].sum(axis=0).tolist() for items in bins] == [[10, 10]] * 10


def test_handles_empty_input(spark, documents):
    assert pack_sequences(documents([]), load_vocabulary(spark, 1)).collect() == []
