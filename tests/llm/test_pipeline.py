"""The whole pipeline from documents to token sequences."""

from collections import defaultdict

import corpus_pipeline
from kinfold.llm.tables import documents


def test_documents_become_packed_sequences(spark, sf0001):
    pieces = corpus_pipeline.run(spark, sf0001).collect()
    given = {r["doc_id"]: r["text"] for r in documents(spark, sf0001).collect()}
    sequences, parts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        sequences[piece["sequence_id"]].append((piece["offset"], piece["length"]))
        parts[piece["doc_id"]].append((piece["start"], piece["length"], piece["doc_tokens"]))
    assert 0.3 * len(given) < len(parts) <= len(given) and set(parts) <= set(given)
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 2048
    for own in parts.values():
        at = 0
        for start, length, total in sorted(own):
            assert start == at
            at += length
        assert at == total
