from __future__ import annotations

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwatch.llm.tokens import binary_pieces, byte_ids, pack_documents, token_report

from .conftest import prose


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_equal_whole_text_encoding(make, odd_texts, vocabulary, name):
    whole = Tokenizer.from_file(vocabulary(name))
    got = {r.doc_id: r for r in token_report(make(odd_texts), vocabulary(name), 2048).collect()}
    assert len(got) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        n = len(whole.encode(text or "", add_special_tokens=False))
        assert (got[i].n_tokens, got[i].n_bytes) == (n, len((text or "").encode()))
        assert got[i].over_limit == (n > 2048)


def test_packing_holds_every_id_once(make, odd_texts, vocabulary):
    whole = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    found = pack_documents(make(odd_texts), vocabulary("byte_bpe_50k.json"), 1024).collect()
    assert len({r.sequence_id for r in found}) == len(found)
    for i, text in enumerate(odd_texts):
        pieces = sorted((r.start, r) for r in found if r.doc_id == i)
        ids = np.concatenate([np.frombuffer(r.ids, "<u4") for _, r in pieces]).tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(len(r.ids) == 4 * r.length and r.length & (r.length - 1) == 0 for _, r in pieces)
    ordered = sorted(found, key=lambda r: r.sequence_id)
    assert [r.length for r in ordered] == sorted(r.length for r in found)


def test_empty_table(make, vocabulary):
    assert pack_documents(make([]), vocabulary("byte_bpe_50k.json")).count() == 0
    assert token_report(make([]), vocabulary("byte_bpe_50k.json"), 10).count() == 0


def test_binary_pieces_are_the_binary_digits():
    assert list(binary_pieces(13, 8)) == [(0, 8), (8, 4), (12, 1)]
    assert sum(n for _, n in binary_pieces(5000, 1024)) == 5000


def test_very_long_runs_and_texts_give_the_ids_of_the_whole_text(vocabulary):
    path = vocabulary("byte_bpe_50k.json")
    whole = Tokenizer.from_file(path)
    runs = [f"a{' ' * 1_500_000}b c", "ab" * 400_000 + " \n\n x", "#" * 300_000, prose(3, 90_000), f"{prose(4, 9)}\n" * 20_000]
    for text in runs:
        assert byte_ids(text, path).tolist() == whole.encode(text, add_special_tokens=False).ids
