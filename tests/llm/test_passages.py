from __future__ import annotations

import numpy as np

from cardwatch.llm import passages, text
from cardwatch.llm.passages import repeated_passages, text_units, without_repeats

from .conftest import prose


def test_passages_inside_lines_are_found_and_cut(make, odd_texts):
    passage = prose(77, 55, line=11)
    texts = [
        prose(10, 100), f"{prose(11, 40)} {passage} é {prose(12, 40)}", f"Ünï {prose(13, 30)} {passage.upper()} {prose(14, 9)}",
        f"{prose(15, 30)}\n{passage}\n{prose(16, 30)}", prose(17, 200), *odd_texts,
    ]
    docs = make(texts)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_doc_id) for r in found} == {(2, 1), (3, 1), (5 + 12, 5 + 11), (5 + 13, 5 + 13)}
    for r in found[:]:
        cut = texts[r.doc_id][r.start:r.start + r.length]
        assert " ".join(cut.lower().split()) in " ".join(texts[r.first_doc_id].lower().split())
    after = {r.doc_id: r for r in without_repeats(docs).collect()}
    for i, text in enumerate(texts):
        expected = text
        for r in sorted((r for r in found if r.doc_id == i), key=lambda r: -r.start):
            expected = expected[:r.start] + expected[r.start + r.length:]
        assert after[i].text == expected and after[i].n_chars == (None if text is None else len(expected))
        assert after[i].code == "x"


def test_whole_lines_are_cut_exactly(make):
    line = prose(5, 30, line=30)
    found = repeated_passages(make([f"{prose(6, 30)}\n{line}", f"{prose(7, 20)}\n{line}\n{prose(8, 5)}"])).collect()
    assert [(r.doc_id, r.start, r.length) for r in found] == [(1, len(prose(7, 20)) + 1, len(line))]


def test_short_lines_are_cut_in_short_and_long_texts(make):
    menu = "Go home now\nAbout this site\nAll nine words of this footer stand here again"
    found = repeated_passages(make([f"{prose(6, 40)}\n{menu}", menu, f"{prose(7, 40)}\n{menu.upper()}\n{prose(8, 5)}"])).collect()
    assert sorted((r.doc_id, r.start, r.length, r.first_doc_id) for r in found) == [
        (1, 0, len(menu), 0), (2, len(prose(7, 40)) + 1, len(menu), 0)
    ]


def test_only_the_first_copy_within_a_document_stays(make):
    passage, line = prose(5, 60, line=60), "a short line"
    docs = make([f"{line}\n{passage}\n{line}\n{passage}\n{prose(8, 30)}\n{passage}\nend", f"{passage}\nrest"])
    assert [r.text.split() for r in without_repeats(docs).orderBy("doc_id").collect()] == [
        f"{line} {passage} {prose(8, 30)} end".split(), ["rest"]
    ]


def test_empty_tables(make):
    assert repeated_passages(make([])).count() == 0
    assert without_repeats(make([])).count() == 0


def test_lone_braces_and_words_stay(make):
    code = "}}\n{0}\n}}\nreturn x\n}}"
    docs = make([code.format(prose(i, 12)) for i in range(3)])
    assert repeated_passages(docs).count() == 0


def test_long_texts_hashed_in_pieces_give_the_same_units(monkeypatch, odd_texts):
    whole = [text_units(t or "", 24) for t in odd_texts]
    monkeypatch.setattr(text, "_PIECE_BYTES", 40)
    monkeypatch.setattr(passages, "_RUNS_AT_ONCE", 100)
    for found, t in zip(whole, odd_texts):
        assert all(map(np.array_equal, found, text_units(t or "", 24)))
