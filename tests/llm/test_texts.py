"""Tests for splitting text batches into chunks and words."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from skyledger.llm import texts
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text


@pytest.mark.parametrize("first", [0, 7])
def test_chunking_keeps_texts_intact_and_in_order(monkeypatch, first):
    monkeypatch.setattr(texts, "CHUNK_BYTES", 1000)
    inputs = (
        [generate_text(n, 40) for n in range(30)]
        + [row[1] for row in EDGE_CASE_ROWS]
        + [None]
    )
    chunks = [
        texts.join_words(*texts.split_words(pc.ascii_lower(c)))
        for c in texts.iter_text_chunks(pa.array(inputs)[first:])
    ]
    expected = [
        b" ".join((text or "").encode().lower().split()).decode()
        for text in inputs[first:]
    ]
    assert len(chunks) > 5 and pa.concat_arrays(chunks).to_pylist() == expected


def test_fold_normalizes_case_and_unicode_and_blanks_other_categories():
    inputs = pa.array(["Straße, E\u0301té!", "", "ＡＢ-12"])
    assert texts.fold(inputs, "LN") == ["strasse  été ", "", "ab 12"]
    assert texts.fold(pa.array([b"a\xffb 1"]).view(pa.string()), "L") == ["a b  "]
