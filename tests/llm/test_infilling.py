"""Fill-in-the-middle examples against slicing, and their exact way back."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pvrelay.llm.infilling import Marks, make_examples, restore, restore_texts, rotate

MARKS = Marks().encoded()
PIECES = ["\n", "a", "é", "漢", "<", "P>", "S>", "<S", "<M", "\r", " ", "🙂"]


def plain_slicing(key, text, seed=7):
    """The same example by slicing a list of lines."""
    text = text or ""
    h = [int(sha256(f"{seed}:{key}".encode()).hexdigest()[i : i + 8], 16) for i in range(0, 32, 8)]
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    if not text or any(m in text for m in Marks()):
        return len(lines), "plain", None, None, text
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return len(lines), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=30), st.data(), st.sampled_from(["psm", "spm"]))
def test_every_cut_restores(pieces, data, form):
    text = "".join(pieces).encode()
    if any(m in text for m in MARKS):
        return
    low = data.draw(st.integers(0, len(text)))
    high = data.draw(st.integers(low, len(text)))
    assert restore(rotate(text, low, high, form, MARKS), form, MARKS) == text


def test_examples_equal_slicing_and_restore(spark):
    texts = [None, "", "\n", "\n\n", "one line", "a\nb\nc\nd", "é\r\n漢\n🙂", "holds <S> itself\nb", "x\n" * 50_000]
    rows = [(i, texts[i % len(texts)], "kept out") for i in range(90)] + [(3, "a\nb", ""), (3, "a\nb", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string")
    made = make_examples(docs, seed=7)
    found = sorted((tuple(r) for r in restore_texts(made).collect()), key=repr)
    wanted = sorted(((i, *plain_slicing(i, t), t or "") for i, t, _ in rows), key=repr)
    assert found == wanted
    assert {r[2] for r in found} == {"plain", "psm", "spm"}


def test_null_ids_empty_tables_and_shares(spark):
    docs = spark.createDataFrame([(None, "a\nb\n"), (1, "a\nb\n")], "doc_id long, text string")
    assert [r.form for r in make_examples(docs, percent=0).collect()] == ["plain", "plain"]
    assert restore_texts(make_examples(docs)).filter("restored <=> 'a\nb\n'").count() == 2
    assert restore_texts(make_examples(docs.limit(0))).count() == 0


@pytest.mark.parametrize("marks", [Marks("", "b", "c"), Marks("ab", "bc", "d"), Marks("a", "xax", "c"), Marks("a", "a", "b")])
def test_marks_that_cannot_be_found_again_are_refused(marks):
    with pytest.raises(ValueError):
        marks.encoded()
