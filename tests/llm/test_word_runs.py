"""Periodic runs of words against a search of every period at every word."""

import random

import pytest

from trisketch.llm.word_runs import collapse_runs

# Made up for the tests: nulls, white space only, case, other scripts, repeated rows.
ODD = [None, "", " \n\t ", "one", "A a A a A a A a", "x\x0bx\x0cx\rx\tx\nx", "x x x x x", "漢 字 漢 字 漢 字 漢 字 漢", "x x x x x x x x x x x x"]


def plain_runs(words):
    """(start, period, length) of all runs: maximal, smallest period, at least four periods and six words."""
    found, taken = [], set()
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and (i, j + q) not in taken:
                taken.add((i, j + q))
                found.append((i, q, j + q - i))
            i = j + 1
    return sorted(found)


def collapsed(words, runs):
    gone = {n for start, q, length in runs for n in range(start + q, start + length)}
    return " ".join(w for n, w in enumerate(words) if n not in gone)


def made_up_texts(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(60):
        words = []
        for _ in range(rng.randint(1, 5)):
            words += rng.choices("abcdef"[:rng.randint(1, 6)], k=rng.randint(0, 40))
            root = rng.choices("abc", k=rng.choice([1, 2, 3, 5, 8, 13, 37]))
            words += (root * 9)[:rng.randint(0, 9 * len(root))]
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("tile", [1, 64, 1 << 16])
def test_runs_equal_a_search_of_every_period(documents, tile):
    texts = [*ODD, *made_up_texts(tile), "a " * 5000, "a b c " * 700 + "a c b " * 700]
    found = {r.doc_id: r for r in collapse_runs(documents(*texts), tile).collect()}
    assert len(found) == len(texts)
    for n, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words)
        assert [(r.start, r.period, r.length) for r in found[n].runs] == runs
        assert found[n].text == collapsed(words, runs)


def test_repeated_rows_and_empty_tables(documents):
    twice = collapse_runs(documents((1, "b " * 9, None, None), (1, "b " * 9, None, None), (None, "b", None, None))).collect()
    assert sorted((r.doc_id or 0, r.text, len(r.runs)) for r in twice) == [(0, "b", 0), (1, "b", 1), (1, "b", 1)]
    assert collapse_runs(documents()).count() == 0
