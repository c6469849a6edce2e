"""Operators on single texts, against plain Python on small rows."""

import os
import random
import re
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trisketch.llm import language_id
from trisketch.llm.kneser_ney import score, train
from trisketch.llm.language_id import identify
from trisketch.llm.language_id import train as learn_languages
from trisketch.llm.packing import packed_sequences, plan_packing
from trisketch.llm.quality_votes import learn_trust, score_quality, text_measures
from trisketch.llm.shared_arrays import opened, store
from trisketch.llm.token_counts import TokenCounter, count_tokens
from trisketch.llm.word_ids import WordIds

# Made up for the tests: every kind of odd text.
ODD = [None, "", "  \n\t", "a", "one two", "x\x0by\x1cz", "Σας ΟΔΟΣ ΣΑΣ", "éa éa", "<|endoftext|> x<|endoftext|>", "漢字 テスト。", "a b a b a b a b",
       "don't it'S 12345 ½²", "line\nline\n\nline \nother", "#* $% &|<>", "word " * 3000, " " * 700 + "b" * 900, "no break space"]


def test_token_counts_equal_the_library(documents):
    folder = os.environ["TOKENIZER_DIR"]
    library = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    want = [len(library.encode(text or "", add_special_tokens=False)) for text in ODD]
    found = count_tokens(documents(*ODD)).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == want
    assert [r.n_bytes for r in found] == [len((text or "").encode()) for text in ODD]
    chunked = TokenCounter(f"{folder}/byte_bpe_50k.tiktoken", chunk=50, overlap=4)
    assert [chunked.count(text or "") for text in ODD] == want
    assert count_tokens(documents()).count() == 0


def test_chunks_of_random_texts_are_spliced_without_a_trace():
    ranks = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    whole, chunked, rng = TokenCounter(ranks), TokenCounter(ranks, chunk=60, overlap=8), random.Random(4)
    parts = ["word", " ", "  ", "\n", "don't", "'s", "漢字", "。", "12", "<|endoftext|>", "...", "x.y", ",a", "\u3000", "\xa0", "_"]
    for _ in range(500):
        text = "".join(rng.choices(parts, [rng.random() ** 3 for _ in parts], k=rng.randint(1, 300)))
        assert chunked.count(text) == whole.count(text), text


def test_a_long_word_does_not_lengthen_the_pieces_after_it(monkeypatch):
    ranks = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    chunked, pieces = TokenCounter(ranks, chunk=60, overlap=8), []
    encode = chunked._token_ends
    monkeypatch.setattr(chunked, "_token_ends", lambda raw, start, stop: pieces.append(stop - start) or encode(raw, start, stop))
    text = "some words " * 200 + "b" * 1000 + " more words" * 5000
    assert chunked.count(text) == TokenCounter(ranks).count(text)
    assert max(pieces) < 60 + 2 * 1000 + 60 and sum(pieces) < 2 * len(text)


def test_mapped_arrays_keep_no_file_open(tmp_path):
    before = len(os.listdir("/proc/self/fd"))
    for n in range(30):
        store(str(tmp_path), f"part-{n}", np.arange(n))
    arrays = [opened(str(tmp_path), f"part-{n}", np.int64) for n in range(30)]
    assert len(os.listdir("/proc/self/fd")) == before
    assert [a.tolist() for a in arrays] == [list(range(n)) for n in range(30)]


def test_word_ids_equal_the_library():
    words = WordIds(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json", remembered=3)
    for text in filter(None, ODD):
        assert list(memoryview(words.encode(text)).cast("I")) == words.library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_packing_plan_places_every_piece_once(seed):
    rng = random.Random(seed)
    capacity = rng.choice([1, 7, 60, 200])
    counts = Counter(rng.randint(1, capacity) for _ in range(rng.choice([0, 1, 30, 900])))
    ranks, bins = defaultdict(list), defaultdict(list)
    for length, first, pieces, each, sequence, offset in plan_packing(counts, capacity):
        for n in range(pieces):
            ranks[length].append(first + n)
            bins[sequence + n // each].append((offset + n % each * length, length))
    assert {n: sorted(r) for n, r in ranks.items()} == {n: list(range(c)) for n, c in counts.items()}
    for places in bins.values():
        places.sort()
        assert [at for at, _ in places] == [sum(size for _, size in places[:n]) for n in range(len(places))]
        assert sum(size for _, size in places) <= capacity
    total = sum(n * c for n, c in counts.items())
    assert len(bins) <= max(2 * total / capacity + 1, sum(c for n, c in counts.items() if 2 * n > capacity) * 1.3 + 1)


def test_packed_sequences_hold_all_tokens(documents):
    docs = documents(*ODD, (3, "again", None, None), (None, "no id", "en", "a"))
    found = packed_sequences(docs, capacity=50).collect()
    library = Tokenizer.from_file(os.environ["TOKENIZER_DIR"] + "/word_bpe_49k.json")
    texts = [r.text for r in docs.select("text").collect()]
    want = Counter(i for text in texts for i in [*library.encode(text or "", add_special_tokens=False).ids, 1])
    assert Counter(i for r in found for i in r.input_ids) == want
    assert all(sum(r.lengths) == len(r.input_ids) <= 50 for r in found)


def test_text_measures_equal_a_plain_count(documents):
    found = text_measures(documents(*ODD)).orderBy("doc_id").collect()
    for text, row in zip(ODD, found, strict=True):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:], strict=False))
        again = {n + k for n in range(len(words) - 2) if runs[tuple(words[n:n + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(again))


def test_quality_separates_bad_texts(documents):
    rng = random.Random(1)
    good = [" ".join(rng.choice(["alpha", "gamma", "delta", "omega", "theta"]) + str(rng.randint(0, 999)) for _ in range(150)) for _ in range(30)]
    scored = score_quality(text_measures(documents(*good, "#$% " * 30, "", None))).orderBy("doc_id").collect()
    assert min(r.quality for r in scored[:30]) > 0.9 and max(r.quality for r in scored[30:]) < 0.5
    assert learn_trust({}) == (0.0, [])
    assert score_quality(text_measures(documents())).count() == 0


@pytest.mark.parametrize("frequent", ["", "a b " * 300])
def test_language_model_equals_the_formula(documents, frequent):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("a b c D e f g h".split(), range(8, 0, -1), k=rng.randint(0, 60))) for _ in range(40)] + [frequent]
    docs = documents(*texts, None)
    found = score(docs.select("doc_id", "text"), train(docs, ranges=16)).orderBy("doc_id").collect()
    split = [[*(text or "").lower().split(), "\n"] for text in [*texts, None]]
    words, pairs = Counter(w for t in split for w in t), Counter(p for t in split for p in zip([None, *t[:-1]], t, strict=True))
    before = Counter(b for _, b in pairs)

    def off(counts):
        n = Counter(counts)
        y = n[1] / (n[1] + 2 * n[2]) if n[1] and n[2] else 0
        ds = [1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]] if y and n[3] else [0.5] * 3
        return [0, *(min(max(d, 0.05), k - 0.05) for k, d in enumerate(ds, 1))]
    pair_off, word_off = off(pairs.values()), off(before.values())
    total, left = Counter(), defaultdict(float)
    for (a, _), n in pairs.items():
        total[a] += n
        left[a] += pair_off[min(n, 3)]
    spared = sum(word_off[min(n, 3)] for n in before.values())
    alone = lambda w: (before[w] - word_off[min(before[w], 3)] + spared / (len(words) + 1)) / len(pairs)
    for row, text in zip(found, split, strict=True):
        want = sum(log10((pairs[p] - pair_off[min(pairs[p], 3)] + left[p[0]] * alone(p[1])) / total[p[0]]) for p in zip([None, *text[:-1]], text, strict=True))
        assert row.score == pytest.approx(want)
        assert row.base_score == pytest.approx(sum(log10((words[w] + 0.1) / (sum(words.values()) + 0.1 * (len(words) + 1))) for w in text))
    unknown = score(documents("zz zz q"), train(documents("a b", "a"), ranges=16)).first()
    assert (unknown.n_tokens, unknown.n_known) == (4, 1) and unknown.score < 0
    assert score(documents("a b"), train(documents(), ranges=16)).first().n_known == 0


def test_languages_are_told_apart(documents):
    rng = random.Random(3)
    kinds = {"en": "the and thing with this that".split(), "de": "der und nicht über schön ist".split()}
    make = lambda lang, words: " ".join(rng.choices(kinds[lang], k=words))
    rows = [(n, make(lang, 40), lang, "a") for n in range(60) for lang in [("en", "de")[n % 2]]]
    model = learn_languages(documents(*rows, (None, "x", None, None), (99, None, "en", None)))
    found = identify(documents(make("en", 9), make("de", 9), make("de", 30000), "123 !", None, "").withColumn("score", F.lit("old")), model)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["en", "de", "de", "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.collect())
    assert identify(documents("some text"), learn_languages(documents())).first().lang_pred == "und"


def test_few_examples_are_learned_from_without_ids(documents, monkeypatch):
    learned = []
    monkeypatch.setattr(language_id, "fit", lambda examples, languages: learned.append(Counter(languages)))
    rows = [(None, f"text {n}", "en", "a") for n in range(90)] + [(7, f"mot {n}", "fr", "a") for n in range(90)] + [(1, "ein Wort", "de", "a")] * 90
    learn_languages(documents(*rows), per_language=20)
    assert learned == [{"en": 20, "fr": 20, "de": 1}]
