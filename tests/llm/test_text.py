"""Helpers on texts, tokens and links against plain Python."""

from __future__ import annotations

import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starmart.llm.graph import local_components
from starmart.llm.language import best_path, label_words
from starmart.llm.packing import bucket_lengths
from starmart.llm.quality import isotonic
from starmart.llm.simhash import linked_rows, majority_bits
from starmart.llm.stats import describe
from starmart.llm.text import Texts
from starmart.llm.tokenfiles import read_section, write_section
from starmart.llm.tokens import Encoder, load_tokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = st.lists(st.text(alphabet="ab é\n\t#A.", max_size=60), min_size=1, max_size=6)
ENCODER = Encoder(load_tokenizer())


@given(TEXTS)
@settings(max_examples=150, deadline=None)
def test_counts_match_plain_python(texts):
    found = describe(pa.array([t.encode() for t in texts], pa.binary()))
    for k, text in enumerate(texts):
        words = WORDS.findall(text)
        runs = list(zip(words, words[1:], words[2:]))
        often = Counter(runs)
        covered = {i + d for i, run in enumerate(runs) if often[run] > 1 for d in range(3)}
        lines = [x for x in text.split("\n") if WORDS.search(x)]
        assert found["n_words"][k] == len(words)
        assert found["word_chars"][k] == sum(map(len, words))
        assert found["n_symbols"][k] == len(re.findall(r"[#*$%&|<>]", text))
        assert found["n_dup_lines"][k] == len(lines) - len(set(lines))
        assert found["n_repeat_words"][k] == len(covered)


@given(TEXTS)
@settings(max_examples=100, deadline=None)
def test_equal_words_have_equal_hashes(texts):
    block = Texts(pa.array([t.encode() for t in texts], pa.binary()))
    words = [w for t in texts for w in WORDS.findall(t)]
    assert len(set(zip(words, block.word_hashes().tolist()))) == len(set(words))


@given(TEXTS.map(lambda x: [*x, "It's. we'll, 5. 6", "a  b", "\n", "née ª."]))
@settings(max_examples=60, deadline=None)
def test_ids_are_those_of_the_tokenizer(texts):
    found = [np.frombuffer(x, "<u4").tolist() for x in ENCODER.encode(texts)]
    assert found == [ENCODER.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


@pytest.mark.parametrize("top", [1, 2, 50_257, 1 << 32])
def test_sections_give_back_their_ids(top):
    rng = np.random.default_rng(1)
    documents = [rng.integers(0, top, n).astype("<u4").tobytes() for n in (1, 0, 5000, 1024)]
    data = write_section(documents)
    every = np.frombuffer(b"".join(documents), "<u4")
    lengths, ids = read_section(data)
    assert lengths.tolist() == [1, 0, 5000, 1024]
    assert np.array_equal(ids, every)
    assert np.array_equal(read_section(data, 1500, 3001)[1], every[1500:3001])


def test_bucket_lengths_pad_least():
    rng = np.random.default_rng(2)
    lengths, counts = np.array([1, 4, 5, 9, 20, 21, 40]), rng.integers(1, 50, 7)

    def padded(limits):
        return sum(c * min(b for b in limits if b >= n) for n, c in zip(lengths, counts))

    best = min(padded([*x, 40]) for x in combinations(lengths[:-1], 2))
    found = bucket_lengths(lengths, counts, 3)
    assert found[-1] == 40 and padded(found) == best


def test_near_fingerprints_are_connected():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    near = [b ^ np.uint64(sum(1 << int(k) for k in rng.choice(64, rng.integers(1, 9), False))) for b in base for _ in "12"]
    bits = np.unique(np.concatenate([base, np.array(near, dtype=np.uint64)]))
    n = len(bits)
    i, j = np.triu_indices(n, 1)
    close = np.bitwise_count(bits[i] ^ bits[j]) <= 4
    want = local_components(n, i[close], j[close])
    # Within one key, pairs that start a chain at its segment are found; all keys together find all.
    a, b = [], []
    for part in range(10):
        x, y = linked_rows(np.zeros(n), np.full(n, part), np.zeros(n), bits, 4)
        a.append(x)
        b.append(y)
    assert np.array_equal(local_components(n, np.concatenate(a), np.concatenate(b)), want)


def test_majority_of_many_hashes():
    rng = np.random.default_rng(4)
    hashes = rng.integers(0, 1 << 63, 1000, dtype=np.uint64)
    counts = np.array([0, 1, 2, 700, 0, 297])
    at, want = 0, []
    for n in counts:
        own = hashes[at : at + n]
        want.append(sum(1 << k for k in range(64) if 2 * int(((own >> np.uint64(k)) & np.uint64(1)).sum()) > n))
        at += n
    assert majority_bits(hashes, counts).tolist() == want


def test_label_words_equals_a_full_search():
    rng = np.random.default_rng(5)
    scores = -rng.uniform(0, 6, (3, 400))
    scores[0, 100:180] -= 4
    first = np.array([0, 90, 90, 250, 400])
    found = label_words(scores, first, 5.0)
    for a, b in ((0, 90), (90, 250), (250, 400)):
        path = best_path(scores[:, a:b], 5.0)

        def value(x, a=a, b=b):
            return scores[x, np.arange(a, b)].sum() - 5 * np.count_nonzero(np.diff(x))

        assert value(found[a:b]) == pytest.approx(value(path))


def test_label_words_when_the_best_single_language_is_second_throughout():
    scores = np.array([[0.0] * 3 + [-5.0] * 3, [-5.0] * 3 + [0.0] * 3, [-2.0] * 6])
    assert label_words(scores, np.array([0, 6]), 10.0).tolist() == [0, 0, 0, 1, 1, 1]


def test_isotonic_curve_never_falls():
    score, share = isotonic(np.arange(5.0), np.ones(5), np.array([0, 1, 0, 1, 1.0]))
    assert share.tolist() == [0, 0.5, 1] or np.all(np.diff(share) >= 0)
    assert len(score) == len(share)
