"""Corpus jobs against plain versions of the same rules. All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from itertools import product

import numpy as np
import xxhash
from tokenizers import Tokenizer

from starmart.llm import lines, simhash, tokenfiles
from starmart.llm.language import best_path
from tests.llm.test_jobs import prose


def test_token_files_equal_the_tokenizer(spark, scratch_dir):
    texts = {5: prose(1, 200), 2: None, 9: "", 3: "  Ünïcode 語 🙂\n\n<P> 12,5 " * 9, 11: prose(2, 3000), -4: "x" * 5000}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    tokenfiles.write_token_files(docs, f"{scratch_dir}/t")
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = {}, 0
    for k in sorted(texts):
        ids = [*plain.encode(texts[k] or "", add_special_tokens=False).ids, 0]
        want[k] = (start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes()))
        start += len(ids)
    found = tokenfiles.token_file_index(spark, f"{scratch_dir}/t").collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == want


def test_fingerprints_equal_a_count_of_bits(spark):
    texts = {k: prose(k, size).upper() for k, size in enumerate([1, 2, 3, 4, 5, 6, 40, 700])} | {50: None, 51: " \n", 52: "a b " * 400}
    want = {}
    for k, text in texts.items():
        words = (text or "").lower().split()
        runs = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or [" ".join(words)] * bool(words)
        hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
        want[k] = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in simhash.fingerprints(docs).collect()} == want


def test_best_path_equals_an_exhaustive_search():
    rng = np.random.default_rng(4)
    for _ in range(60):
        scores, switch = rng.normal(0, 3, (3, 6)), float(rng.uniform(0, 6))

        def value(path):
            return scores[list(path), range(6)].sum() - switch * sum(a != b for a, b in zip(path, path[1:]))

        assert np.isclose(value(best_path(scores, switch)), max(map(value, product(range(3), repeat=6))))


def one_edit(a: list, b: list) -> bool:
    """True if two different word lists differ by one word changed, added or left out."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def test_repeated_lines_equal_a_comparison_of_all_lines(spark):
    rng = random.Random(9)
    texts = {k: "\n".join(" ".join(rng.choices("ab" if rng.random() < 0.7 else "abcdefgh", k=rng.randint(0, 8))) for _ in range(6))
             for k in range(40)}
    every = [(k, n, line.split()) for k, text in texts.items() for n, line in enumerate(text.split("\n")) if line.split()]
    want = {}
    for at, (k, n, words) in enumerate(every):
        for j, m, other in every[:at]:
            equal = words == other
            if equal or min(len(words), len(other)) >= 5 and one_edit(words, other):
                want[k, n] = (j, m, 0 if equal else 1)
                break
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r.doc_id, r.line): (r.kept_doc_id, r.kept_line, r.distance) for r in lines.repeated_lines(docs).collect()}
    assert found == want and {x[2] for x in want.values()} == {0, 1}
