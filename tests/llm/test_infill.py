"""Fill-in-the-middle texts against a plain version with a pattern. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from starmart.llm import infill
from tests.llm.test_jobs import DOCUMENTS, prose

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    low, high = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    alphabet = ["a", "é", "語", "🙂", " ", " ", "\n", "\t", " ", "\x0b", "<", "P", ">", "<S>"]
    made = [(k, "".join(rng.choices(alphabet[: 13 if k % 9 else 14], k=rng.randint(0, 40)))) for k in range(400)]
    return made + [(1000, "x y " * 40_000), (1001, None), (None, prose(4, 50)), (3, prose(5, 60)), (3, prose(5, 60)),
                   (1002, "🙂" * 90_000), (-5, " \n ")]


def test_equals_the_plain_version_and_turns_back(spark, rows):
    docs = spark.createDataFrame([(*r, None, None, 1, "x", None, "z") for r in rows], DOCUMENTS).withColumnRenamed("row", "a.b-c")
    found = infill.fill_in_middle(docs).withColumn("back", infill.restored()).collect()
    got = sorted(((str(r.doc_id), *r[1:]) for r in found), key=str)
    want = sorted(((str(k), *plain_version(k, t), t or "") for k, t in rows), key=str)
    assert got == want
    assert {r.form for r in found} == {"plain", "spm", "psm"}
    assert infill.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_and_selection():
    symbols = np.random.default_rng(1).integers(0, 4, 1000).astype(np.uint8)
    matrix, at = infill.WaveletMatrix(symbols), np.arange(1001)
    for symbol in range(4):
        ranks = np.concatenate([[0], np.cumsum(symbols == symbol)])
        assert np.array_equal(matrix.rank(symbol, at), ranks)
        places = np.flatnonzero(symbols == symbol)
        count = np.arange(1, len(places) + 2)
        found = matrix.select(symbol, count, np.zeros_like(count), np.full_like(count, 1000))
        assert np.array_equal(found, np.append(places, 1000))
