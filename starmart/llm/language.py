"""The language of documents and of the spans inside mixed ones.

The script of a word narrows the languages it can be in. Byte trigrams, learned
from labelled documents, score each word in the languages left. Viterbi's
algorithm then labels the words of a text so that the sum of scores, less a
penalty for every switch, is largest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.frames import held_out, read_table, texts
from starmart.llm.text import LOWER, SPACE, Texts, blocks

BUCKETS = 1 << 15
#: About so many documents of each language are learned from, picked by a hash of their id.
DOCUMENTS_PER_LANGUAGE = 5000
#: Cost of changing the language between two words, and the most that one word can count against a language.
SWITCH, WORD_LIMIT = 12.0, 6.0
UNKNOWN = "und"
LETTERS = (LOWER >= 97) & (LOWER <= 122)

#: First and last UTF-8 lead byte of the letters of each script.
SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD3)],
    "armenian and hebrew": [(0xD4, 0xD7)],
    "arabic": [(0xD8, 0xDD)],
    "indic and thai": [(0xE0, 0xE0)],
    "kana and han": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
SCRIPT_OF = np.zeros(256, dtype=np.uint8)
for _number, _ranges in enumerate(SCRIPTS.values(), 1):
    for _first, _last in _ranges:
        SCRIPT_OF[_first : _last + 1] = _number


def trigrams(block: Texts) -> np.ndarray:
    """For each byte, the bucket of it and its neighbours in the same text; 0 between words."""
    data = np.where(SPACE[block.data], 32, LOWER[block.data]).astype(np.uint32)
    before, after = np.full(len(data), 32, np.uint32), np.full(len(data), 32, np.uint32)
    before[1:], after[:-1] = data[:-1], data[1:]
    size = len(data)
    before[block.bounds[block.bounds < size]] = 32
    after[block.bounds[block.bounds > 0] - 1] = 32
    code = (before << np.uint32(16)) | (data << np.uint32(8)) | after
    bucket = (code * np.uint32(2654435761)) >> np.uint32(17)
    bucket = np.maximum(bucket, 1)
    bucket[data == 32] = 0
    return bucket


def word_scripts(block: Texts) -> np.ndarray:
    """The script of each word, 0 for a word without letters."""
    if not len(block.starts):
        return np.zeros(0, np.uint8)
    return np.maximum.reduceat(SCRIPT_OF[block.data], block.starts)


class Model:
    """Trigram scores of each language and the scripts that it is written in."""

    def __init__(self, names: list[str], trigram_counts: np.ndarray, script_counts: np.ndarray):
        self.names = names
        share = trigram_counts + 0.5
        logs = np.log(share / share.sum(axis=1, keepdims=True))
        self.table = (logs - logs.mean(axis=0)).astype(np.float32)
        self.table[:, 0] = 0
        used = script_counts / np.maximum(script_counts[:, 1:].sum(axis=1, keepdims=True), 1) > 0.01
        used[:, 0] = True
        used[:, ~used.any(axis=0)] = True  # a script of no known language rules none out
        self.used = used

    def word_scores(self, block: Texts) -> np.ndarray:
        """By language and word, how far it lies behind the best language for the word."""
        bucket, script = trigrams(block), word_scripts(block)
        found = np.stack([np.add.reduceat(row[bucket], block.starts) for row in self.table])
        found[~self.used[:, script]] = -1e9
        return np.maximum(found - found.max(axis=0), -WORD_LIMIT).astype(float)


def best_path(scores: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The language of each word (columns) with the largest sum of scores less switches."""
    value, back = scores[:, 0].tolist(), []
    for column in scores[:, 1:].T.tolist():
        top = max(value)
        leader, least = value.index(top), top - switch
        back.append([k if v >= least else leader for k, v in enumerate(value)])
        value = [(v if v >= least else least) + s for v, s in zip(value, column)]
    path = [value.index(max(value))]
    for step in reversed(back):
        path.append(step[path[-1]])
    return np.array(path[::-1])


def label_words(scores: np.ndarray, first: np.ndarray, switch: float = SWITCH) -> np.ndarray:
    """The best path of every text; ``first`` bounds its words.

    No path that leaves a text's best single language can win if no run of
    words favours another language by more than half a switch: a path of two
    runs or more has at least one switch for every two of them. Running sums
    show that for all texts at once; only the others are searched word by word.
    """
    counts = np.diff(first)
    full = np.flatnonzero(counts)
    owner = np.repeat(np.arange(len(full)), counts[full])
    best = np.add.reduceat(scores, first[full], axis=1).argmax(axis=0)
    labels = best[owner]
    gain = scores - scores[labels, np.arange(len(owner))]
    step = float(np.abs(gain).sum(axis=1).max()) + 1  # sets the sums of a text below all earlier ones
    mixed = np.zeros(len(full), dtype=bool)
    for row in gain:
        total = np.cumsum(row) - step * owner
        begin = total - row
        rise = total - np.minimum.accumulate(begin)
        mixed |= np.maximum.reduceat(rise, first[full]) > switch / 2
    for k in np.flatnonzero(mixed):
        part = slice(first[full[k]], first[full[k] + 1])
        labels[part] = best_path(scores[:, part], switch)
    return labels


def learn_languages(docs: DataFrame) -> Model | None:
    """A model of the languages in ``lang``; null languages are left out, and None comes of no rows."""
    docs = docs.where("lang is not null")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not sizes:
        return None
    names = sorted(sizes)
    share = F.create_map(*(F.lit(x) for k in names for x in (k, DOCUMENTS_PER_LANGUAGE / sizes[k])))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(names), BUCKETS + 256), dtype=np.int64)
        for batch in blocks(batches):
            block = Texts(batch.column("text"))
            bucket = trigrams(block)
            script = word_scripts(block)
            for k, lang in enumerate(batch.column("lang").to_pylist()):
                at, own = block.bounds[k : k + 2], names.index(lang)
                total[own, :BUCKETS] += np.bincount(bucket[at[0] : at[1]], minlength=BUCKETS)
                words = script[block.first[k] : block.first[k + 1]]
                total[own, BUCKETS:] += np.bincount(words, minlength=256)
        lang, at = np.nonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(lang, pa.int32()), pa.array(at, pa.int32()), pa.array(total[lang, at])], ["lang", "at", "n"])

    counted = texts(docs.where(picked), "lang").mapInArrow(count, "lang int, at int, n long")
    total = np.zeros((len(names), BUCKETS + 256))
    for lang, at, n in counted.groupBy("lang", "at").agg(F.sum("n")).collect():
        total[lang, at] = n
    total[:, 0] = 0
    return Model(names, total[:, :BUCKETS], total[:, BUCKETS:])


def has_letter(text: bytes) -> bool:
    return any(c.isalpha() for c in text.decode("utf-8", "replace"))


def language_spans(docs: DataFrame, model: Model | None) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``spans`` of every whole text.

    ``spans`` lists runs of words in one language: the language, its first word
    (from 0) and how many words follow. ``lang_pred`` is the language of most
    words and ``score`` their share. A text that is null or has no letter is
    ``und`` with score 0 and no spans.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    span = pa.struct([("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            block = Texts(batch.column("text"))
            labels = np.zeros(0, dtype=int)
            if model and len(block.starts):
                labels = label_words(model.word_scores(block), block.first)
            plain = np.flatnonzero(LETTERS[block.data])
            plain = np.diff(np.searchsorted(plain, block.bounds))
            found: list[tuple] = []
            for k in range(block.n):
                own = labels[block.first[k] : block.first[k + 1]]
                if not len(own) or not (plain[k] or has_letter(batch.column("text")[k].as_py())):
                    found.append((UNKNOWN, 0.0, []))
                    continue
                cuts = np.flatnonzero(np.diff(own, prepend=-1))
                sizes = np.diff(cuts, append=len(own))
                words = np.bincount(own, minlength=len(model.names))
                top = int(words.argmax())
                found.append((model.names[top], words[top] / len(own), [
                    {"lang": model.names[own[i]], "first_word": i, "n_words": n}
                    for i, n in zip(cuts.tolist(), sizes.tolist())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.list_(span))],
                ["doc_id", "lang_pred", "score", "spans"])

    return texts(docs, "doc_id").mapInArrow(
        apply, f"doc_id {kind}, lang_pred string, score double, "
        "spans array<struct<lang:string,first_word:long,n_words:long>>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its language, learned from two thirds of the documents."""
    docs = read_table(spark, folder, "documents")
    found = language_spans(docs, learn_languages(docs.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "spans")
