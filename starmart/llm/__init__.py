"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator with its registered job:

* ``passages``     passages that repeat across documents
* ``quality``      a quality score learned from labelled documents
* ``urls``         dated URL block lists evaluated at fetch time
* ``tokenfiles``   token ids in compressed, indexed blocks
* ``lines``        exact and near-duplicate lines
* ``simhash``      near-duplicate documents by fingerprint
* ``packing``      length buckets and token-budget batches
* ``language``     language of documents and of spans inside them
* ``rules``        quality rules with thresholds learned per language and source
* ``benchmarks``   documents that leak benchmark items
* ``minhash``      near-duplicate documents by similarity of their shingles
* ``infill``       fill-in-the-middle texts
* ``negatives``    hard negatives for contrastive training

``text``, ``tokens``, ``frames`` and ``graph`` are shared helpers. Texts are
handled as UTF-8 bytes in Arrow batches; a word is a run of bytes other than
space, tab, newline, vertical tab, form feed and carriage return.
"""
