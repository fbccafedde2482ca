"""Licence notices in documents, found by their rarest words.

Each notice is a template of words with a key phrase that must be there in full.  The index
lists, for every template, where the word of its key phrase stands that the fewest documents
hold.  A text's words are looked up there; each hit puts the template at one place of the
text, and the share of template words that stand at the same distances says how well it fits.
As the looked-up word belongs to the key phrase, no change elsewhere can hide a notice.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.llm.batches import map_batches
from auditlake.llm.words import ALPHANUMERIC, text_groups, word_hashes, words
from auditlake.sources.tables import read_table

#: Label and phrase; every place counts where a phrase's words follow each other.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
#: Label, standard notice, and the phrase of it that must be there.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", "apache org licenses license 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("gpl-3", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "terms of the gnu general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license v 2 0"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution 4 0"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software released into the public domain"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "distribute this software for any purpose with or without fee is hereby granted"),
    ("lgpl", "you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation", "terms of the gnu lesser general public license"),
    ("agpl", "you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation", "terms of the gnu affero general public license"),
    ("bsl-1", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", "any person or organization obtaining a copy of the software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software", "in no event will the authors be held liable"),
    ("epl-2", "this program and the accompanying materials are made available under the terms of the eclipse public license 2 0", "eclipse public license 2 0"),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike 4 0"),
)
SHARE = 0.8


class Templates:
    """The index of rare words, with notices and phrases as arrays of word hashes."""

    def __init__(self, n_documents: dict[int, int] | None = None) -> None:
        """``n_documents`` says how many documents hold a word, by its hash."""
        listed = [(label, text, text) for label, text in PHRASES] + list(NOTICES)
        self.labels = [label for label, _, _ in listed]
        self.texts = [word_hashes(text, ALPHANUMERIC) for _, text, _ in listed]
        keys = [word_hashes(key, ALPHANUMERIC) for _, _, key in listed]
        self.keys = [next(slice(i, i + len(k)) for i in range(len(t)) if (t[i : i + len(k)] == k).all()) for t, k in zip(self.texts, keys, strict=True)]
        self.vocabulary = np.unique(np.concatenate(self.texts))
        held = n_documents or {}
        rarest = [min(range(len(t))[key], key=lambda i, t=t: held.get(int(t[i]), 0)) for t, key in zip(self.texts, self.keys, strict=True)]
        self.words = np.array([text[i] for text, i in zip(self.texts, rarest, strict=True)], np.uint64)
        self.postings = list(enumerate(rarest))

    def places(self, hashes: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, float]]:
        """Text number, template, first word in the text and share of fitting words."""
        rare = np.flatnonzero(np.isin(hashes, self.words))
        text = np.searchsorted(bounds, rare, "right") - 1
        for word, (number, offset) in zip(self.words, self.postings, strict=True):
            hit = hashes[rare] == word
            template, begin = self.texts[number], rare[hit] - offset
            at = begin[:, None] + np.arange(len(template))
            low, high = bounds[text[hit]][:, None], bounds[text[hit] + 1][:, None]
            inside = (at >= low) & (at < high)
            fits = inside & (hashes[np.clip(at, 0, len(hashes) - 1)] == template)
            whole = fits[:, self.keys[number]].all(axis=1)
            for t, b, share in zip(text[hit][whole], (begin[:, None] - low)[whole, 0], fits.mean(axis=1)[whole], strict=True):
                yield int(t), number, int(b), float(share)


def documents_with_words(docs: DataFrame) -> dict[int, int]:
    """How many texts hold each word of the templates, by the word's hash."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Templates().vocabulary
        counts = np.zeros(len(vocabulary), np.int64)
        for _, data, starts in text_groups(batches):
            first, _, hashes = words(data, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
            known = vocabulary[at] == hashes
            text = np.searchsorted(starts, first[known], "right") - 1
            counts += np.bincount(np.unique(text * len(vocabulary) + at[known]) % len(vocabulary), minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(vocabulary.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counted = map_batches(docs.select("text"), run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {row.word % (1 << 64): row.n for row in counted.collect()}


SCHEMA = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"


def scan(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    Words are runs of ASCII letters (A-Z as a-z), digits and characters beyond ASCII.
    ``n_base`` counts the places of the phrases in PHRASES; ``first_word`` and ``last_word``
    are their smallest and largest start (from 0, else null).  ``labels`` also has notices of
    which at least SHARE fits, and ``score`` is the best share, 0 without one.  Null and empty
    texts have no words.  Repeated rows are scanned alike; other columns are ignored.
    """
    n_documents = documents_with_words(docs)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        templates = Templates(n_documents)
        for batch, data, starts in text_groups(batches):
            first, _, hashes = words(data, ALPHANUMERIC)
            bounds = np.searchsorted(first, starts)
            base: list[list[tuple[int, str]]] = [[] for _ in starts[1:]]
            labels: list[set[str]] = [set() for _ in starts[1:]]
            score = np.zeros(len(starts) - 1)
            for text, number, begin, share in templates.places(hashes, bounds):
                if number < len(PHRASES):
                    base[text].append((begin, templates.labels[number]))
                if share >= SHARE:
                    labels[text].add(templates.labels[number])
                score[text] = max(score[text], share)
            joined = lambda found: ",".join(sorted(set(found)))
            columns = [
                batch.column("doc_id").cast(pa.int64()),
                pa.array(np.diff(bounds).astype(np.int64)),
                pa.array([len(b) for b in base], pa.int64()),
                pa.array([min(b)[0] if b else None for b in base], pa.int64()),
                pa.array([max(b)[0] if b else None for b in base], pa.int64()),
                pa.array([joined(label for _, label in b) for b in base]),
                pa.array([joined(found) for found in labels]),
                pa.array(score),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=[c.split()[0] for c in SCHEMA.split(", ")])

    return map_batches(docs.select("doc_id", "text"), run, SCHEMA)


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence notices of all documents."""
    return scan(read_table(spark, source_dir, "documents"))
