"""Find license notices in documents.

A notice is known by its runs of five words, a shorter one by the run of all
its words.  All runs of a document are looked up among those of the notices,
and where enough of a notice's runs stand close together, it is there.  Case
and punctuation don't count.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.words import Words, hash_words, slices, text_bytes, windows

RUN_WORDS = 5
CONTAINED = 0.8
#: The runs of a notice may be spread over so many times its length.
SPREAD = 3

#: Common notices, and passages by which the full texts of licenses are known.
NOTICES = {
    "All-Rights-Reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
        "We, the Free Software Foundation, use the GNU General Public License for most of our software",
    ],
    "GPL-2.0": [
        "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
        "This General Public License applies to most of the Free Software Foundation's software and to any other program whose authors commit to using it",
    ],
    "LGPL-3.0": [
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the GNU General Public License",
    ],
    "LGPL-2.1": [
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License",
        "This is the first released version of the Lesser GPL. It also counts as the successor of the GNU Library Public License",
    ],
    "AGPL-3.0": [
        "terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License",
        "specifically designed to ensure cooperation with the community in the case of network server software",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0"],
    "CC-BY-4.0": [
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License",
    ],
    "CC0-1.0": [
        "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright and Related Rights",
    ],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "ISC": ["distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software",
    ],
    "BSL-1.0": [
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    ],
    "Zlib": ["In no event will the authors be held liable for any damages arising from the use of this software"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[[b for b in range(128) if not chr(b).isalnum()]] = 32


def _folded_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    return hash_words(_FOLD[data], bounds)


def _together(runs: np.ndarray, at: np.ndarray, text: np.ndarray, span: int) -> np.ndarray:
    """Per found run, how many different ones begin in its text within ``span`` words from it on."""
    order = np.argsort(runs, kind="stable")
    again = runs[order[1:]] == runs[order[:-1]]
    before = np.full(len(runs), -1)
    before[order[1:][again]] = order[:-1][again]
    # A run counts for the places from which it is in reach and the first of its kind.
    first = np.maximum(before + 1, np.searchsorted(at, at - span, "right"))
    first = np.maximum(first, np.searchsorted(text, text))
    return np.cumsum(np.bincount(first, minlength=len(runs))) - np.arange(len(runs))


def find_notices(
    docs: DataFrame,
    notices: Mapping[str, str | Sequence[str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The licenses of which a notice stands in each document.

    ``notices`` has one text or several for each license.  Returns a row per
    document and license: the id, ``license``, ``contained`` (the share of the
    notice at its best place) and ``first_byte`` of that place in the text.
    Null and empty texts have none; repeated rows are searched each.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    by_size: dict[int, list[tuple[str, np.ndarray]]] = {}
    for name, texts in notices.items():
        for text in [texts] if isinstance(texts, str) else texts:
            data = np.frombuffer(text.encode(), np.uint8)
            words = _folded_words(data, np.array([0, len(data)]))
            size = max(1, min(RUN_WORDS, len(words.hashes)))
            by_size.setdefault(size, []).append((name, np.unique(windows(words, size)[0])))
    every = {size: np.unique(np.concatenate([known for _, known in group])) for size, group in by_size.items()}

    def search(data: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, str], tuple[float, int]]:
        words = _folded_words(data, bounds)
        best: dict[tuple[int, str], tuple[float, int]] = {}
        for size, group in by_size.items():
            runs, at = windows(words, size)
            hits = np.flatnonzero(np.isin(runs, every[size]))
            runs, at = runs[hits], at[hits]
            text = np.searchsorted(words.first, at, "right") - 1
            for name, known in group:
                own = np.flatnonzero(np.isin(runs, known))
                share = _together(runs[own], at[own], text[own], SPREAD * len(known)) / max(1, len(known))
                enough = share >= CONTAINED
                own, share = own[enough], share[enough]
                order = np.lexsort((own, -share, text[own]))
                owners, top = np.unique(text[own][order], return_index=True)
                for owner, k in zip(owners.tolist(), order[top]):
                    place = float(share[k]), int(bounds[owner] - words.start[at[own[k]]])
                    best[owner, name] = max(place, best.get((owner, name), place))
        return {key: (share, -back) for key, (share, back) in best.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = text_bytes(batch.column(1))
            rows = [
                (i + owner, name, share, first)
                for i, j in slices(bounds)
                for (owner, name), (share, first) in search(
                    data[bounds[i] : bounds[j]], bounds[i : j + 1] - bounds[i]
                ).items()
            ]
            row, license, share, first = zip(*rows) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(row, pa.int64())),
                    pa.array(license, pa.string()),
                    pa.array(share, pa.float64()),
                    pa.array(first, pa.int64()),
                ],
                ["id", "license", "contained", "first_byte"],
            )

    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(scan, f"id {id_type}, license string, contained double, first_byte bigint")
        .withColumnRenamed("id", id_col)
    )
