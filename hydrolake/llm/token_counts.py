"""Token counts of a text's sections, from one encoding of the whole text.

A tokenizer sees each text once, as a model would.  Tokens cover the text's bytes without gaps, so their
lengths give every token's span, and spans are joined to the sections they fall in.  A section is a line with
its line break.  A token that crosses a border belongs to the section that holds most of its bytes, on a tie
to the earlier one; so the sections' counts always add up to the text's.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def section_tokens(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """``doc_id, section, start, stop, n_tokens``: each line's byte span and its tokens, from section 0.

    ``ranks_file`` is a byte-level vocabulary (default: ``RANKS`` in the folder that TOKENIZER_DIR names); it
    is read here and sent to the tasks.  A null or empty text is one section without tokens.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = f.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _tokenizer(ranks)
        for batch in batches:
            ids, numbers, starts, stops, counts = [], [], [], [], []
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                text = text.as_py() or ""
                borders = _lines(text.encode())
                ends = np.cumsum(lengths[encoding.encode_to_numpy(text, disallowed_special=())])
                n = len(borders) - 1
                ids.append(np.full(n, doc_id.as_py(), np.int64))
                numbers.append(np.arange(n))
                starts.append(borders[:-1])
                stops.append(borders[1:])
                counts.append(tokens_by_section(ends, borders))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in (ids, numbers, starts, stops, counts)],
                ["doc_id", "section", "start", "stop", "n_tokens"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        count, "doc_id long, section long, start long, stop long, n_tokens long"
    )


def tokens_by_section(ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """Tokens of each section, for tokens that end at ``ends`` and sections between ``borders``."""
    begins = np.append(0, ends[:-1])[: len(ends)]
    first = np.searchsorted(borders, begins, "right") - 1
    last = np.searchsorted(borders, ends, "left") - 1
    for i in np.flatnonzero(first != last):
        held = np.diff(np.clip(borders[first[i] : last[i] + 2], begins[i], ends[i]))
        first[i] += held.argmax()
    return np.bincount(first, minlength=len(borders) - 1)


def _lines(data: bytes) -> np.ndarray:
    breaks = np.flatnonzero(np.frombuffer(data, np.uint8) == 10) + 1
    return np.append(np.append(0, breaks[breaks < len(data)]), len(data))


@lru_cache(maxsize=2)
def _tokenizer(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    pairs = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(pairs.values()) + 1, np.int64)
    for token, number in pairs.items():
        lengths[number] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=pairs, special_tokens={}), lengths
