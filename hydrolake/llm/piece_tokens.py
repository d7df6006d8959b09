"""SentencePiece BPE without merging: a table of each prefix's last piece, built left to right.

Merging gives every prefix of a text one encoding, so one last piece, and two pieces may stand side by side just
when their joined text encodes to these two.  An automaton names the pieces that end at a character; the one that
may follow the last piece of the prefix before it is that prefix's own last piece.  Reading the table from
the end gives the ids.  The time grows with the text, also where it has no spaces at all.

Where no piece of the vocabulary reaches from one kind of character into another, texts are cut there first, and
the parts are encoded one by one and remembered.  Characters outside the vocabulary become byte pieces.  Control pieces never match text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hydrolake.llm.bytesops import slices

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
REMEMBERED = 300_000  # parts, twice as many at most
LONGEST_REMEMBERED = 40
_FOREIGN = -1  # last piece of a prefix that ends in a character outside the vocabulary, and of the empty prefix
_SIGNS = r"\x00-/:-@\[-`{-\xbf\u2000-\u206f"
# Ways to cut a text, the finest first: words and signs apart, words with their signs, not at all.
CUTS = (f"{SPACE}*[^{_SIGNS}{SPACE}]+|{SPACE}*[{_SIGNS}]+|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", "(?s:.+)")


class PieceTable:
    """Encoder for a BPE model, given as the content of its file."""

    def __init__(self, content: bytes):
        self.model = model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(model.vocab_size())
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
        self.pieces = {model.id_to_piece(i): i for i in ids if not special(i)}
        self.text = {i: piece for piece, i in self.pieces.items()}
        self.rank = {piece: model.get_score(i) for piece, i in self.pieces.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.size = {i: len(piece) for i, piece in self.text.items()} | {_FOREIGN: 1}
        self.names = list(map(str, ids))
        self.ending = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.ending.add_word(piece, (len(piece), i, {}))  # which last pieces it may follow, as far as known
        self.ending.make_automaton()
        self.parts = next(p for p in map(re.compile, CUTS) if all(p.fullmatch(x) and p.findall(x) == [x] for x in self.pieces))
        self.known: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def encode(self, text: str) -> list[int]:
        """The ids of a text, as the library gives them without begin and end."""
        parts = self.parts.findall(self.model.normalize(text))
        found = list(map(self.known.get, parts))
        if None in found:
            found = [self._part(part) if ids is None else ids for part, ids in zip(parts, found)]
        return list(chain.from_iterable(found))

    def _part(self, part: str) -> tuple[int, ...]:
        found = self.known.get(part)
        if found is None:
            found = self.older.get(part) or self._encode(part)
            if len(part) <= LONGEST_REMEMBERED:
                if len(self.known) >= REMEMBERED:
                    self.known, self.older = {}, self.known
                self.known[part] = found
        return found

    def _encode(self, part: str) -> tuple[int, ...]:
        last: list[int | None] = [None] * (len(part) + 1)  # of the prefix of each length
        last[0] = _FOREIGN
        done = 0  # prefixes up to here have their last piece
        for stop, (size, piece, follows) in self.ending.iter(part):
            stop += 1
            if last[stop] is None:
                while done < stop - 1:  # no piece ends at these, so their last characters stand for themselves
                    done += 1
                    if last[done] is None:
                        last[done] = _FOREIGN
                before = last[stop - size]
                fit = follows.get(before)
                if fit is None:
                    fit = follows[before] = self._fit(before, piece)
                if fit:
                    last[stop] = piece
        ids: list[int] = []
        at = len(part)
        while at:
            piece = last[at]
            if piece is None or piece == _FOREIGN:
                ids.extend(self.bytes[b] for b in reversed(part[at - 1].encode()))
                at -= 1
            else:
                ids.append(piece)
                at -= self.size[piece]
        return tuple(reversed(ids))

    def _fit(self, before: int, piece: int) -> bool:
        """Whether merging leaves the two pieces as they are; ``before`` may be no piece at all."""
        whole = [self.text[i] for i in (before, piece) if i != _FOREIGN]
        return self.merged("".join(whole)) == whole

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by repeated merging: the best-ranked pair first, of equals the leftmost."""
        parts = list(text)
        while True:
            ranks = [self.rank.get(a + b) for a, b in zip(parts, parts[1:])]
            best = max((r for r in ranks if r is not None), default=None)
            if best is None:
                return parts
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(maxsize=2)
def _table(content: bytes) -> PieceTable:
    return PieceTable(content)


def _content(model_file: str | None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL), "rb") as f:
        return f.read()


def piece_ids(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids``: every whole text as SentencePiece ids.  A null text is empty and has none.

    ``model_file`` (default: ``MODEL`` in the folder that TOKENIZER_DIR names) is read here and sent to the tasks.
    Extra columns are ignored.
    """
    content = _content(model_file)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(content)
        for batch in batches:
            for s in slices(batch.column("text")):
                ids = [table.encode(text.as_py() or "") for text in batch.column("text")[s.first : s.last]]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[s.first : s.last], pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids array<int>")


def round_trips(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_tokens, ids_sha256, decoded_sha256``: digests of each text's ids, and of the text they decode to.

    Ids are digested as decimal numbers joined by commas.  A null text is empty.
    """
    content = _content(model_file)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table(content)
        sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in batches:
            found: list[tuple[int, str, str]] = []
            for text in batch.column("text"):
                ids = table.encode(text.as_py() or "")
                found.append((len(ids), sha(",".join(map(table.names.__getitem__, ids))), sha(table.decode(ids))))
            n_tokens, of_ids, decoded = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_tokens, pa.int64()), pa.array(of_ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
