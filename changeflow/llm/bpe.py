"""Byte pair encoding by backtracking, and decoding by an offset table.

An Aho-Corasick automaton over all tokens gives the longest token that starts
at every place of a word.  The encoder takes the longest one, and a shorter one
only if the two tokens that then touch would not stay side by side under the
model's merges; when none fits it takes the last token back.  Each place is
given up at most once, so the work is in proportion to the word's length, and
the result is exactly that of applying the merges one by one.

Distinct words are encoded once a batch, and looked up again in later batches.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import ship_package
from .words import SPACES, bytes_of, slices

NONE = -1

#: Marks the last symbol of a word for models whose tokens know the end of a word.
WORD_END = 0x10000

#: Words and ids that one worker keeps.  Beyond either it starts anew, which costs time but changes no result.
KEPT_WORDS = 300_000
KEPT_IDS = 2_000_000

#: Judged token pairs that one worker keeps, likewise.
KEPT_PAIRS = 500_000

LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
IS_LETTER = np.isin(np.arange(256), np.frombuffer(LETTERS.encode(), np.uint8))
IS_STOP = np.isin(np.arange(256), np.frombuffer(b".,", np.uint8))

_models: dict[str, BytePairs] = {}


class BytePairs:
    """Encodes and decodes as a BPE model of the tokenizers library whose pre-tokenizer drops white space.

    Every merge of the model must make a token of its own, the later the
    larger its id; :class:`ValueError` otherwise.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        vocab, suffix = model["vocab"], model.get("end_of_word_suffix") or ""
        self.marks_end = bool(suffix)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.specials = re.compile("|".join(map(re.escape, self.special)) or r"(?!)")
        size = 1 + max([*vocab.values(), *self.special.values()])
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        merged = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        made = [i for _, _, i in merged]
        if made != sorted(set(made)):
            raise ValueError("merges must make tokens of their own, in the order of their ids")
        self.merge = {(a, b): i for a, b, i in merged}
        self.halves = {i: (a, b) for a, b, i in merged}
        self._tables(vocab, suffix, size)
        # Most words are plain letters, which need no more than a look at this table.
        plain = self.pieces(LETTERS)
        self.plain = str.maketrans(LETTERS, plain[0]) if [len(p) for p in plain] == [len(LETTERS)] else None
        self.parts_stops = all(len(self.pieces("a" + stop)) == 2 for stop in ".,")
        # What decoding writes for each id: the token and a space.
        written = [b""] * size
        for text, i in [*vocab.items(), *self.special.items()]:
            written[i] = text.encode() + b" "
        self.out = np.frombuffer(b"".join(written), np.uint8)
        self.out_end = np.cumsum([len(t) for t in written])
        self.out_size = np.diff(self.out_end, prepend=0)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.ids, self.ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _tables(self, vocab: dict[str, int], suffix: str, size: int) -> None:
        """The automaton, every token's length, and the longest other token that it starts with."""
        self.judged: dict[tuple[int, int], bool] = {}
        symbols: dict[int, str] = {}
        for text, i in vocab.items():
            if i not in self.halves and text not in self.special:
                ends = suffix and text.endswith(suffix) and len(text) > len(suffix)
                symbols[i] = chr(ord(text[0]) + WORD_END) if ends else text
        usable = set(symbols)
        for i, (a, b) in self.halves.items():  # ascending, so both halves are known
            symbols[i] = symbols[a] + symbols[b]
            # Some tokens never come about, because other merges in their text go first.
            if a in usable and b in usable and self._stay_apart(a, b, i):
                usable.add(i)
        self.length = [len(symbols.get(i, "")) for i in range(size)]
        self.automaton = ahocorasick.Automaton()
        for i in usable:
            self.automaton.add_word(symbols[i], i)
        by_text = {symbols[i]: i for i in usable}
        self.shorter = [NONE] * size
        for i in usable:
            text = symbols[i]
            self.shorter[i] = next((by_text[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in by_text), NONE)
        self.automaton.make_automaton()

    def _stay_apart(self, a: int, b: int, before: int) -> bool:
        """Whether no merge earlier than ``before`` joins the end of token ``a`` to the start of token ``b``.

        The merges that made the two are undone from the last one back.  At
        every stage the two tokens that touch must not merge before the next
        merge changes one of them; of equal merges the left one goes first.
        """
        while True:
            joint = self.merge.get((a, b))
            if joint is not None and joint < before:
                return False
            undo_a, undo_b = a in self.halves, b in self.halves
            if undo_a and (a > b or not undo_b):
                before, a = a, self.halves[a][1]
            elif undo_b:
                before, b = b + 1, self.halves[b][0]
            else:
                return True

    def side_by_side(self, a: int, b: int) -> bool:
        """Whether encoding the text of two tokens gives just these two."""
        found = self.judged.get((a, b))
        if found is None:
            if len(self.judged) >= KEPT_PAIRS:
                self.judged.clear()
            found = self.judged[a, b] = self._stay_apart(a, b, len(self.length))
        return found

    def encode_symbols(self, symbols: str) -> list[int]:
        """Token ids of one pre-token."""
        end, length, shorter = len(symbols), self.length, self.shorter
        longest = [NONE] * end
        for last, token in self.automaton.iter(symbols):
            longest[last + 1 - length[token]] = token  # longer ones that start here end later
        chosen: list[int] = []
        closed: set[int] = set()
        at, token = 0, longest[0]
        while at < end:
            while token != NONE and (at + length[token] in closed or (chosen and not self.side_by_side(chosen[-1], token))):
                token = shorter[token]
            if token != NONE:
                chosen.append(token)
                at += length[token]
                token = longest[at] if at < end else NONE
            elif chosen:
                closed.add(at)
                last = chosen.pop()
                at -= length[last]
                token = shorter[last]
            else:
                raise ValueError("the model has no tokens for a symbol of this text")
        return chosen

    def encode_word(self, word: str) -> list[int]:
        """Token ids of a text without white space; the model's special tokens are found in it as well."""
        ids, at = [], 0
        for found in self.specials.finditer(word):
            ids += self._encode_plain(word[at : found.start()])
            ids.append(self.special[found[0]])
            at = found.end()
        return ids + self._encode_plain(word[at:])

    def pieces(self, word: str) -> list[str]:
        """The pre-tokens of a word."""
        normal = self.tokenizer.normalizer.normalize_str(word) if self.tokenizer.normalizer else word
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    def _encode_plain(self, word: str) -> list[int]:
        plain = self.plain and word.isascii() and word.isalpha()
        ids: list[int] = []
        for piece in [word.translate(self.plain)] if plain else self.pieces(word):
            ids += self.encode_symbols(piece[:-1] + chr(ord(piece[-1]) + WORD_END) if self.marks_end else piece)
        return ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every whole text, one after another, and each text's range of them; none for null and empty texts."""
        data, rows = bytes_of(texts)
        inside = ~SPACES[data]
        # A word starts after a space and at the start of a text.
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        starts_text = rows[:-1][np.diff(rows) > 0]
        first[starts_text] = inside[starts_text]
        starts = np.flatnonzero(first)
        letters = data[inside]
        places = np.append(np.cumsum(inside) - inside, len(letters))
        offsets = np.append(places[starts], len(letters)).astype(np.int64)
        if self.parts_stops and len(starts):  # a stop after a letter is then a word of its own, so that fewer words are new
            last = offsets[1:][np.diff(offsets) > 1] - 1
            offsets = np.sort(np.concatenate([offsets, last[IS_STOP[letters[last]] & IS_LETTER[letters[last - 1]]]]))
        words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
        distinct = words.dictionary_encode()
        at = self._look_up(distinct.dictionary.to_pylist())[np.asarray(distinct.indices)]
        begins, counts = self.ends[at], self.ends[at + 1] - self.ends[at]
        out = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(begins - out[:-1], counts) + np.arange(out[-1])]
        return ids, out[np.searchsorted(offsets[:-1], places[rows])]

    def _look_up(self, words: list[bytes]) -> np.ndarray:
        """The place of every word among the encoded ones, after encoding those that are new."""
        if len(self.known) > KEPT_WORDS or len(self.ids) > KEPT_IDS:
            self._forget()
        new_ids: list[int] = []
        new_ends: list[int] = []
        for word in words:
            if word not in self.known:
                self.known[word] = len(self.known)
                new_ids += self.encode_word(word.decode())
                new_ends.append(len(self.ids) + len(new_ids))
        if new_ends:
            self.ids = np.concatenate([self.ids, np.array(new_ids, np.int32)])
            self.ends = np.concatenate([self.ends, np.array(new_ends, np.int64)])
        return np.array([self.known[w] for w in words], np.int64)

    def decode(self, ids: np.ndarray, rows: np.ndarray) -> pa.Array:
        """The texts of ranges of ids: tokens as the vocabulary writes them, special ones too, with a space between."""
        sizes = self.out_size[ids]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        data = self.out[np.repeat(self.out_end[ids] - ends[1:], sizes) + np.arange(ends[-1])]
        offsets = ends[rows]
        keep = np.ones(len(data), bool)
        filled = np.diff(offsets) > 0
        keep[offsets[1:][filled] - 1] = False  # the space after a text's last token
        offsets = offsets - np.concatenate([[0], np.cumsum(filled)])
        return pa.Array.from_buffers(pa.large_string(), len(rows) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep])])


def model_of(tokenizer_file: str) -> BytePairs:
    """The worker's model of a tokenizer file."""
    if tokenizer_file not in _models:
        _models[tokenizer_file] = BytePairs(tokenizer_file)
    return _models[tokenizer_file]


def encode_documents(docs: DataFrame, tokenizer_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text, and the text that they decode to.

    Returns the id column, ``n_tokens``, ``ids`` (binary: little-endian
    unsigned 32-bit integers) and ``decoded``.  No special token is added.
    A null, empty or blank text has no ids and decodes to the empty text.
    Every row is encoded, repeated or not; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = model_of(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = model.encode(part.column("text"))
                offsets, content = pa.py_buffer((4 * at).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))
                packed = pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, offsets, content])
                columns = [part.column("id"), pa.array(np.diff(at)), packed, model.decode(ids, at).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"])

    schema = f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, ids binary, decoded string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)
