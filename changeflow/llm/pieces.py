"""SentencePiece BPE encoding and decoding by suffix-array matching.

The new words of a batch are joined to one text and all its suffixes sorted.
Every vocabulary piece is looked up by binary search, which gives all its
occurrences as one range of suffixes.  The occurrences are the edges of a
graph over text positions; sorted by position, they are relaxed from left to
right.  An edge may follow the piece that ends where it starts only if byte
pair encoding would leave these two side by side; exactly one chain of pieces
through a word meets this everywhere, and that is the model's encoding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import ship_package
from .word_cache import WordCache
from .words import bytes_of, range_hashes, slices

SPACE = "▁"
NONE = -1

#: Length of the UTF-8 character that a byte starts; 0 for bytes that start none.
CHARACTER = np.repeat([1, 0, 2, 3, 4, 0], [128, 64, 32, 16, 8, 8])

_encoders: dict[str, PieceEncoder] = {}


class PieceEncoder:
    """Encodes and decodes with the pieces and scores of a SentencePiece BPE model with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        text = [b"" if s else model.id_to_piece(i).replace(SPACE, " ").encode() for i, s in enumerate(special)]
        self.size = size
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.ids = {t: i for i, t in enumerate(text) if t}
        self.rank = np.array([-model.get_score(i) for i in range(size)])
        self._merges(text)
        # What decoding writes for each id.
        out = list(text)
        for b, i in enumerate(self.byte_ids.tolist()):
            out[i] = bytes([b])
        self.out = np.frombuffer(b"".join(out), np.uint8)
        self.out_size = np.array([len(t) for t in out], np.int64)
        self.out_start = np.cumsum(self.out_size) - self.out_size
        self.words = WordCache(self.encode_words)

    def _merges(self, text: list[bytes]) -> None:
        """Pairs of pieces that merge, and the last merge that makes each piece."""
        pairs, self.left, self.right = {}, np.full(self.size, NONE), np.full(self.size, NONE)
        usable = []
        for whole, i in self.ids.items():
            for k in range(1, len(whole)):
                a, b = self.ids.get(whole[:k]), self.ids.get(whole[k:])
                if a is not None and b is not None:
                    pairs[a, b] = i
        for whole, i in self.ids.items():
            parts = [self.ids.get(c.encode(), NONE) for c in whole.decode()]
            last = (NONE, NONE)
            while len(parts) > 1:
                found = [(self.rank[pairs[p]], k) for k, p in enumerate(zip(parts, parts[1:], strict=False)) if p in pairs]
                if not found:
                    break
                k = min(found)[1]
                last = (parts[k], parts[k + 1])
                parts[k : k + 2] = [pairs[last]]
            if parts == [i]:
                usable.append(whole)
                self.left[i], self.right[i] = last
        codes = np.array([a * self.size + b for a, b in pairs], np.int64)
        order = np.argsort(codes)
        self.pair_codes, self.pair_rank = codes[order], self.rank[np.array(list(pairs.values()), np.int64)][order]
        usable.sort()
        self.piece_ids = np.array([self.ids[p] for p in usable], np.int64)
        self.piece_sizes = np.array([len(p) for p in usable], np.int64)
        self.depth = -(-int(self.piece_sizes.max()) // 8)
        low = b"".join(p.ljust(8 * self.depth, b"\0") for p in usable)
        high = b"".join(p.ljust(8 * self.depth, b"\xff") for p in usable)
        self.low, self.high = (np.frombuffer(x, ">u8").reshape(-1, self.depth).astype(np.uint64) for x in (low, high))

    def side_by_side(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether encoding the text of pieces ``a`` and ``b`` gives just these two, for each pair.

        Merges are undone from the last one back.  At every stage the two
        pieces that touch must not merge before the next merge changes one of
        them; of equal merges the leftmost comes first.
        """
        good = np.ones(len(a), bool)
        at = np.flatnonzero((a >= 0) & (b >= 0))
        x, y = a[at].copy(), b[at].copy()
        limit = np.full(len(at), np.inf)  # rank of the merge that ends this stage
        by_left = np.zeros(len(at), bool)
        while len(at):
            codes = x * self.size + y
            k = np.minimum(np.searchsorted(self.pair_codes, codes), len(self.pair_codes) - 1)
            rank = np.where(self.pair_codes[k] == codes, self.pair_rank[k], np.inf)
            bad = (rank < limit) | ((rank == limit) & ~by_left & (rank < np.inf))
            good[at[bad]] = False
            splits_x, splits_y = self.left[x] >= 0, self.left[y] >= 0
            made_x, made_y = np.where(splits_x, self.rank[x], -np.inf), np.where(splits_y, self.rank[y], -np.inf)
            # Of equal merges the right one was the later.
            undo_x = splits_x & (made_x > made_y)
            limit = np.where(undo_x, made_x, made_y)
            x, y, by_left = np.where(undo_x, self.right[x], x), np.where(undo_x | ~splits_y, y, self.left[y]), undo_x
            on = ~bad & (splits_x | splits_y)
            at, x, y, limit, by_left = at[on], x[on], y[on], limit[on], by_left[on]
        return good

    def _occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and piece (as an index of piece_ids) of every occurrence of every piece."""
        n = len(text)
        padded = np.concatenate([text, np.zeros(8 * self.depth, np.uint8)]).astype(np.uint64)
        eight = np.zeros(n + 8 * (self.depth - 1), np.uint64)
        for k in range(8):
            eight = (eight << np.uint64(8)) | padded[k : k + len(eight)]
        keys = [eight[8 * d : 8 * d + n] for d in range(self.depth)]
        suffixes = np.lexsort(keys[::-1])
        keys = [k[suffixes] for k in keys]

        def bound(wanted: np.ndarray, after: bool) -> np.ndarray:
            low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), n, np.int64)
            for _ in range(n.bit_length()):
                middle = np.minimum((low + high) // 2, n - 1)
                less, same = np.zeros(len(wanted), bool), np.ones(len(wanted), bool)
                for d, k in enumerate(keys):
                    here = k[middle]
                    less |= same & (here < wanted[:, d])
                    same &= here == wanted[:, d]
                right = (less | same if after else less) & (low < high)
                low, high = np.where(right, middle + 1, low), np.where(right | (low >= high), high, middle)
            return low

        first, end = bound(self.low, False), bound(self.high, True)
        counts = end - first
        piece = np.repeat(np.arange(len(counts)), counts)
        at = np.arange(len(piece)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(first, counts)
        return suffixes[at], piece

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words, one after another, and the number of each word's ids.

        A word starts with its spaces, which stand for the mark that the model
        puts between words.
        """
        # Byte 0xFF occurs in no text, so no piece reaches over the end of a word.
        text = np.frombuffer(b"\xff".join(words) + b"\xff", np.uint8)
        sizes = np.array([len(w) for w in words], np.int64)
        begins = np.cumsum(sizes + 1) - sizes - 1
        start, piece = self._occurrences(text)
        end, token = start + self.piece_sizes[piece], self.piece_ids[piece]
        # A character without a piece of its own is an edge, too; it will be written as bytes.
        heads = np.flatnonzero(CHARACTER[text])
        single = np.zeros(len(text), bool)
        single[start[end - start == CHARACTER[text[start]]]] = True
        missing = heads[~single[heads]]
        start = np.concatenate([start, missing])
        end = np.concatenate([end, missing + CHARACTER[text[missing]]])
        token = np.concatenate([token, np.full(len(missing), NONE)])
        # Relax the edges by the distance of their end from the start of their word, all words at once.
        word_start = np.repeat(begins, sizes + 1)
        reach = end - word_start[start]
        order = np.argsort(reach, kind="stable")
        start, end, token, reach = start[order], end[order], token[order], reach[order]
        last, back = np.full(len(text) + 1, -2), np.zeros(len(text) + 1, np.int64)
        last[begins] = NONE
        cuts = np.flatnonzero(np.diff(reach, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            s, e, t = start[a:b], end[a:b], token[a:b]
            before = last[s]
            fits = before != -2
            s, e, t, before = s[fits], e[fits], t[fits], before[fits]
            before = np.where(s == word_start[s], NONE, before)
            fits = self.side_by_side(before, t)
            last[e[fits]], back[e[fits]] = t[fits], s[fits]
        # Follow the chains back from the ends of the words.
        at, owner, found, owners, ends = begins + sizes, np.arange(len(words)), [], [], []
        while len(at):
            on = at > begins[owner]
            at, owner = at[on], owner[on]
            found.append(last[at])
            owners.append(owner)
            ends.append(at)
            at = back[at]
        tokens, owners, ends = map(np.concatenate, (found, owners, ends))
        order = np.argsort(ends, kind="stable")
        tokens, owners, ends = tokens[order], owners[order], ends[order]
        lengths = np.where(tokens == NONE, ends - back[ends], 1)
        out = np.repeat(tokens, lengths)
        raw = np.repeat(back[ends] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(out))
        out = np.where(out == NONE, self.byte_ids[text[np.minimum(raw, len(text) - 1)]], out)
        return out.astype(np.int32), np.bincount(owners, lengths, len(words)).astype(np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of every whole text, one after another, and each text's range of them; none for null and empty texts."""
        # The model's own mark for a space, when it stands in a text, is a space to it.
        filled = pc.replace_substring(texts.cast(pa.large_string()).fill_null(""), SPACE, " ")
        marked = pc.binary_join_element_wise(pa.scalar("", pa.large_string()), filled, pa.scalar(" ", pa.large_string()))
        marked = pc.if_else(pc.equal(filled, ""), pa.scalar("", pa.large_string()), marked)
        data, at = bytes_of(marked)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        space = data == 32
        first = space.copy()
        first[1:] &= ~space[:-1]
        first[at[:-1][np.diff(at) > 0]] = True
        starts = np.flatnonzero(first)
        ends = np.append(starts[1:], len(data))
        ids, places = self.words.lookup(data, starts, ends, range_hashes(data, starts, ends))
        return ids, places[np.searchsorted(starts, at)]

    def decode(self, ids: np.ndarray, at: np.ndarray) -> pa.Array:
        """The texts of ranges of ids; the space that encoding puts first is taken off again."""
        sizes = self.out_size[ids]
        ends = np.cumsum(sizes)
        from_ = np.repeat(self.out_start[ids] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        data = self.out[from_]
        offsets = np.concatenate([[0], ends])[at]
        keep = np.ones(len(data), bool)
        keep[offsets[:-1][np.diff(offsets) > 0]] = False
        offsets = offsets - np.concatenate([[0], np.cumsum(np.diff(offsets) > 0)])
        return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[keep]))


def encoder(model_file: str) -> PieceEncoder:
    """The worker's encoder for a model file."""
    if model_file not in _encoders:
        _encoders[model_file] = PieceEncoder(model_file)
    return _encoders[model_file]


def encode_documents(docs: DataFrame, model_file: str, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text, and the text they decode to.

    Returns the id column, ``ids``, ``n_ids`` and ``decoded``.  A null or
    empty text has no ids and decodes to the empty text.  Rows are encoded one
    by one, repeated or not; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(model_file)
        for batch in batches:
            for part in slices(batch, "text"):
                ids, at = model.encode(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("id"), lists, pa.array(np.diff(at)), model.decode(ids, at).cast(pa.string())], ["id", "ids", "n_ids", "decoded"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids array<int>, n_ids long, decoded string").withColumnRenamed("id", id_col)
