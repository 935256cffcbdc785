"""Subword encoding with a merge-type SentencePiece vocabulary.

The encoder starts from single characters and keeps an agenda of adjacent
symbol pairs, best score first and leftmost first among equals. Each step joins
the top pair and puts the two new neighbours on the agenda, until no adjacent
pair forms a piece. Characters outside the vocabulary become byte pieces.

No piece of such a vocabulary runs across the end of a word, so words are
encoded on their own and remembered by fingerprint. The agendas of many new words
advance together, one join per word and step, as NumPy arrays; a very long word
has a heap of its own. In every Arrow batch the ``sentencepiece`` library encodes
the new words too, and a difference is an error.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.llm.words import hash_runs, slices

MARK = "▁"  # stands for a space within pieces
#: Words remembered by one Python worker, some 30 bytes each; the memory is emptied when it is full.
REMEMBERED_WORDS = 1_500_000
#: Bytes of text encoded together.
TOGETHER = 1 << 19
#: Longer words are encoded one by one.
LONG_WORD = 64
#: Words that the library encodes in one call to check them.
CHECKED_TOGETHER = 100


class PieceCodec:
    """Encoder and decoder for one model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.get_piece_size()
        self.byte_ids = {}
        self.pieces: dict[str, tuple[float, int]] = {}
        for i in range(size):
            piece = self.library.id_to_piece(i)
            if self.library.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (self.library.is_control(i) or self.library.is_unknown(i) or self.library.is_unused(i)):
                self.pieces[piece] = (-self.library.get_score(i), i)
        if len(self.byte_ids) < 256 or any(
                MARK in p.lstrip(MARK) or len(p) > 1 and ("\n" in p or "\t" in p) for p in self.pieces):
            raise ValueError("the vocabulary lacks byte pieces or has pieces that run across words")
        self._tabulate()
        self.names = [str(i) for i in range(size)]
        self._forget()

    def _tabulate(self) -> None:
        """Arrays behind ``encode_words``: symbols of single characters, and joinable pairs with their order."""
        by_score = sorted({score for score, _ in self.pieces.values()})
        order = {score: k for k, score in enumerate(by_score)}
        pairs = {}
        for piece, (score, i) in self.pieces.items():
            for cut in range(1, len(piece)):
                left, right = self.pieces.get(piece[:cut]), self.pieces.get(piece[cut:])
                if left and right:
                    pairs[left[1] << 32 | right[1]] = (order[score], i)
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_order, self.pair_ids = np.array([pairs[k] for k in self.pair_keys.tolist()], dtype=np.int64).T
        chars = sorted((ord(p), i) for p, (_, i) in self.pieces.items() if len(p) == 1)
        self.char_codes, self.char_ids = np.array(chars, dtype=np.int64).T

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table of pairs, or -1."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, at, -1)

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """Piece ids of many words at once; the same as ``encode_word`` for each."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        at = np.minimum(np.searchsorted(self.char_codes, codes), len(self.char_codes) - 1)
        unknown = self.char_codes[at] != codes
        symbols = np.where(unknown, -1 - codes, self.char_ids[at])  # unknown characters: below 0, in no pair
        owner = np.repeat(np.arange(len(words)), sizes)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        last = np.int64(1) << 62

        def ordered(i: np.ndarray) -> np.ndarray:
            """Place on the agenda of the pair that starts at symbol i: score first, then position."""
            found = self._pairs(symbols[i], symbols[i + 1])
            return np.where((found >= 0) & (owner[i] == owner[i + 1]), self.pair_order[found], last)

        agenda = np.append(ordered(np.arange(len(symbols) - 1)), last)
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            best = np.minimum.reduceat(agenda, starts)
            ended = np.repeat(best == last, np.diff(np.append(starts, len(symbols))))
            if ended.any():
                done.append((owner[ended], symbols[ended]))
                symbols, owner, agenda = symbols[~ended], owner[~ended], agenda[~ended]
                best = best[best != last]
                if not len(symbols):
                    break
                starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            top = np.flatnonzero(agenda == np.repeat(best, np.diff(np.append(starts, len(symbols)))))
            top = top[np.concatenate([[True], owner[top[1:]] != owner[top[:-1]]])]  # the leftmost of equals
            symbols[top] = self.pair_ids[self._pairs(symbols[top], symbols[top + 1])]
            kept = np.ones(len(symbols), dtype=bool)
            kept[top + 1] = False
            joined = top - np.arange(len(top))
            symbols, owner, agenda = symbols[kept], owner[kept], agenda[kept]
            for changed in (joined, joined[joined > 0] - 1):
                inner = changed[changed < len(symbols) - 1]
                agenda[inner] = ordered(inner)
            agenda[-1] = last
        owner, symbols = (np.concatenate([d[k] for d in done]) for k in (0, 1))
        ranked = np.argsort(owner, kind="stable")
        ends = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        ids, out, at = symbols[ranked].tolist(), [], 0
        for end in ends:
            out.append(tuple(ids[at:end]))
            at = end
        for k in np.unique(owner[symbols < 0]).tolist():
            out[k] = tuple(chain.from_iterable(
                (i,) if i >= 0 else [self.byte_ids[b] for b in chr(-1 - i).encode()] for i in out[k]))
        return out

    def encode_word(self, word: str) -> tuple[int, ...]:
        """Piece ids of one word by the agenda of adjacent pairs."""
        pieces = self.pieces
        symbols: list[str | None] = list(word)
        n = len(symbols)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        agenda = []
        for i in range(n - 1):
            pair = symbols[i] + symbols[i + 1]
            if found := pieces.get(pair):
                agenda.append((found[0], i, i + 1, pair))
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or after[left] != right \
                    or len(symbols[left]) + len(symbols[right]) != len(pair):
                continue  # one side has been joined with another symbol meanwhile
            symbols[left], symbols[right] = pair, None
            after[left] = nxt = after[right]
            if nxt < n:
                before[nxt] = left
                joined = pair + symbols[nxt]
                if found := pieces.get(joined):
                    heapq.heappush(agenda, (found[0], left, nxt, joined))
            if (prev := before[left]) >= 0:
                joined = symbols[prev] + pair
                if found := pieces.get(joined):
                    heapq.heappush(agenda, (found[0], prev, left, joined))
        out: list[int] = []
        for symbol in symbols:
            if symbol is None:
                continue
            if found := pieces.get(symbol):
                out.append(found[1])
            else:
                out.extend(self.byte_ids[b] for b in symbol.encode())
        return tuple(out)

    def _forget(self) -> None:
        """Remembered words: sorted fingerprints, and where the ids of each lie in one long array."""
        self.known, self.ids = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int32)
        self.begins, self.sizes = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)

    def _encode_new(self, words: list[str]) -> list[tuple[int, ...]]:
        """Encode words and hold them against the library, each on a line of its own."""
        short = [w for w in words if len(w) <= LONG_WORD]
        encoded = iter(self.encode_words(short) if short else [])
        new = [next(encoded) if len(w) <= LONG_WORD else self.encode_word(w) for w in words]
        end = self.byte_ids[10]
        for at in range(0, len(words), CHECKED_TOGETHER):
            listed = [(w, ids) for w, ids in zip(words[at:at + CHECKED_TOGETHER], new[at:]) if w != "\n"]
            own = list(chain.from_iterable([(*ids, end) for _, ids in listed]))
            lines = "\n".join([w for w, _ in listed]).replace(MARK, " ")
            if listed and self.library.encode(f"\n{lines}\n")[2:] != own:
                wrong = [w for w, ids in listed if self.library.encode("\n" + w.replace(MARK, " "))[2:] != list(ids)]
                raise RuntimeError(f"encoding differs from the sentencepiece library for {wrong[:5]!r}")
        return new

    def _find(self, hashes: np.ndarray, first: np.ndarray, ends: np.ndarray, data: bytes) -> np.ndarray:
        """Places of the words with these sorted fingerprints in the memory; new words are learned."""
        at = np.searchsorted(self.known, hashes)
        new = np.ones(len(hashes), dtype=bool)
        inner = at < len(self.known)
        new[inner] = self.known[at[inner]] != hashes[inner]
        if not new.any():
            return at
        if len(self.known) and len(self.known) + new.sum() > REMEMBERED_WORDS:
            self._forget()
            return self._find(hashes, first, ends, data)
        words = [data[i:j].decode().replace(" ", MARK) for i, j in zip(first[new].tolist(), ends[new].tolist())]
        encoded = self._encode_new(words)
        sizes = np.fromiter(map(len, encoded), dtype=np.int64, count=len(encoded))
        begins = len(self.ids) + np.cumsum(sizes) - sizes
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(encoded), dtype=np.int32, count=sizes.sum())])
        self.begins, self.sizes = np.insert(self.begins, at[new], begins), np.insert(self.sizes, at[new], sizes)
        self.known = np.insert(self.known, at[new], hashes[new])
        return np.searchsorted(self.known, hashes)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Ids of each text, without begin or end ids."""
        parts = [self.library.normalize(t).replace(MARK, " ").encode() if t else b"" for t in texts]
        joined = b"".join(parts)
        if not joined:
            return [[] for _ in texts]
        data = np.frombuffer(joined, dtype=np.uint8)
        edges = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        # A word starts with the spaces before it. Line feeds and tabs stand alone: no longer piece holds one.
        space, alone = data == 0x20, (data == 0x0A) | (data == 0x09)
        begins = alone | space
        begins[1:] = alone[1:] | alone[:-1] | (space[1:] & ~space[:-1])
        begins[edges[:-1][edges[:-1] < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes, first, word = np.unique(hash_runs(data, starts, ends, False), return_index=True, return_inverse=True)
        at = self._find(hashes, starts[first], ends[first], joined)[word]
        sizes = self.sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.ids[np.arange(total[-1]) + np.repeat(self.begins[at] - total[:-1], sizes)].tolist()
        bounds = total[np.searchsorted(starts, edges)].tolist()
        return [flat[i:j] for i, j in zip(bounds, bounds[1:])]

    def decode(self, ids: list[list[int]]) -> list[str]:
        return self.library.decode(ids, num_threads=1)


@lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def round_trip(docs: DataFrame, model_file: str, text: str = "text", keep_texts: bool = False) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Adds ``n_tokens``, ``ids_sha256`` (of the decimal ids joined by commas) and
    ``decoded_sha256`` to the other columns of ``docs``; with ``keep_texts`` the
    ids and the decoded text themselves, as ``ids`` and ``decoded``. A NULL text
    counts as empty and has no ids. Rows are kept one for one; columns of these
    names that ``docs`` already has are replaced.
    """
    with open(model_file, "rb") as fh:
        model = fh.read()
    added = "ids array<int>, decoded string" if keep_texts else "n_tokens long, ids_sha256 string, decoded_sha256 string"
    names = [part.split()[0] for part in added.split(", ")]
    source = docs.drop(*(n for n in names if n != text))
    carried = [c for c in source.columns if c != text]
    source = source.select(F.struct(*carried).alias("carried"), F.coalesce(F.col(text), F.lit("")).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model)
        for batch in batches:
            for texts in slices(batch.column(1), TOGETHER):
                part = batch.slice(texts.row, len(texts))
                ids = codec.encode(part.column(1).to_pylist())
                decoded = codec.decode(ids)
                if keep_texts:
                    columns = [pa.array(ids, pa.list_(pa.int32())), pa.array(decoded, pa.string())]
                else:
                    sha, listed = hashlib.sha256, codec.names
                    columns = [
                        pa.array([len(i) for i in ids], pa.int64()),
                        pa.array([sha(",".join([listed[k] for k in i]).encode()).hexdigest() for i in ids]),
                        pa.array([sha(d.encode()).hexdigest() for d in decoded]),
                    ]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["carried", *names])

    kept = source.schema["carried"].dataType.simpleString()
    return source.mapInArrow(run, f"carried {kept}, {added}").select("carried.*", *names)
