"""SentencePiece BPE encoding that keeps every piece's place in the original text, and decoding."""

from __future__ import annotations

import heapq
import re
import struct
from array import array
from collections.abc import Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from replenix.llm import texts

#: Stands for a space inside pieces.
SPACE = "▁"

#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

#: Characters up to which looking at all neighbours for each merge is faster than keeping a queue of them.
SHORT_WORD = 64
#: Score of neighbours that form no piece.
NO_PIECE = float("-inf")

#: Distinct words that a task remembers with their ids.
KNOWN_WORDS = 500_000

SCHEMA = "doc_id bigint, pieces array<struct<id: int, start: bigint, end: bigint>>, decoded string"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
        else:
            size = {1: 8, 5: 4}.get(key & 7) or number()
            yield key >> 3, message[at : at + size]
            at += size


class CharacterMap:
    """Replacements of character sequences, compiled into a trie of bytes.

    The file holds the size of the trie, its 32-bit units, and the replacements
    with a zero byte after each. A unit has the byte that leads to it, where
    its children lie, and whether a value belongs to the sequence up to it:
    the place of its replacement.
    """

    def __init__(self, compiled: bytes) -> None:
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4).tolist() if size else []
        self.replacements = compiled[4 + size :]

    @staticmethod
    def _children(unit: int) -> int:
        return (unit >> 10) << ((unit & 0x200) >> 6)

    def longest(self, data: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest sequence in the map that begins at `start`."""
        found, node = None, self._children(self.units[0]) if self.units else 0
        for at in range(start, len(data) if self.units else start):
            node ^= data[at]
            unit = self.units[node]
            if unit & 0x800000FF != data[at]:
                break
            node ^= self._children(unit)
            if unit & 0x100:
                place = self.units[node] & 0x7FFFFFFF
                found = at + 1 - start, self.replacements[place : self.replacements.index(0, place)]
        return found


class PieceModel:
    """Pieces with their scores, and the rules of normalisation, of a BPE .model file."""

    def __init__(self, file: bytes) -> None:
        self.pieces: list[str] = []
        self.kinds: list[int] = []
        self.scores: dict[str, float] = {}
        rules: dict[int, int | bytes] = {}
        for field, value in _fields(file):
            if field == 1:
                piece = dict(_fields(value))
                text, kind = piece[1].decode(), piece.get(3, NORMAL)
                if kind in (USER_DEFINED, UNUSED):
                    raise ValueError("models with user-defined or unused pieces are not supported")
                if kind == NORMAL:
                    self.scores[text] = struct.unpack("<f", piece.get(2, bytes(4)))[0]
                self.pieces.append(text)
                self.kinds.append(kind)
            elif field == 2 and dict(_fields(value)).get(3, 1) != 2:
                raise ValueError("the model isn't of type BPE")
            elif field == 3:
                rules |= dict(_fields(value))
        self.map = CharacterMap(rules.get(2, b""))
        self.prefixed, self.trimmed = bool(rules.get(3, 1)), bool(rules.get(4, 1))
        if not rules.get(5, 1):
            raise ValueError("models that keep spaces as they are aren't supported")
        self.ids = {p: i for i, (p, k) in enumerate(zip(self.pieces, self.kinds, strict=True)) if k == NORMAL}
        self.plain = [p.replace(SPACE, " ") if k == NORMAL else None for p, k in zip(self.pieces, self.kinds, strict=True)]
        self.unknown = self.kinds.index(UNKNOWN)
        self.bytes = [i for i, k in enumerate(self.kinds) if k == BYTE]
        # Letters that never stand together with others in a piece are words of their own, and so is all up to a
        # space, unless a piece has a space after another letter.
        joined = {c for p in self.ids if len(p) > 1 for c in p} - {SPACE}
        inside = any(a != SPACE and b == SPACE for p in self.ids for a, b in pairwise(p))
        letters = "".join(map(re.escape, sorted(joined))) or SPACE
        self.words = re.compile("(?s:.+)" if inside else f"{SPACE}*[{letters}]+|{SPACE}+|(?s:.)")

    def normalised(self, text: str) -> tuple[str, list[int]]:
        """The text that is encoded, and the byte of the original at which each of its characters begins.

        The longest sequence that the map knows is replaced, and all other
        characters stay. The list's last entry is the end of the last one.
        """
        data, out, places, at, spaced = text.encode(), [], [], 0, self.trimmed
        while at < len(data):
            size = 1 if data[at] < 128 else 2 if data[at] < 224 else 3 if data[at] < 240 else 4
            size, new = self.map.longest(data, at) or (size, data[at : at + size])
            characters = new.decode()
            if self.trimmed:  # no space at the start, nor after another
                characters = characters.lstrip(" ") if spaced else characters
                spaced = characters.endswith(" ") if characters else spaced
            out += characters.replace(" ", SPACE)
            places += [at] * len(characters)
            at += size
        places.append(len(data))
        while self.trimmed and out and out[-1] == SPACE:
            out.pop()
            places.pop()
        if self.prefixed and out:
            out.insert(0, SPACE)
            places.insert(0, places[0])
        return "".join(out), places

    def located(self, text: str) -> tuple[str, np.ndarray]:
        """normalised(), for all characters at once where the model only marks spaces."""
        if self.map.units or self.trimmed:
            normal, places = self.normalised(text)
            return normal, np.array(places)
        data = np.frombuffer(text.encode(), np.uint8)
        prefix = int(self.prefixed and text != "")
        places = np.concatenate((np.zeros(prefix, np.int64), np.flatnonzero(data & 0xC0 != 0x80), [len(data)]))
        return SPACE * prefix + text.replace(" ", SPACE), places

    def normalised_text(self, text: str) -> str:
        """The text that is encoded."""
        return self.located(text)[0]

    def merged(self, word: str) -> list[str]:
        """Pieces of a word: the neighbours that form the piece of the highest score merge first, then those further left."""
        if len(word) > SHORT_WORD:
            return self._merged_by_queue(word)
        parts, score = list(word), self.scores.get
        found = [score(a + b, NO_PIECE) for a, b in pairwise(parts)]
        while found and (best := max(found)) > NO_PIECE:
            at = found.index(best)
            parts[at] += parts.pop(at + 1)
            del found[at]
            if at < len(found):
                found[at] = score(parts[at] + parts[at + 1], NO_PIECE)
            if at:
                found[at - 1] = score(parts[at - 1] + parts[at], NO_PIECE)
        return parts

    def _merged_by_queue(self, word: str) -> list[str]:
        """merged() for long words: a queue finds the next merge without a look at all neighbours."""
        parts, end = list(word), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))

        def pair(left: int) -> list[tuple[float, int, int, int]]:
            """The merge of a part with the next one, if there's a piece for it."""
            if left < 0 or after[left] == end:
                return []
            score = self.scores.get(parts[left] + parts[after[left]])
            return [] if score is None else [(-score, left, len(parts[left]), len(parts[after[left]]))]

        queue = [entry for left in range(end - 1) for entry in pair(left)]
        heapq.heapify(queue)
        while queue:
            _, left, *sizes = heapq.heappop(queue)
            right = after[left]
            # Either part may have merged with another since; merged parts are left empty.
            if right == end or [len(parts[left]), len(parts[right])] != sizes:
                continue
            parts[left], parts[right] = parts[left] + parts[right], ""
            after[left] = after[right]
            if after[left] < end:
                before[after[left]] = left
            for entry in pair(left) + pair(before[left]):
                heapq.heappush(queue, entry)
        return [p for p in parts if p]

    def encoded(self, word: str) -> list[tuple[int, int]]:
        """Ids of a word, each with the number of characters that end with it.

        A character without a piece becomes one piece for each of its bytes,
        and ends with the last of them.
        """
        out = []
        for piece in self.merged(word):
            known = self.ids.get(piece)
            if known is not None:
                out.append((known, len(piece)))
            elif self.bytes:
                ids = [self.bytes[b] for b in piece.encode()]
                out += [(i, 0) for i in ids[:-1]] + [(ids[-1], 1)]
            else:
                out.append((self.unknown, len(piece)))
        return out

    def encode(self, text: str) -> list[tuple[int, int, int]]:
        """Id of every piece, and from which to which byte of the original text it goes."""
        normal, places = self.normalised(text)
        out, at = [], 0
        for word in self.words.findall(normal):
            for piece, size in self.encoded(word):
                # The bytes of one character share its place.
                out.append((piece, places[at], places[at + max(size, 1)]))
                at += size
        return out

    def decode(self, ids: Sequence[int], continued: bool = False) -> str:
        """Text of the ids. Bytes that aren't valid together become one replacement character each.

        Encoding adds a space before the first word, which is left out again
        unless the ids are `continued` from earlier ones.
        """
        if continued:
            plain = [self.plain[i] for i in ids]
            if None not in plain:
                return "".join(plain)
        out, waiting, led = [], bytearray(), continued or not (self.prefixed or self.trimmed)

        def characters() -> str:
            found, at = [], 0
            while at < len(waiting):
                for size in (1, 2, 3, 4):
                    try:
                        found.append(waiting[at : at + size].decode())
                        break
                    except UnicodeDecodeError:
                        continue
                else:
                    found.append("�")
                    size = 1
                at += size
            waiting.clear()
            return "".join(found)

        for i in ids:
            kind, piece = self.kinds[i], self.pieces[i]
            if kind == BYTE:
                waiting.append(int(piece[3:5], 16))
                continue
            if waiting:
                out.append(characters())
                led = True
            if kind == UNKNOWN:
                piece = " ⁇ "
            elif kind == CONTROL:
                continue
            elif not led and piece.startswith(SPACE):
                piece = piece[1:]
                led = not self.trimmed
            out.append(piece.replace(SPACE, " "))
            led = led or bool(piece)
        return "".join([*out, characters()])


def encode(documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Columns doc_id, pieces and decoded: the pieces of each document, and the text that their ids decode to.

    `model` is the path of a SentencePiece model of type BPE. A piece has its id
    and its first and end byte in the original text. Null counts as empty text.
    Repeated rows and null ids are kept; other columns are ignored.
    """
    definition = Path(model).read_bytes()

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces, known = PieceModel(definition), {}

        def learned(word: str) -> tuple[bytes, bytes, str]:
            """Ids and numbers of characters, both as 32-bit integers, and what the ids decode to within a text."""
            ids, sizes = zip(*pieces.encoded(word), strict=True)
            known[word] = found = array("i", ids).tobytes(), array("i", sizes).tobytes(), pieces.decode(ids, continued=True)
            return found

        for block in texts.blocks(batches):
            all_ids, starts, ends, counts, decoded = [], [], [], [0], []
            for text in block.column("text").to_pylist():
                normal, places = pieces.located(text or "")
                words = [known.get(w) or learned(w) for w in pieces.words.findall(normal)]
                ids = np.frombuffer(b"".join([w[0] for w in words]), np.int32)
                sizes = np.frombuffer(b"".join([w[1] for w in words]), np.int32)
                # the bytes of one character share its place
                first = np.cumsum(sizes) - sizes
                all_ids.append(ids)
                starts.append(places[first])
                ends.append(places[first + np.maximum(sizes, 1)])
                counts.append(len(ids))
                lead = [pieces.decode(np.frombuffer(words[0][0], np.int32).tolist())] if words else []
                decoded.append("".join(lead + [w[2] for w in words[1:]]))
                if len(known) >= KNOWN_WORDS:
                    known.clear()
            fields = [pa.array(np.concatenate(x)) for x in (all_ids, starts, ends)]
            found = pa.StructArray.from_arrays(fields, ["id", "start", "end"])
            lists = pa.ListArray.from_arrays(pa.array(np.cumsum(counts).astype(np.int32)), found)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), lists, pa.array(decoded, pa.string())], ["doc_id", "pieces", "decoded"]
            )

    rows = texts.column_names(documents, doc_id=id_column, text=text_column)
    return rows.mapInArrow(encoded, SCHEMA)


def encode_and_decode(
    documents: DataFrame, model: str, id_column: str = "doc_id", text_column: str = "text", with_pieces: bool = False
) -> DataFrame:
    """One row per document: number of ids, digest of the ids, and digest of the text they decode to.

    All follow from the pieces that encode() finds. ids_sha256 is that of the
    decimal ids with commas between them. `with_pieces` adds the pieces.
    """
    ids = F.array_join(F.col("pieces.id").cast("array<string>"), ",")
    return encode(documents, model, id_column, text_column).select(
        "doc_id",
        F.size("pieces").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *["pieces"] * with_pieces,
    )
