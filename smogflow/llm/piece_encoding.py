"""Encoding texts as SentencePiece BPE ids, and ids back to text.

Byte-pair encoding merges, again and again, the adjacent pair of symbols with
the best rank, the leftmost of equals. No piece reaches over the start of a
word, so words are encoded by themselves, each distinct one once per process,
and all new words of a batch together: their symbols lie in one flat array,
and each round finds every word's best rank, merges its leftmost pairs of that
rank, and closes the gaps, until no word has a pair left.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smogflow.llm.common import map_texts
from smogflow.sources.tables import read_table

SPACE = "▁"  # stands for a blank in pieces
WORDS = re.compile(f"{SPACE}*[^{SPACE}\n\t]+|{SPACE}+|[\n\t]")
NO_RANK = np.iinfo(np.int32).max
CHARACTERS_REMEMBERED = 2_000_000
TEXTS_AT_ONCE = 100

# A byte that is no part of valid UTF-8 becomes one replacement character, each for itself.
codecs.register_error("each_byte", lambda e: ("�" * (e.end - e.start), e.end))


class PieceModel:
    """The pieces of a BPE model with byte fallback, blank prefix and no normalisation."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        raw = {i for i in ids if model.is_byte(i)}
        pieces = {model.id_to_piece(i): i for i in ids if i not in special and i not in raw}
        if (len(raw) != 256 or model.normalize("ﬁ  x ") != f"{SPACE}ﬁ{SPACE * 2}x{SPACE}"
                or any(len(p) > 1 and WORDS.fullmatch(p) is None for p in pieces)):
            raise ValueError(f"{path} is no BPE model with byte fallback, blank prefix and no normalisation")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int64)
        self.single = np.full(0x110000, -1, np.int64)
        self.single[[ord(p) for p in pieces if len(p) == 1]] = [i for p, i in pieces.items() if len(p) == 1]
        self.stride = len(ids)
        score = {i: model.get_score(i) for i in pieces.values()}
        rank_of = {s: r for r, s in enumerate(sorted(set(score.values()), reverse=True))}
        pairs = {pieces[p[:k]] * self.stride + pieces[p[k:]]: i for p, i in pieces.items()
                 for k in range(1, len(p)) if p[:k] in pieces and p[k:] in pieces}
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.ranks = np.array([rank_of[score[i]] for i in self.merged.tolist()], np.int32)
        self.neighbours = np.unique([self.single[ord(a)] * self.stride + self.single[ord(b)]
                                     for p in pieces for a, b in zip(p, p[1:])])
        self.texts = [b"" if i in special else model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for byte, i in enumerate(self.byte_ids.tolist()):
            self.texts[i] = bytes([byte])
        for i in special - {i for i in ids if model.is_control(i)}:
            self.texts[i] = " ⁇ ".encode()
        self.blank_first = {i for p, i in pieces.items() if p.startswith(SPACE)}
        self.control = {i for i in ids if model.is_control(i)}
        self.known: dict[str, bytes] = {}
        self.remembered = 0

    def pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair of symbols; NO_RANK where they don't merge."""
        keys = left * self.stride + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK), self.merged[at]

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The words' characters as ids, unknown ones as the ids of their bytes, and each one's word."""
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        word = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
        symbol = self.single[codes]
        unknown = symbol < 0
        if unknown.any():
            width = np.where(unknown, 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF), 1)
            symbol, word, unknown = (np.repeat(x, width) for x in (symbol, word, unknown))
            spelt = codes[self.single[codes] < 0].astype("<u4").tobytes().decode("utf-32-le").encode()
            symbol[unknown] = self.byte_ids[np.frombuffer(spelt, np.uint8)]
        return symbol, word

    def merge(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of every word until no pair is left; returns the ids and each one's word."""
        place = np.arange(len(symbol))
        # Characters that no piece holds side by side never merge, so words fall apart there.
        head = np.ones(len(symbol), bool)
        head[1:] = (word[1:] != word[:-1]) | ~np.isin(symbol[:-1] * self.stride + symbol[1:], self.neighbours)
        rank, piece = np.full(len(symbol), NO_RANK, np.int32), np.zeros(len(symbol), np.int64)
        self.rate(symbol, head, rank, piece, np.arange(len(symbol)))
        done = []
        while len(symbol):
            heads = np.flatnonzero(head)
            sizes = np.diff(np.append(heads, len(symbol)))
            best = np.minimum.reduceat(rank, heads)
            if (best == NO_RANK).any():
                rest = np.repeat(best != NO_RANK, sizes)
                done.append((place[~rest], symbol[~rest]))
                place, symbol, head, rank, piece = (x[rest] for x in (place, symbol, head, rank, piece))
                sizes, best = sizes[best != NO_RANK], best[best != NO_RANK]
                if not len(symbol):
                    break
            part = np.repeat(np.arange(len(sizes)), sizes)
            at = self.leftmost(np.flatnonzero(rank == best[part]), symbol, head, piece, part, best)
            symbol[at] = piece[at]
            stays = np.ones(len(symbol), bool)
            stays[at + 1] = False
            place, symbol, head, rank, piece = (x[stays] for x in (place, symbol, head, rank, piece))
            at = at - np.arange(len(at))
            self.rate(symbol, head, rank, piece, np.concatenate([at, at[~head[at]] - 1]))
        places, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(places)
        return ids[order], word[places[order]]

    def rate(self, symbol, head, rank, piece, at) -> None:
        """Set rank and piece of the pairs that begin ``at``; a word's last symbol begins none."""
        inner = at[at + 1 < len(symbol)]
        inner = inner[~head[inner + 1]]
        rank[at] = NO_RANK
        rank[inner], piece[inner] = self.pairs(symbol[inner], symbol[inner + 1])

    def leftmost(self, at, symbol, head, piece, part, best) -> np.ndarray:
        """Of the pairs ``at`` with their word's best rank, those that merge before any other pair does.

        In a row of overlapping pairs every second one is out. Where a merge
        makes a pair of the same or a better rank, that pair is next, so the
        word's later merges wait.
        """
        order = np.arange(len(at))
        starts = np.append(True, np.diff(at) != 1)
        at = at[(order - np.maximum.accumulate(np.where(starts, order, 0))) % 2 == 0]
        made, own = piece[at], part[at]
        before = np.append(False, (np.diff(at) == 2) & (own[1:] == own[:-1]))
        left = np.where(before, np.append(0, made[:-1]), symbol[at - 1])
        ranks = np.where(head[at], NO_RANK, self.pairs(left, made)[0])
        after = np.minimum(at + 2, len(symbol) - 1)
        inside = (at + 2 < len(symbol)) & (part[after] == own)
        ranks = np.minimum(ranks, np.where(inside, self.pairs(made, symbol[after])[0], NO_RANK))
        stops = ranks <= best[own]
        earlier = np.cumsum(stops) - stops
        first = np.append(True, own[1:] != own[:-1])
        return at[earlier == np.maximum.accumulate(np.where(first, earlier, 0))]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, begin and end included, as little-endian unsigned 32-bit integers."""
        return [ids for i in range(0, len(texts), TEXTS_AT_ONCE) for ids in self.encode_some(texts[i:i + TEXTS_AT_ONCE])]

    def encode_some(self, texts: list[str]) -> list[bytes]:
        split = [WORDS.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.remembered > CHARACTERS_REMEMBERED:
            self.known, self.remembered = {}, 0
        new = [w for w in set().union(*split) if w not in self.known]
        if new:
            ids, word = self.merge(*self.symbols(new))
            data = ids.astype("<u4").tobytes()
            ends = (4 * np.cumsum(np.bincount(word, minlength=len(new)))).tolist()
            self.known.update(zip(new, map(lambda a, b: data[a:b], [0, *ends], ends)))
            self.remembered += sum(map(len, new))
        begin, end = (i.to_bytes(4, "little") for i in (self.begin, self.end))
        return [b"".join([begin, *map(self.known.__getitem__, words), end]) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of little-endian ids, without the blank that encoding puts before it."""
        numbers = np.frombuffer(ids, "<u4").tolist()
        text = b"".join(map(self.texts.__getitem__, numbers)).decode("utf-8", "each_byte")
        first = next((i for i in numbers if i not in self.control), None)
        return text[1:] if first in self.blank_first else text


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    return PieceModel(path)


def encode_texts(docs: DataFrame, model: str, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` and ``ids`` of every row's ``text``: its token ids as little-endian 32-bit integers.

    ``model`` is a file that every executor has under the same path. Null and
    empty texts have only the begin and end ids. Texts are encoded whole,
    whatever their length; repeated rows come back as given.
    """
    return map_texts(docs, list(keep), "text", lambda texts: [(i,) for i in piece_model(model).encode(texts)], "ids binary")


def decode_ids(rows: DataFrame, model: str) -> DataFrame:
    """``rows`` with the text that their ``ids`` stand for in the further column ``decoded``; null ids give an empty text."""
    schema = rows.select("*", F.lit("").alias("decoded")).schema

    def decoded(parts):
        import pyarrow as pa

        for part in parts:
            texts = [piece_model(model).decode(i or b"") for i in part.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], names=schema.names)

    return rows.mapInArrow(decoded, schema)


def run_piece_encoding(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests stand for the ids and the decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rows = decode_ids(encode_texts(read_table(spark, root, "documents"), model), model)
    return rows.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
