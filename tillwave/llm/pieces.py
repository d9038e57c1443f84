"""Texts to SentencePiece ids and back, every piece with the bytes of the text it stands for.

A text is normalised first: at each position the longest entry of the model's compiled
character map is replaced, and the place each character came from is kept. The normalised text
falls apart before every run of blanks, as no piece of the vocabulary reaches across one, so
each distinct part is encoded once per slice of texts. Counting the characters of the pieces
then leads back, through the kept places, to spans of the original text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2 as model_format

from tillwave.llm.frames import map_texts
from tillwave.sources.tables import read_table

# The character that stands for a space in pieces.
BLANK = "▁"
MODEL_FILE = "piece_bpe_32k.model"


def read_character_map(compiled: bytes) -> dict[str, str]:
    """All replacements of a compiled character map.

    The map is the size of a double-array trie in bytes, the trie, and the replacements, each
    ended by a zero byte. A trie unit has its label in the low 8 bits, a leaf flag in bit 8 and
    the distance to its children above; a leaf's unit is the place of its replacement.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    trie, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]

    def children(units: np.ndarray, places: np.ndarray) -> np.ndarray:
        return places ^ ((units >> 10) << ((units & 512) >> 6))

    found, prefixes, places = {}, [b""], children(trie[:1], np.zeros(1, np.int64))
    labels = np.arange(1, 256)
    while prefixes:
        below = places[:, None] ^ labels
        units = trie[np.minimum(below, len(trie) - 1)]
        parent, label = np.nonzero((units & 0x800000FF) == labels)
        units, below = units[parent, label], below[parent, label]
        prefixes = [prefixes[p] + bytes([c + 1]) for p, c in zip(parent.tolist(), label.tolist())]
        places = children(units, below)
        for i in np.flatnonzero(units & 256).tolist():
            start = int(trie[places[i]] & 0x7FFFFFFF)
            found[prefixes[i].decode()] = texts[start:texts.index(b"\0", start)].decode()
    return found


class PieceEncoder:
    """Encodes texts with a SentencePiece model, given as the bytes of its file."""

    def __init__(self, model: bytes):
        form = model_format.ModelProto.FromString(model)
        self.rules = form.normalizer_spec
        if form.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("models that put blanks at the end of words are not supported")
        kinds = model_format.ModelProto.SentencePiece
        own = {p.piece: p.piece for p in form.pieces if p.type == kinds.USER_DEFINED}
        # Symbols the user defined stay as they are, whatever the map says.
        self.tables = [t for t in (own, read_character_map(self.rules.precompiled_charsmap)) if t]
        self.longest: dict[str, int] = {}
        for entry in (e for table in self.tables for e in table):
            self.longest[entry[0]] = max(len(entry), self.longest.get(entry[0], 0))
        self.first = re.compile("[" + "".join(map(re.escape, self.longest)) + "]") if self.longest else None

        whole = any(BLANK in p.piece.lstrip(BLANK) for p in form.pieces)
        self.parts = re.compile("(?s:.+)" if whole else f"{BLANK}+[^{BLANK}]*|[^{BLANK}]+")
        self.spells = form.trainer_spec.byte_fallback
        self.widths = np.array([1 if p.type == kinds.BYTE else len(p.piece) for p in form.pieces])
        # Bytes of a character but its first, named like <0x80>.
        self.continues = np.array([p.type == kinds.BYTE and 0x80 <= int(p.piece[3:-1], 16) < 0xC0 for p in form.pieces])
        self.unknown = next(i for i, p in enumerate(form.pieces) if p.type == kinds.UNKNOWN)
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # Takes normalised text, so its own normalisation is switched off.
        plain = model_format.ModelProto.FromString(model)
        plain.normalizer_spec.CopyFrom(model_format.NormalizerSpec(
            add_dummy_prefix=False, remove_extra_whitespaces=False, escape_whitespaces=False))
        self.merger = sentencepiece.SentencePieceProcessor(model_proto=plain.SerializeToString())

    def replacements(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Start, end and replacement of the longest entry at each position that has one."""
        at = 0
        while self.first and (found := self.first.search(text, at)):
            start = at = found.start()
            ends = range(min(len(text), start + self.longest[text[start]]), start, -1)
            hit = next(((e, t[text[start:e]]) for t in self.tables for e in ends if text[start:e] in t), None)
            at = hit[0] if hit else start + 1
            if hit:
                yield start, *hit

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each of its characters and its end the byte of
        ``text`` it came from."""
        starts = byte_starts(text)
        parts, places, at = [], [], 0
        for start, end, new in self.replacements(text):
            parts += [text[at:start], new]
            places += [np.arange(at, start), np.full(len(new), start)]
            at = end
        new = "".join([*parts, text[at:]])
        origin = starts[np.concatenate([*places, np.arange(at, len(text) + 1)])]
        if self.rules.remove_extra_whitespaces:
            kept = [i for m in re.finditer("[^ ]+ ?", new) for i in range(*m.span())]
            if kept and new[kept[-1]] == " ":
                kept.pop()
            end = origin[kept[-1] + 1] if kept else 0
            new, origin = "".join(new[i] for i in kept), np.append(origin[kept], end).astype(origin.dtype)
        if new and self.rules.add_dummy_prefix:
            new, origin = " " + new, np.concatenate([origin[:1], origin])
        return new.replace(" ", BLANK) if self.rules.escape_whitespaces else new, origin

    def merged(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids of normalised ``parts``, how many characters each stands for, and how many
        ids each part has. Of the bytes that spell one character the last one stands for it."""
        found = self.merger.encode(parts, num_threads=1) if parts else []
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids = np.fromiter((i for part in found for i in part), np.int32, lengths.sum())
        widths = self.widths[ids]
        widths[:-1][self.continues[ids[1:]]] = 0
        if not self.spells:
            for i in np.flatnonzero(np.add.reduceat(ids == self.unknown, np.cumsum(lengths) - lengths)):
                end = lengths[:i + 1].sum()
                widths[end - lengths[i]:end] = [len(p) for p in self.merger.encode(parts[i], out_type=str)]
        return ids, widths, lengths

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids per text, and the bounds of their pieces: piece ``i`` stands for the bytes
        ``bounds[i]`` to ``bounds[i + 1]``."""
        places: dict[str, int] = {}
        split, origins = [], []
        for text in texts:
            new, origin = self.normalise(text)
            split.append(np.array([places.setdefault(p, len(places)) for p in self.parts.findall(new)], np.int64))
            origins.append(origin)
        ids, widths, lengths = self.merged(list(places))
        starts = np.cumsum(lengths) - lengths
        all_ids, bounds = [], []
        for parts, origin in zip(split, origins):
            count = lengths[parts]
            taken = np.repeat(starts[parts] - np.cumsum(count) + count, count) + np.arange(count.sum())
            all_ids.append(ids[taken])
            bounds.append(origin[np.concatenate([[0], np.cumsum(widths[taken])])])
        return all_ids, bounds

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.processor.decode([i.tolist() for i in ids], num_threads=1) if ids else []


def byte_starts(text: str) -> np.ndarray:
    """The UTF-8 byte at which each character of ``text`` starts, and the text's length."""
    if text.isascii():
        return np.arange(len(text) + 1, dtype=np.int32)
    points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
    return np.concatenate([[0], np.cumsum(widths)]).astype(np.int32)


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """Replace ``text`` by ``piece_ids``, ``piece_bounds`` and ``decoded_text``.

    Piece ``i`` stands for the bytes ``piece_bounds[i]`` to ``piece_bounds[i + 1]`` of the text
    in UTF-8. ``decoded_text`` is what the ids alone give back. A null or empty text has no ids.
    """
    encoders: list[PieceEncoder] = []

    def run(texts: list[str]) -> dict[str, object]:
        if not encoders:
            encoders.append(PieceEncoder(model))
        ids, bounds = encoders[0].encode(texts)
        return {"piece_ids": ids, "piece_bounds": bounds, "decoded_text": encoders[0].decode(ids)}

    return map_texts(docs, "text", "piece_ids array<int>, piece_bounds array<int>, decoded_text string", run)


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text they decode to: ``doc_id``, ``n_tokens``,
    ``ids_sha256``, ``decoded_sha256`` and ``n_bytes`` (what the pieces' spans cover).

    ``tokenizers`` is the folder of the model file, by default the one TOKENIZER_DIR names. It is
    read once, here, and handed to the tasks.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        model = file.read()
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), model)
    return encoded.select(
        "doc_id", F.size("piece_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
        F.element_at("piece_bounds", -1).cast("long").alias("n_bytes"))
