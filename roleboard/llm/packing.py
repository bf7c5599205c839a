"""Packing tokenised examples into training sequences of fixed length.

An example takes room in three ways at once: its tokens, one attention segment,
and its loss-bearing tokens (all but the prompt). A sequence has a limit on each.
Method: vector bin packing. The next piece of a sequence is the one whose needs
have the largest dot product with the room that is left. When no whole piece
fits, the longest one is cut to fill the rest, so only the last sequence of a
partition is padded.

Every partition packs its own examples as they stream by, so no text is shuffled
and memory does not follow the partition's size. The same partition always gives
the same sequences, also when a lost task runs again.

A null text counts as empty; an empty text still has its closing id.
"""

from __future__ import annotations

import os
import string
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roleboard.llm.words import bound_batches, release_memory, slices
from roleboard.sources.tables import read_table

LENGTH = 2048
#: Most segments in a sequence: attention masks of trainers have a fixed number of places.
SEGMENTS = 256
END_ID = 1
#: Words whose ids a worker keeps.
CACHED_WORDS = 1_000_000
#: Text that is tokenised at a time: the arrays of its ids take many times as much memory.
STEP_BYTES = 2 << 20
_ENDING = string.punctuation


class WordIds:
    """Ids of white-space separated words by a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words one after the other, so
    each different word is tokenised once and looked up afterwards.
    """

    _open: dict[str, WordIds] = {}

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        size = self.tokenizer.get_vocab_size()
        self.last = np.array([(self.tokenizer.id_to_token(i) or "").endswith("</w>") for i in range(size)])
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.most = CACHED_WORDS
        a_z = string.ascii_lowercase
        normal, split = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
        #: Whether words of a-z reach the model as they are.
        self.plain = (normal is None or normal.normalize_str(a_z) == a_z) and (
            split is not None and split.pre_tokenize_str(a_z) == [(a_z, (0, len(a_z)))])

    @classmethod
    def open(cls, path: str) -> WordIds:
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def _learn_letters(self, words: list[str]) -> None:
        """Words of letters only are one unit each, so many can go as one text and be cut at unit ends.

        Those of a-z go to the model at once where the steps before it leave them alone.
        """
        if self.plain:
            tokenize = self.tokenizer.model.tokenize
            self.known.update((w, array("I", [t.id for t in tokenize(w)]).tobytes()) for w in words if w.isascii())
            words = [w for w in words if not w.isascii()]
        groups = [words[i : i + 256] for i in range(0, len(words), 256)]
        for group, ids in zip(groups, self._encode([" ".join(g) for g in groups]), strict=True):
            cut = np.flatnonzero(self.last[np.frombuffer(ids, "<u4")]) + 1
            if len(cut) == len(group):
                self.known.update((w, ids[4 * a : 4 * b]) for w, a, b in zip(group, [0, *cut[:-1]], cut, strict=True))
            else:
                self.known.update(zip(group, self._encode(group), strict=True))

    def _new(self, words: Iterable[str]) -> list[str]:
        """The words that have to be learned; those of the older table move to the recent one."""
        known, older, new = self.known, self.older, []
        for w in words:
            if w not in known:
                if w in older:
                    known[w] = older[w]
                else:
                    new.append(w)
        return new

    def forget(self) -> None:
        self.known, self.older = {}, {}

    def of(self, words: list[str]) -> list[bytes]:
        if len(self.known) > self.most // 2:
            # Words that are still in use come back from the older table, the others go with it.
            self.known, self.older = {}, self.known
        known = self.known
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        letters, split, other = set(), [], []
        for w in self._new(map(words.__getitem__, missing)):
            stem = w.rstrip(_ENDING)
            end = w[len(stem) :]
            stem = stem.lower() if stem.isascii() else stem
            if stem.isalpha():
                letters.add(stem)
                split.append((w, stem, end))
            else:
                other.append(w)
        self._learn_letters(self._new(letters))
        other += self._new({end for _, _, end in split if end})
        known.update(zip(other, self._encode(other), strict=True))
        known.update((w, known[stem] + known[end] if end else known[stem]) for w, stem, end in split)
        for i in missing:
            found[i] = known[words[i]]
        return found

    def of_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, each closed by END_ID, and where each text's begin."""
        parts = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = parts.flatten().dictionary_encode()
        ids = self.of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        first = parts.offsets.to_numpy() - parts.offsets[0].as_py()
        # The closing id is one more word at the end of each text. Arrow then lays the ids of all words in a row.
        which = np.insert(words.indices.to_numpy(), first[1:], len(ids))
        row = pa.array([*ids, np.array([END_ID], "<u4").tobytes()], pa.large_binary()).take(pa.array(which))
        _, ends, flat = row.buffers()
        at = np.frombuffer(ends, np.int64)[first + np.arange(len(first))] // 4
        return np.frombuffer(flat, "<u4", count=at[-1]), at


class Packer:
    """Turns pieces [doc, start, length, prompt left] into sequences.

    Pieces with equal needs are kept together, so that a choice looks at each need once, however many pieces have it.
    """

    def __init__(self, length: int, segments: int, loss: int):
        self.limit = np.array([length, segments, loss], dtype=np.float64)
        self.needs, self.counts = np.zeros((0, 3)), np.zeros(0, dtype=np.int64)
        self.pieces: list[list[list[int]]] = []
        self.kinds: dict[tuple[int, int], int] = {}

    def docs(self) -> set[int]:
        """The documents of the pieces that are left."""
        return {piece[0] for alike in self.pieces for piece in alike}

    def _put(self, pieces: list[list[int]]) -> None:
        new, put = [], []
        for piece in pieces:
            need = piece[2], max(0, piece[2] - piece[3])
            if need not in self.kinds:
                self.kinds[need] = len(self.pieces)
                self.pieces.append([])
                new.append([need[0], 1, need[1]])
            put.append(self.kinds[need])
            self.pieces[put[-1]].append(piece)
        if new:
            self.needs = np.concatenate([self.needs, np.array(new, dtype=np.float64)])
            self.counts = np.concatenate([self.counts, np.zeros(len(new), dtype=np.int64)])
        np.add.at(self.counts, put, 1)

    def add(self, pieces: np.ndarray, last: bool) -> Iterator[np.ndarray]:
        """Sequences of pieces; what cannot fill one stays for the next call unless it is the last."""
        left = [piece for alike in self.pieces for piece in alike]
        self.needs, self.counts, self.pieces, self.kinds = np.zeros((0, 3)), np.zeros(0, dtype=np.int64), [], {}
        self._put(left + pieces.tolist())
        while self.counts.any() and (last or self.counts @ self.needs[:, 0] >= 2 * self.limit[0]):
            room, chosen = self.limit.copy(), []
            while room[0] > 0 and room[1] > 0 and self.counts.any():
                there = self.counts > 0
                fits = there & (self.needs <= room).all(axis=1)
                if fits.any():
                    k = int(np.where(fits, (self.needs / self.limit) @ (room / self.limit), -1).argmax())
                    need = self.needs[k]
                    # Half of the equal pieces that would fit go in before the others are looked at again.
                    n = min(int(self.counts[k]), max(1, int((room[need > 0] / need[need > 0]).min()) // 2))
                    chosen += self.pieces[k][-n:]
                    del self.pieces[k][-n:]
                    self.counts[k] -= n
                    room -= n * need
                    continue
                k = int(np.where(there, self.needs[:, 0], -1).argmax())
                doc, start, size, prompt = self.pieces[k][-1]
                cut = int(min(room[0], size, prompt + room[2]))
                if cut <= 0:
                    break
                self.pieces[k].pop()
                self.counts[k] -= 1
                chosen.append([doc, start, cut, min(prompt, cut)])
                room -= [cut, 1, max(0, cut - prompt)]
                if size > cut:
                    self._put([[doc, start + cut, size - cut, max(0, prompt - cut)]])
            yield np.array(chosen)


_SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack(examples: DataFrame, tokenizer: str, length: int = LENGTH, segments: int = SEGMENTS, loss: int = LENGTH,
         cached_words: int = CACHED_WORDS, keep_words: bool = True) -> DataFrame:
    """Pieces of ``examples`` (doc_id, text, prompt_tokens) with their place in a sequence.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers. Workers keep the ids
    of up to ``cached_words`` words for their next task, unless ``keep_words`` is off.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = WordIds.open(tokenizer), Packer(length, segments, loss)
        words.most = cached_words
        sequence = TaskContext.get().partitionId() << 32
        held: dict[int, tuple[int | None, np.ndarray]] = {}
        number = 0

        def emit(pieces: np.ndarray, last: bool) -> pa.RecordBatch:
            nonlocal sequence
            out: list[tuple] = []
            for chosen in packer.add(pieces, last):
                offset = 0
                for doc, start, size, _ in chosen.tolist():
                    doc_id, ids = held[doc]
                    out.append((doc_id, start, size, ids[start : start + size].tobytes(), len(ids), sequence, offset))
                    offset += size
                sequence += 1
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], k) for i, k in enumerate(kinds)], names=names)

        for batch in slices(batches, size=STEP_BYTES):
            ids, at = words.of_texts(batch.column("text"))
            sizes, prompts = np.diff(at), batch.column("prompt_tokens").to_numpy()
            doc = number + np.arange(len(sizes))
            number += len(sizes)
            held = {d: held[d] for d in packer.docs()}
            held.update(zip(doc.tolist(), zip(batch.column("doc_id").to_pylist(), np.split(ids, at[1:-1]), strict=True), strict=True))
            yield emit(np.stack([doc, np.zeros_like(doc), sizes, np.minimum(prompts, sizes)], axis=1), last=False)
        yield emit(np.zeros((0, 4), dtype=np.int64), last=True)
        if not keep_words:
            words.forget()
            release_memory()

    bound_batches(examples.sparkSession)
    return examples.select(F.col("doc_id").cast("long"), "text", F.col("prompt_tokens").cast("long")).mapInArrow(run, _SCHEMA)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens; every token bears loss, and short texts fill a sequence too."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", F.lit(0).alias("prompt_tokens"))
    return pack(documents, tokenizer_file(), segments=LENGTH).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
