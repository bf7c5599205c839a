"""Which hashed keys occur more than once in a whole corpus?

Every task sends its keys, as 32-bit places in slices of the hash space, to the task
that counts their slice. What leaves that task is one small bit filter per threshold,
which holds only the keys that reach it. So the many keys that occur once fill no
filter, however large the corpus is. The number of slices is fixed, so the rows sent grow
with the texts and not also with the filter. No key that reaches a threshold is ever missed: a
key reported as single occurs once. A filter that is too small for its corpus reports
more keys as repeated, which costs later work but no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roleboard.llm.store import keep_for_now
from roleboard.llm.words import slices

#: The hash space has 2**_CUT slices.
_CUT = 10
_LEAST_BITS = 16
_FETCHES = 16
_SPREAD = np.uint64(0xA24BAED4963EE407)
#: Each key has a place in its slice, and two bits of a filter that follow from the place.
_PROBES = (np.uint32(0x9E3779B1), np.uint32(0x85EBCA77))


def sketch_bits(texts: DataFrame, keys_per_byte: float, most: int = 29) -> int:
    """Size of the filter of repeated keys, as a power of two: a bit or two for each expected key, at most 2**most."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return int(min(most, max(_LEAST_BITS, np.ceil(np.log2(keys_per_byte * size + 1)))))


def _places(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The slice of each key and its place there."""
    spread = keys * _SPREAD
    spread ^= spread >> np.uint64(32)
    spread *= _SPREAD
    return (spread >> np.uint64(64 - _CUT)).astype(np.int64), (spread >> np.uint64(32 - _CUT)).astype(np.uint32)


def _filter_bits(bits: int, threshold: int) -> int:
    """Bits of a slice's filter, as a power of two: only one in ``threshold`` keys can reach it."""
    return max(3, bits - _CUT + 1 - (threshold.bit_length() - 1))


class Levels:
    """Filters of the keys that reach each threshold."""

    def __init__(self, bits: int, thresholds: tuple[int, ...], maps: list[np.ndarray]):
        self.bits, self.thresholds, self.maps = bits, thresholds, maps

    def of(self, keys: np.ndarray) -> np.ndarray:
        """0 for keys that occur once, then how many thresholds they reach."""
        part, place = _places(keys)
        out = np.zeros(len(keys), dtype=np.uint8)
        for threshold, bitmap in zip(self.thresholds, self.maps, strict=True):
            width = _filter_bits(self.bits, threshold)
            reached = np.ones(len(keys), dtype=np.uint8)
            for probe in _PROBES:
                at = (part << width) + ((place * probe) >> np.uint32(32 - width))
                reached &= bitmap[at >> 3] >> (at & 7).astype(np.uint8)
            out += reached & 1
        return out


def count_repeats(
    texts: DataFrame, keys_of: Callable[[pa.RecordBatch], np.ndarray], bits: int, thresholds: tuple[int, ...] = (2,)
) -> Levels:
    """Count the keys that ``keys_of`` finds in each slice of ``texts``.

    The result is held by the driver and can be broadcast: it has at most
    2**bits / 8 bytes for the threshold 2 and fewer for higher ones.
    """
    n = 1 << _CUT

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            part, place = _places(keys_of(batch))
            at = np.sort((part.astype(np.uint64) << np.uint64(32)) | place)
            new = np.ones(len(at), dtype=bool)
            new[1:] = at[1:] != at[:-1]
            first = np.flatnonzero(new)
            counts = np.minimum(np.diff(first, append=len(at)), 255).astype(np.uint8)
            at = at[first]
            cut = np.searchsorted(at, np.arange(n + 1, dtype=np.uint64) << np.uint64(32))
            low = at.astype(np.uint32)
            used = np.flatnonzero(np.diff(cut))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(used, pa.int64()),
                    pa.array([low[cut[i] : cut[i + 1]].tobytes() for i in used], pa.binary()),
                    pa.array([counts[cut[i] : cut[i + 1]].tobytes() for i in used], pa.binary()),
                ],
                names=["slice", "places", "counts"],
            )

    def merge(table: pa.Table) -> pa.Table:
        places, counts = (
            np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("places", np.uint32), ("counts", np.uint8)))
        order = np.argsort(places)
        places = places[order]
        new = np.ones(len(places), dtype=bool)
        new[1:] = places[1:] != places[:-1]
        first = np.flatnonzero(new)
        total, places = np.add.reduceat(counts[order], first, dtype=np.int64), places[first]
        reached = []
        for threshold in thresholds:
            width = _filter_bits(bits, threshold)
            bitmap = np.zeros(1 << width, dtype=bool)
            for probe in _PROBES:
                bitmap[(places[total >= threshold] * probe) >> np.uint32(32 - width)] = True
            reached.append(np.packbits(bitmap, bitorder="little").tobytes())
        return pa.table({"slice": table["slice"][:1], "reached": pa.array([reached], pa.list_(pa.binary()))})

    merged, forget = keep_for_now(
        texts.select("text")
        .mapInArrow(partial, "slice long, places binary, counts binary")
        .groupBy("slice")
        .applyInArrow(merge, "slice long, reached array<binary>"),
        "repeated-keys",
    )
    maps = [np.zeros((n, 1 << (_filter_bits(bits, t) - 3)), dtype=np.uint8) for t in thresholds]
    # The driver fetches one partition after the other, so the merged slices are first put into a few.
    for r in merged.coalesce(_FETCHES).toLocalIterator():
        for bitmap, reached in zip(maps, r["reached"], strict=True):
            bitmap[r["slice"]] = np.frombuffer(reached, np.uint8)
    forget()
    return Levels(bits, tuple(thresholds), [bitmap.reshape(-1) for bitmap in maps])
