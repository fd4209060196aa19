"""Counting quotient filters: compact, lossless counts of fixed-width keys.

A key has two halves of ``bits`` each. An invertible permutation spreads the
keys evenly. The permuted key's highest bits, its quotient, are not stored with it: a
filter keeps how many keys each quotient has, and the keys' other bits in
full, in sorted order. So the keys can be read back exactly, and two filters
over the same range of quotients merge like sorted lists.
"""

from __future__ import annotations

import numpy as np

ODD = np.uint64(0x9E3779B97F4A7C15)


def _mixed(half: np.ndarray, bits: int) -> np.ndarray:
    """A value of ``bits`` bits that depends on all bits of ``half``."""
    mixed = (half + np.uint64(1)) * ODD
    return (mixed ^ (mixed >> np.uint64(31))) * ODD >> np.uint64(64 - bits)


def permuted(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Key halves mixed into each other in turn; :func:`restored` is the way back."""
    right = right ^ _mixed(left, bits)
    left = left ^ _mixed(right, bits)
    return left, right ^ _mixed(left, bits)


def restored(left: np.ndarray, right: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The key halves that :func:`permuted` was given."""
    right = right ^ _mixed(left, bits)
    left = left ^ _mixed(right, bits)
    return left, right ^ _mixed(left, bits)


def packed(values: np.ndarray) -> bytes:
    """Numbers in as many bytes each as the largest needs, after one byte with that width."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unpacked(data: bytes) -> np.ndarray:
    """The numbers that :func:`packed` was given."""
    width = data[0]
    parts = np.frombuffer(data, np.uint8, offset=1).reshape(-1, width)
    out = np.zeros((len(parts), 8), np.uint8)
    out[:, :width] = parts
    return out.view("<u8").ravel().astype(np.uint64, copy=False)


def counted(left: np.ndarray, right: np.ndarray, n: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys in sorted order with their counts added up; each key counts once if ``n`` is not given."""
    order = np.lexsort((right, left))
    left, right = left[order], right[order]
    starts = np.flatnonzero(np.concatenate([[True], (left[1:] != left[:-1]) | (right[1:] != right[:-1])])[:len(left)])
    totals = np.diff(starts, append=len(left)) if n is None else np.add.reduceat(n[order], starts) if len(starts) else n
    return left[starts], right[starts], totals.astype(np.uint64)


def written(left: np.ndarray, right: np.ndarray, n: np.ndarray, bits: int) -> dict[str, bytes | int]:
    """A filter of sorted, permuted keys whose left halves have ``bits`` bits.

    It has about as many quotients as keys. ``runs`` holds the number of keys of each quotient.
    """
    quotient = min(bits, max(1, len(left).bit_length()))
    rest = np.uint64(bits - quotient)
    runs = np.bincount((left >> rest).astype(np.int64), minlength=1 << quotient).astype(np.uint64)
    return {"runs": packed(runs), "left": packed(left & ((np.uint64(1) << rest) - np.uint64(1))), "right": packed(right),
            "n": packed(n), "quotient": quotient}


def read(filter_: dict[str, bytes | int], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys and counts of a filter made by :func:`written`."""
    runs = unpacked(filter_["runs"]).astype(np.int64)
    high = np.repeat(np.arange(len(runs), dtype=np.uint64), runs) << np.uint64(bits - filter_["quotient"])
    return high | unpacked(filter_["left"]), unpacked(filter_["right"]), unpacked(filter_["n"])


def merged(filters: list[dict[str, bytes | int]], bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The permuted keys of several filters with their counts added up."""
    parts = [read(f, bits) for f in filters]
    return counted(*(np.concatenate(column) for column in zip(*parts)))
