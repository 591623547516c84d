"""Content-defined anchors that equal stretches of text share wherever they stand."""

from __future__ import annotations

import numpy as np

from tillroll.llm.common import prefix_hash, span_hash


def anchored_runs(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of start positions whose strings of ``length`` bytes have the same anchor.

    The anchor of a string is its ``gram`` bytes of smallest hash, the first of them if several are
    equal. It depends on the string alone, so equal strings have equal anchors at equal distance.
    Returns each run's first start, last start, anchor position and anchor hash; none for shorter data.
    """
    starts = len(data) - length + 1
    if starts < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    prefix = prefix_hash(data)
    at = np.arange(len(data) - gram + 1)
    hashes = span_hash(prefix, at, at + gram)
    # The position in the low bits makes the smallest value tell where it stands; ties go to the first.
    bits = int(len(hashes)).bit_length()
    least = (hashes >> np.uint64(bits) << np.uint64(bits)) | at.astype(np.uint64)
    window, done = length - gram + 1, 1
    while done < window:
        step = min(done, window - done)
        least = np.minimum(least[:-step], least[step:])
        done += step
    anchor = (least & np.uint64((1 << bits) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    return first, np.r_[first[1:], starts] - 1, anchor[first], hashes[anchor[first]]
