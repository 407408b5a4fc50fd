"""Small dense vectors of texts from hashed pairs of bytes."""

from __future__ import annotations

import numpy as np


def byte_pair_vector(text: str | None, bits: int) -> np.ndarray:
    """Shares of 2**bits hashed byte pairs in the whole text, square-rooted, of length 1 (0 if too short)."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    pairs = (data[:-1] << np.uint32(8)) | data[1:]
    slots = (pairs * np.uint32(2654435761)) >> np.uint32(32 - bits)
    counts = np.bincount(slots, minlength=1 << bits)
    return np.sqrt(counts / max(1, len(slots))).astype(np.float32)
