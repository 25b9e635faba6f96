"""Numpy arrays as compressed binary values, to pass between Spark stages."""

from __future__ import annotations

import numpy as np
import zstandard


def pack(*arrays: np.ndarray) -> bytes:
    return zstandard.compress(b"".join(a.nbytes.to_bytes(8, "little") + a.tobytes() for a in arrays), 1)


def unpack(data: bytes, *kinds: type | str) -> list[np.ndarray]:
    """The packed arrays; ``kinds`` are their types, in order."""
    data, at, out = zstandard.decompress(data), 0, []
    for kind in kinds:
        end = at + 8 + int.from_bytes(data[at : at + 8], "little")
        out.append(np.frombuffer(data[at + 8 : end], kind))
        at = end
    return out
