"""A fixed-size bitmap for membership tests on 64-bit hashes. False positives are possible."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the bitmap at 32 MB regardless of input size.
MAX_BITS = 28


@dataclass(frozen=True)
class HashFilter:
    """A bitmap indexed by the top ``bits`` bits of a hash."""

    bitmap: np.ndarray
    bits: int

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        bit_indices = hashes >> (64 - self.bits)
        return (
            self.bitmap[(bit_indices >> 6).view(np.int64)] >> (bit_indices & 63)
        ) & 1 == 1


def build_filter(df: DataFrame, hash_col: str, bits: int) -> HashFilter:
    """Build a filter from a hash column, collecting only nonzero bitmap words to the driver."""
    bits = min(max(bits, 6), MAX_BITS)
    bit_idx = F.shiftrightunsigned(hash_col, 64 - bits)
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (bit_idx % 64).cast("int")
    )
    words = df.groupBy(F.shiftright(bit_idx, 6)).agg(F.bit_or(bit_mask)).toArrow()
    bitmap = np.zeros(1 << (bits - 6), np.int64)
    bitmap[words.column(0).to_numpy()] = words.column(1).to_numpy()
    return HashFilter(bitmap.view(np.uint64), bits)
