"""Deterministic content-based hashes that are stable across runs and tasks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    concat,
    concat_ws,
    lit,
    lpad,
    md5,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    xxhash64,
)


def content_id(*columns: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 of the column values, as a hex string.

    The values are serialized as JSON so that ``("a", null)`` and ``(null, "a")`` hash differently.
    """
    return substring(sha2(to_json(struct(*columns)), 256), 1, 32)


def set_digest(*columns: str) -> Column:
    """Aggregate a group's rows into a 128-bit digest. Rows must be distinct and contain no nulls.

    The digest is order-independent and supports partial aggregation before the shuffle, so sets of
    any size can be compared without being collected.
    """
    halves = (bit_xor(xxhash64(lit(seed), *columns)) for seed in (1, 2))
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def sampling_hash(*columns: str) -> Column:
    """Return the MD5 of the values joined by ``|``, for deterministic sampling."""
    return md5(concat_ws("|", *columns))


def is_held_out(*columns: str) -> Column:
    """Return true for keys in the test split, a deterministic 3/16 sample."""
    return sampling_hash(*columns) < "3"
