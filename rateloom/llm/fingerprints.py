"""Order MinHash fingerprints (Marçais et al., 2019), using only Spark expressions.

Repeated k-mers are distinguished by their occurrence number. Each fingerprint slot ranks the
numbered k-mers differently, selects the lowest few, restores their text order and hashes the
resulting tuple. Two texts match in a slot only if they share those k-mers *and* their order. Unlike
with plain MinHash, moving passages therefore lowers the similarity as the edit distance increases.

The rankings are rotations of a single hash: each slot starts at a different point on the hash ring.
A text is therefore hashed and sorted once, regardless of the number of slots.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    call_function,
    ceil,
    get,
    greatest,
    least,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from rateloom.functions.binding import bind_once
from rateloom.llm.expressions import WORD_PATTERN, indices, tokenize

_SLOT_DIGITS = 8
# Each entry is packed into a long: the hash in the high 32 bits, the k-mer position in the low 32.
_POSITION_BITS = 32
_HASH_SPACE_SIZE = 1 << 32


def order_minhash(
    text: Column | str,
    *,
    kmer_tokens: int = 3,
    tuple_size: int = 2,
    slots: int = 32,
    token_pattern: str = WORD_PATTERN,
) -> Column:
    """Compute the Order MinHash fingerprint of a whole text, as eight hex digits per slot.

    Tokens are words by default; pass ``token_pattern="(?s)."`` for character k-mers. A text with
    fewer than ``kmer_tokens`` tokens is treated as a single k-mer, so null, empty and blank texts
    share one fingerprint. Hash ties are broken by position, earliest first.
    """
    slot_starts = [
        (slot * _HASH_SPACE_SIZE // slots - _HASH_SPACE_SIZE // 2) << _POSITION_BITS
        for slot in range(slots)
    ]

    def hash_slot(kmers: Column, ring: Column, start: Column) -> Column:
        def select_positions(start_index: Column) -> Column:
            offsets = indices(least(lit(tuple_size), size(ring)))
            return transform(
                offsets,
                lambda i: _unpack_position(ring[(start_index + i) % size(ring)]),
            )

        sorted_positions = sort_array(
            bind_once(_bisect_left(ring, start), select_positions)
        )
        selected_kmers = transform(sorted_positions, lambda position: kmers[position])
        digest = shiftrightunsigned(
            xxhash64(start, selected_kmers), 64 - 4 * _SLOT_DIGITS
        )
        return lpad(lower(F.hex(digest)), _SLOT_DIGITS, "0")

    def hash_all_slots(kmers: Column) -> Column:
        return bind_once(
            _build_hash_ring(kmers),
            lambda ring: transform(
                lit(slot_starts), lambda start: hash_slot(kmers, ring, start)
            ),
        )

    kmers = bind_once(
        tokenize(text, token_pattern), lambda tokens: _kmer_hashes(tokens, kmer_tokens)
    )
    return array_join(bind_once(kmers, hash_all_slots), "")


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching slots in two fingerprints, or null if either is null."""

    def slot_matches(slot: Column) -> Column:
        start = slot * _SLOT_DIGITS + 1
        length = lit(_SLOT_DIGITS)
        return left.substr(start, length) == right.substr(start, length)

    num_slots = ((F.length(left) + F.length(right)) / (2 * _SLOT_DIGITS)).cast("int")
    return try_divide(size(F.filter(indices(num_slots), slot_matches)), num_slots)


def fingerprint_documents(docs: DataFrame, **options) -> DataFrame:
    """Add or replace a ``fingerprint`` column computed from ``text``.

    ``options`` are passed to ``order_minhash``. There is no shuffle and no other column is read,
    so duplicate rows are kept and get identical fingerprints.
    """
    return docs.withColumn("fingerprint", order_minhash("text", **options))


def _kmer_hashes(tokens: Column, width: int) -> Column:
    def hash_kmer(start: Column) -> Column:
        return F.hash(*(get(tokens, start + offset) for offset in range(width)))

    return transform(indices(greatest(size(tokens) - width + 1, lit(1))), hash_kmer)


def _build_hash_ring(kmers: Column) -> Column:
    """Rehash each k-mer with its occurrence number and return the packed entries sorted by hash."""

    def rehash_entries(sorted_entries: Column) -> Column:
        def rehash_entry(entry: Column, index: Column) -> Column:
            is_repeat = _hash(get(sorted_entries, index - 1)) == _hash(entry)
            first_index = _bisect_left(
                sorted_entries, shiftleft(_hash(entry), _POSITION_BITS)
            )
            occurrence = when(is_repeat, index - first_index).otherwise(0)
            return _pack_entry(
                F.hash(_hash(entry), occurrence), _unpack_position(entry)
            )

        return transform(sorted_entries, rehash_entry)

    return sort_array(
        bind_once(sort_array(transform(kmers, _pack_entry)), rehash_entries)
    )


def _bisect_left(sorted_values: Column, target: Column) -> Column:
    """Count the elements less than ``target`` in a non-empty sorted array, using binary search."""

    def advance(count: Column, exponent: Column) -> Column:
        next_count = count + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_values, next_count - 1) < target, next_count).otherwise(
            count
        )

    exponents = sequence(ceil(log2(size(sorted_values))).cast("int"), lit(0))
    return aggregate(exponents, lit(0), advance)


def _pack_entry(hashed: Column, position: Column) -> Column:
    return shiftleft(hashed.cast("long"), _POSITION_BITS).bitwiseOR(position)


def _hash(entry: Column) -> Column:
    return shiftright(entry, _POSITION_BITS)


def _unpack_position(entry: Column) -> Column:
    return entry.bitwiseAND((1 << _POSITION_BITS) - 1)
