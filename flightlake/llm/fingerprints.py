"""Order MinHash fingerprints, which are sensitive to edits and reordered passages as well as vocabulary changes.

Implements Marçais, DeBlasio, Pandey and Kingsford, "Locality-sensitive hashing for the edit
distance" (2019), with words as the alphabet. Everything here is a column expression, so fingerprinting
needs neither a shuffle nor a Python worker.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    get,
    greatest,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from flightlake.functions.columns import ColumnOrName, as_column

# An *entry* is a long that packs a k-mer's hash into the upper 32 bits and its position into the lower 32 bits.
_POSITION_MASK = (1 << 32) - 1
_HASH_MASK = ~_POSITION_MASK


def fingerprint_documents(documents: DataFrame, **minhash_params: int) -> DataFrame:
    """Return each row's `doc_id`, the `signature` of its full text, and the hex-encoded signature as `fingerprint`.

    Rows are processed independently, so null and duplicate ids pass through, and empty input gives empty output.
    See `order_minhash` for `minhash_params` and edge cases.
    """
    signatures = documents.select(
        "doc_id", order_minhash("text", **minhash_params).alias("signature")
    )
    return signatures.withColumn("fingerprint", signature_to_hex("signature"))


def order_minhash(
    text: ColumnOrName, kmer_words: int = 5, tuple_size: int = 2, components: int = 64
) -> Column:
    """Compute the Order MinHash signature of a text of any length, as an array of `components` integers.

    Each k-mer of `kmer_words` words is tagged with its occurrence number, so repeats count. For each
    component, the tagged k-mers are ranked randomly, the lowest `tuple_size` are sorted by position in
    the text, and that tuple is hashed. The rankings are rotations of one hash ring, so each is a
    random permutation but only one sort is needed.

    A text shorter than `kmer_words` words is a single k-mer. Null, empty and blank texts have the same signature.
    """
    if min(kmer_words, tuple_size, components) < 1:
        raise ValueError("kmer_words, tuple_size and components must be positive")
    rotations = array(
        *(
            lit((i << 64) // components - (1 << 63)).cast("long")
            for i in range(components)
        )
    )

    def compute_signature(kmers: Column, ring: Column) -> Column:
        def compute_component(start: Column) -> Column:
            min_entries = (
                ring[(start + offset) % size(ring)] for offset in range(tuple_size)
            )
            positions = sort_array(
                array(*(entry.bitwiseAND(_POSITION_MASK) for entry in min_entries))
            )
            return F.hash(transform(positions, lambda position: kmers[position]))

        return transform(search_sorted(ring, rotations), compute_component)

    return _let(
        _hash_kmers(text, kmer_words),
        lambda kmers: _let(
            _build_hash_ring(kmers), lambda ring: compute_signature(kmers, ring)
        ),
    )


def signature_similarity(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the fraction of components that match between two signatures, from 0 to 1."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_equal: is_equal
    )
    return size(matches) / size(left)


def signature_to_hex(signature: ColumnOrName) -> Column:
    """Encode a signature as eight lowercase hexadecimal digits per component."""
    hex_values = transform(
        signature, lambda value: substring(lpad(F.hex(value), 16, "0"), 9, 8)
    )
    return lower(array_join(hex_values, ""))


def search_sorted(sorted_values: Column, targets: Column) -> Column:
    """Count the elements of `sorted_values` that are smaller than each of `targets`, using binary search."""
    strides = F.filter(
        lit([1 << bit for bit in reversed(range(30))]),
        lambda stride: stride <= size(sorted_values),
    )

    def binary_search(valid_strides: Column, target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return when(
                get(sorted_values, index + stride - 1) < target, index + stride
            ).otherwise(index)

        return aggregate(valid_strides, lit(0), advance)

    return _let(
        strides,
        lambda valid_strides: transform(
            targets, lambda target: binary_search(valid_strides, target)
        ),
    )


def _hash_kmers(text: ColumnOrName, kmer_words: int) -> Column:
    def compute_hashes(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - (kmer_words - 1), lit(1)))
        return transform(
            starts, lambda start: xxhash64(F.slice(words, start, kmer_words))
        )

    return _let(
        array_remove(split(coalesce(as_column(text), lit("")), r"\s"), ""),
        compute_hashes,
    )


def _build_hash_ring(kmers: Column) -> Column:
    """Return the sorted k-mer entries. First occurrences keep their hash; repeats are rehashed by occurrence number."""

    def rehash_duplicates(entries: Column) -> Column:
        def rehash_if_duplicate(entry: Column, index: Column) -> Column:
            kmer_hash = entry.bitwiseAND(_HASH_MASK)
            occurrence = index - search_sorted(entries, array(kmer_hash))[0]
            rehashed = (
                xxhash64(kmer_hash, occurrence)
                .bitwiseAND(_HASH_MASK)
                .bitwiseOR(entry.bitwiseAND(_POSITION_MASK))
            )
            return when(get(entries, index - 1) >= kmer_hash, rehashed).otherwise(entry)

        return sort_array(transform(entries, rehash_if_duplicate))

    entries = transform(
        kmers, lambda kmer, position: kmer.bitwiseAND(_HASH_MASK).bitwiseOR(position)
    )
    return _let(sort_array(entries), rehash_duplicates)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Inside a lambda, Spark would otherwise re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
