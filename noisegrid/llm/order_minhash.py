"""Fingerprints of texts that tell how little editing turns one text into another.

MinHash compares texts as bags of shingles and can't see their order. Order MinHash does:

* every shingle of ``words`` words is numbered by its occurrence (the first "of the sea in",
  the second, ...), so repetition counts;
* the numbered shingles are dealt into 64 bins by their words, and each bin keeps the two with
  the smallest hashes, an even choice from anywhere in the text;
* the two are put in the order in which they stand in the text and hashed as a pair.

A pair survives an edit only if both shingles stay and keep their order. The bins stand for 64
hash functions, at the cost of one.

All steps are column expressions on one row. No text is shuffled, and rows don't depend on
each other. Shingles count as equal if the upper 34 bits of their hashes are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 64
PLACE_BITS = 30  # a text of 2 GB, the longest possible, has fewer words than 2 ** 30
BIN_SHIFT = 58  # the upper 6 bits of a shingle's hash name its bin
NONE = (1 << 63) - 1
EMPTY = "0000"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is read."""
    return F.get(F.transform(F.array(value), lambda v: use(v)), F.lit(0))


def _placed(hashed: Column, place: Column) -> Column:
    """A hash's upper bits and a place in the text in one number, which sorts by the hash."""
    return hashed.bitwiseAND(F.lit(-1 << PLACE_BITS)).bitwiseOR(place)


def _shingles(text: Column, words: int) -> Column:
    """Hashes and places of all shingles, sorted: those with the same words follow each other."""
    split = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")

    def of_words(w: Column) -> Column:
        starts = F.slice(w, F.lit(1), F.greatest(F.size(w) - (words - 1), F.lit(1)))
        return F.sort_array(F.transform(starts, lambda _, i: _placed(
            F.xxhash64(*[F.get(w, i + n) for n in range(words)]), i.cast("long"))))

    return _let(F.transform(split, lambda w: F.xxhash64(w)), of_words)


def _bins(shingles: Column) -> Column:
    """The sorted shingles in one array per bin that has any."""
    bin_at = lambda i: F.shiftright(F.get(shingles, i), BIN_SHIFT)
    places = F.filter(F.transform(shingles, lambda _, i: i), lambda i: (i == 0) | (bin_at(i) != bin_at(i - 1)))
    return _let(places, lambda starts: F.transform(starts, lambda at, i: F.slice(
        shingles, at + 1, F.coalesce(F.get(starts, i + 1), F.size(shingles)) - at)))


def _pair(shingles: Column) -> Column:
    """(bin, four hex digits) for the two smallest shingles of a bin, in text order.

    The first occurrence of a shingle goes by its own hash, later ones by one that counts them.
    """
    name, place = lambda v: F.shiftright(v, PLACE_BITS), lambda v: v.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))

    def step(seen: Column, own: Column) -> Column:
        again = name(own) == name(seen["last"])
        value = F.when(again, _placed(F.xxhash64(name(own), seen["count"]), place(own))).otherwise(own)
        return F.struct(own.alias("last"), F.when(again, seen["count"] + 1).otherwise(1).alias("count"),
                        F.least(seen["least"], value).alias("least"),
                        F.least(seen["second"], F.greatest(seen["least"], value)).alias("second"))

    def named(two: Column) -> Column:
        a, b = two["least"], two["second"]
        hashed = F.when(b == NONE, F.xxhash64(name(a))) \
            .when(place(a) < place(b), F.xxhash64(name(a), name(b))).otherwise(F.xxhash64(name(b), name(a)))
        return F.struct(F.shiftright(F.get(shingles, F.lit(0)), BIN_SHIFT).alias("bin"),
                        F.lpad(F.hex(F.pmod(hashed, F.lit(0xFFFF)) + 1), 4, "0").alias("pair"))

    none = F.lit(NONE)
    start = F.struct(none.alias("last"), F.lit(0).alias("count"), none.alias("least"), none.alias("second"))
    counted = F.aggregate(shingles, start, step, lambda seen: F.struct(seen["least"].alias("least"), seen["second"].alias("second")))
    sorted_already = F.struct(F.get(shingles, F.lit(0)).alias("least"), F.coalesce(F.get(shingles, F.lit(1)), none).alias("second"))
    different = F.size(F.array_distinct(F.transform(shingles, name)))
    return _let(F.when(different == F.size(shingles), sorted_already).otherwise(counted), named)


def fingerprint(text: Column, words: int = 5) -> Column:
    """The fingerprint of a text: four hex digits for each of 64 pairs, '0000' for an empty bin.

    Words are parted by ASCII white space and taken as they are. A text of fewer than ``words``
    words is one shingle; one without words, or null, has only empty bins.
    """
    pairs = _let(_shingles(text, words), lambda s: F.transform(_bins(s), _pair))
    numbers = F.sequence(F.lit(-BINS // 2).cast("long"), F.lit(BINS // 2 - 1).cast("long"))
    return _let(F.map_from_entries(pairs), lambda known: F.array_join(
        F.transform(numbers, lambda n: F.coalesce(F.try_element_at(known, n), F.lit(EMPTY))), ""))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, 0 to 1: the share of equal pairs among bins that either fills.

    Equal fingerprints are 1 alike, those of two empty texts included; null if one is null.
    """
    at = lambda text, i: F.substring(text, i * 4 + 1, F.lit(4))
    bins = F.sequence(F.lit(0), F.lit(BINS - 1))
    filled = F.size(F.filter(bins, lambda i: (at(a, i) != EMPTY) | (at(b, i) != EMPTY)))
    equal = F.size(F.filter(bins, lambda i: (at(a, i) == at(b, i)) & (at(a, i) != EMPTY)))
    return F.when(a == b, F.lit(1.0)).when(a != b, equal / filled)


def fingerprints(docs: DataFrame, words: int = 5) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs`` (doc_id, text; other columns are not read).

    Equal texts have equal fingerprints. Repeated rows and null ids come back as they are.
    """
    return docs.select("doc_id", fingerprint(F.col("text"), words).alias("fingerprint"))
