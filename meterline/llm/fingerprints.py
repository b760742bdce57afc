"""Document fingerprints by one-permutation MinHash, in built-in functions only.

The five-word sequences of a text (case and white space as written count for words only) are
hashed once. The hash's first bits choose one of ``BINS`` bins, and each bin keeps its smallest
hash. An empty bin copies the filled bin that a hash of both bin numbers picks, so two documents
with the same filled bins copy alike. Of each bin only the lowest ``BITS`` bits are stored, packed
into 64-bit words; likeness is the share of equal bins, corrected for those equal by accident.

Texts with fewer than five words count as one sequence. Texts without words have no fingerprint
bits to compare: they are like each other (1) and unlike all others (0).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import SPACES, partitions, stored

SHINGLE = 5
BINS = 128
BITS = 4
_IN_WORD = 64 // BITS


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once a row, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def fingerprint(text: Column) -> Column:
    """An array of packed 64-bit words, or an empty array for a text without words."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), SPACES), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(F.size(hashes) == 0, _nothing()).otherwise(
        _let(_first_in_bins(F.sort_array(_shingles(hashes))), _packed)))


def _nothing() -> Column:
    return F.array().cast("array<bigint>")


def _shingles(hashes: Column) -> Column:
    last = F.greatest(F.size(hashes) - SHINGLE, F.lit(0))
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(*(F.get(hashes, i + j) for j in range(SHINGLE))))


def _bin(h: Column) -> Column:
    return F.shiftrightunsigned(h, 65 - BINS.bit_length())


def _first_in_bins(ordered: Column) -> Column:
    """Sorted hashes with the same first bits lie together; keep each bin's smallest."""
    return _let(ordered, lambda s: F.filter(s, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(s, i - 1)))))


def _packed(filled: Column) -> Column:
    def copied(b: Column) -> Column:  # of the filled bins, the one whose hash with the empty bin is smallest
        return F.array_min(F.transform(filled, lambda h: F.struct(F.xxhash64(_bin(h), b), h.alias("h"))))["h"]

    def low_bits(by_bin: Column) -> Column:
        bins = F.sequence(F.lit(0).cast("bigint"), F.lit(BINS - 1).cast("bigint"))
        return F.transform(bins, lambda b: F.coalesce(F.try_element_at(by_bin, b), copied(b)).bitwiseAND(F.lit(2**BITS - 1)))

    def pack(bits: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(BINS // _IN_WORD - 1)), lambda k: F.aggregate(
            F.slice(bits, k * _IN_WORD + 1, _IN_WORD), F.lit(0).cast("bigint"), lambda a, x: F.shiftleft(a, BITS).bitwiseOR(x)))

    return _let(_let(F.map_from_arrays(F.transform(filled, _bin), filled), low_bits), pack)


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common sequences, 0 to 1, from two fingerprints."""
    ones = sum(1 << (BITS * i) for i in range(_IN_WORD))
    ones -= (ones >> 63) << 64  # as a signed number

    def unequal(x: Column, y: Column) -> Column:
        d = x.bitwiseXOR(y)
        for shift in (1, 2):
            d = d.bitwiseOR(F.shiftrightunsigned(d, shift))
        return F.bit_count(d.bitwiseAND(F.lit(ones))).cast("double")

    differing = F.aggregate(F.zip_with(a, b, unequal), F.lit(0.0), lambda s, x: s + x)
    by_chance = 2.0**-BITS
    corrected = F.greatest((1 - differing / BINS - by_chance) / (1 - by_chance), F.lit(0.0))
    return F.when((F.size(a) == 0) | (F.size(b) == 0), (F.size(a) == F.size(b)).cast("double")).otherwise(corrected)


def as_text(fp: Column) -> Column:
    return F.array_join(F.transform(fp, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger ``key``; the last row gets the first's.

    Rows are dealt to ranges of the key, whose bounds are taken from its quantiles; the first row
    of each range is also sent to the range before. Rows with equal keys follow each other.
    """
    spark = docs.sparkSession
    ranges = 4 * partitions(spark)
    bounds = sorted(set(docs.select(F.percentile_approx(key, [i / ranges for i in range(1, ranges)], 10_000)).first()[0] or []))
    part = F.coalesce(F.size(F.filter(F.lit(bounds).cast("array<bigint>"), lambda b: b <= F.col(key))), F.lit(0))
    marked = docs.withColumn("_range", part if bounds else F.lit(0)).withColumn("_row", F.xxhash64(*columns))
    # Bounds need not be keys themselves, so look up each range's first row: one small row a range.
    firsts = {r["_range"]: r["first"] for r in marked.groupBy("_range").agg(F.min(F.struct(F.col(key), "_row")).alias("first")).collect()}
    order = sorted(firsts)
    before = [(p, *firsts[p], order[i - 1]) for i, p in enumerate(order)]
    heads = spark.createDataFrame(before, "_range int, _key long, _head long, _before int")
    guests = (marked.join(F.broadcast(heads), "_range").where(F.col(key).eqNullSafe(F.col("_key")) & (F.col("_row") == F.col("_head")))
              .withColumn("_range", F.col("_before")).select(*marked.columns, F.lit(True).alias("_guest")).dropDuplicates(["_range"]))
    line = Window.partitionBy("_range").orderBy("_guest", key, "_row")
    return (marked.withColumn("_guest", F.lit(False)).unionByName(guests)
            .select("*", *(F.lead(c).over(line).alias(f"next_{c}") for c in columns))
            .where("not _guest").drop("_range", "_row", "_guest"))


def compared_with_edits(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited text whose second half comes from the next document.

    The last floor(n / 2) characters of a text of n are replaced by the first as many, or all, of
    the document with the next larger id (after the last: the first). Null texts count as empty.
    """
    rows = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    near = with_next(rows, "id", ["text"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.expr("left(text, length(text) - cast(floor(length(text) / 2) as int))"), F.substring(F.col("next_text"), F.lit(1), half))
    made = (near.withColumn("edited", edited)
            .select("id", F.length("text").cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(F.col("text")).alias("fp"), fingerprint(F.col("edited")).alias("edited_fp")))
    made = with_next(stored(made, "fingerprints"), "id", ["fp"])
    return made.select(F.col("id").alias(doc_id), "n_chars", "edited_sha256", as_text(F.col("fp")).alias("fingerprint"),
                       as_text(F.col("edited_fp")).alias("edited_fingerprint"), likeness(F.col("fp"), F.col("edited_fp")).alias("near_edited"),
                       likeness(F.col("fp"), F.col("next_fp")).alias("near_next"))
