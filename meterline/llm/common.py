"""Helpers shared by the text operators: stored intermediate tables, ranks and running sums
that no hot group can pile up in one task, and word hashing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meterline.sources.workspace import new_output_dir

#: ASCII white space, and words between it, as Java patterns.
SPACES = r"[\x20\x09-\x0D]+"
WORDS = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps start from the files, so a lost executor never makes them repeat the work
    before, and generated row numbers stay what they were.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.options(**options).parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    table.stored_at = path
    return table


def stored_alone(df: DataFrame, label: str) -> DataFrame:
    """As ``stored``, in less space: packed tightly, and the shuffle files behind the table go at once."""
    conf, name = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return stored(df, label, compression="zstd")
    finally:
        conf.set(name, before)


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that ``stored`` returned and nothing reads any more."""
    for table in tables:
        context = table.sparkSession.sparkContext
        path = context._jvm.org.apache.hadoop.fs.Path(table.stored_at)
        path.getFileSystem(context._jsc.hadoopConfiguration()).delete(path, True)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle partitions, which its user sizes to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def running_start(df: DataFrame, group: str, size: Column, order: list[str], name: str, sections: int | None = None) -> DataFrame:
    """Add the sum of ``size`` over the rows of the same group that come before each row.

    Rows of a group are dealt to sections by a hash of ``order``; sections follow each other,
    and only their sums pass through one window per group. With ``size`` 1 the result is the
    row's rank from 0. ``df`` must be stored, and ``group`` not null. With a fixed number of
    ``sections`` the order of the rows doesn't depend on the session's partitions.
    """
    sections = sections or 4 * partitions(df.sparkSession)
    marked = df.withColumns({"_section": F.pmod(F.xxhash64(*order), F.lit(sections)), "_size": size.cast("long")})
    ahead = Window.partitionBy(group).orderBy("_section").rowsBetween(Window.unboundedPreceding, -1)
    before = (marked.groupBy(group, "_section").agg(F.sum("_size").alias("_sum"))
              .select(group, "_section", F.coalesce(F.sum("_sum").over(ahead), F.lit(0)).alias("_before")))
    within = Window.partitionBy(group, "_section").orderBy(*order, "_size").rowsBetween(Window.unboundedPreceding, -1)
    return (marked.join(before, [group, "_section"])
            .withColumn(name, F.col("_before") + F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .drop("_section", "_size", "_before"))


_BYTE_CODES = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_IS_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> list[np.ndarray]:
    """Powers of the odd base and of its inverse, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        steps = [np.full(max(n, 1 << 20), x % 2**64, np.uint64) for x in (_BASE, pow(_BASE, -1, 2**64))]
        for s in steps:
            s[0] = 1
        _powers[:] = [np.multiply.accumulate(s) for s in steps]
    return _powers


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of the texts, in order, and each text's number of words.

    Words are runs of anything but ASCII white space; the bytes count as they are.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    power, inverse = _power_tables(len(data))
    space = _IS_SPACE[data]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], space))))
    starts, ends = edges[::2], edges[1::2]
    sums = np.concatenate(([np.uint64(0)], np.cumsum(_BYTE_CODES[data] * power[: len(data)], dtype=np.uint64)))
    hashes = mixed((sums[ends] - sums[starts]) * inverse[starts])
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    return hashes, np.diff(np.searchsorted(starts, text_ends), prepend=0)


def in_chunks(texts: list, limit: int = 1 << 20, most: int = 1 << 20):
    """Slices of a list of texts that hold about ``limit`` characters and ``most`` texts each."""
    first, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= limit or i + 1 - first == most:
            yield slice(first, i + 1)
            first, size = i + 1, 0
    if first < len(texts):
        yield slice(first, len(texts))


def shingle_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` consecutive words."""
    n = len(words) - k + 1
    h = np.zeros(max(n, 0), np.uint64)
    for j in range(k if n > 0 else 0):
        h = h * np.uint64(_BASE) + words[j : j + n]
    return mixed(h)


def packed(values: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as the bytes of their gaps, equal places together, so that they compress."""
    gaps = np.diff(values, prepend=np.uint64(0))
    return gaps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8).reshape(8, -1).T
    return np.cumsum(np.ascontiguousarray(gaps).view(np.uint64).ravel(), dtype=np.uint64)


def by_range(values: np.ndarray, ranges: int):
    """The parts of sorted 64-bit numbers in each of as many equal ranges, without empty ones."""
    edges = np.searchsorted(values, np.array([(r << 64) // ranges for r in range(1, ranges)], np.uint64))
    return [(r, part) for r, part in enumerate(np.split(values, edges)) if len(part)]


#: Rows of two numbers that a broadcast may hold.
SMALL_ROWS = 1_000_000


def small_side(df: DataFrame) -> DataFrame:
    """A stored table of ids, marked for broadcast if it is counted to be small; else as it is."""
    return F.broadcast(df) if df.count() <= SMALL_ROWS else df
