"""Large CSV files with line breaks in their fields, read by as many tasks as their size asks for.

Spark gives such a file to one task, as a line may begin inside a quoted field. Whether it
does follows from all lines before it. So every split is read twice: first it tells how it
ends, both if it begins inside a quoted field and if it does not. From that follows how
each split begins, and the second time its lines are put together to records. A record that
goes on in the next split is joined from its pieces.

Quotes count as Spark's reader counts them: one opens a field only as its first character,
a doubled one is text, and what follows a closed field up to the next comma is text too.
"""

from __future__ import annotations

import csv
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: One task reads a whole file up to this size.
WHOLE_FILE_BYTES = 128 << 20

_REST = '(?:[^",][^,]*)?'
_OPENED = '"(?:[^"]|"")*'
_FIELDS = f'(?:(?:{_OPENED}")?{_REST},)*'
#: Lines that end inside a quoted field: those that begin outside of one, and those that begin inside.
FROM_OUTSIDE = f"^{_FIELDS}{_OPENED}$"
FROM_INSIDE = f'^(?:[^"]|"")*(?:"{_REST},{_FIELDS}{_OPENED})?$'


def line_ends(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Whether each line ends inside a quoted field if it begins outside of one, and if it begins inside."""
    outside, inside = np.zeros(len(lines), dtype=bool), np.ones(len(lines), dtype=bool)
    quoted = np.flatnonzero(pc.match_substring(lines, '"').to_numpy(zero_copy_only=False))
    own = lines.take(pa.array(quoted)).cast(pa.binary())
    outside[quoted] = pc.match_substring_regex(own, FROM_OUTSIDE).to_numpy(zero_copy_only=False)
    inside[quoted] = pc.match_substring_regex(own, FROM_INSIDE).to_numpy(zero_copy_only=False)
    return outside, inside


def follow(outside: np.ndarray, inside: np.ndarray, begins: bool) -> np.ndarray:
    """Whether each of successive lines ends inside a quoted field, if the first ``begins`` so."""
    # Some lines end alike however they begin; since the last of them, others have kept or turned that.
    settled = np.maximum.accumulate(np.where(outside == inside, np.arange(1, len(outside) + 1), 0))
    turns = np.concatenate([[0], np.cumsum(outside & ~inside)])
    return np.concatenate([[begins], outside])[settled] ^ ((turns[1:] - turns[settled]) % 2 == 1)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], pa.Array]]:
    """Successive lines of one split, with its file and start."""
    for batch in batches:
        file, start = batch["file"].to_numpy(), batch["start"].to_numpy()
        cuts = [0, *(np.flatnonzero((np.diff(file) != 0) | (np.diff(start) != 0)) + 1).tolist(), len(file)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield (int(file[a]), int(start[a])), batch["value"].slice(a, b - a)


def _split_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[tuple[int, int], list] = {}
    for split, lines in _runs(batches):
        own = found.setdefault(split, [lines[0].as_py() if split[1] == 0 else None, False, True])
        ends = line_ends(lines)
        own[1:] = [bool(follow(*ends, begins)[-1]) for begins in own[1:]]
    rows = [dict(zip(("file", "start", "head", "outside", "inside"), (*split, *own))) for split, own in found.items()]
    schema = {"file": pa.int64(), "start": pa.int64(), "head": pa.string(), "outside": pa.bool_(), "inside": pa.bool_()}
    yield pa.RecordBatch.from_pylist(rows, schema=pa.schema(schema))


def _rows(records: pa.Array, split: tuple[int, int], first: bool | None = None) -> pa.RecordBatch:
    """Records of a split, or a piece of one: its ``first`` or a later one."""
    n = len(records)
    columns = [records, pa.array(np.full(n, split[0])), pa.array(np.full(n, split[1])), pa.array([first] * n, pa.bool_())]
    return pa.RecordBatch.from_arrays(columns, names=["record", "file", "start", "first"])


def _records(batches: Iterator[pa.RecordBatch], inside: set[tuple[int, int]], returns: set[int]) -> Iterator[pa.RecordBatch]:
    """The records of each split without the file's header; ``inside`` has the splits that begin in a quoted field, ``returns`` the files whose lines end in CR LF, which is read as LF."""
    split, kept = None, []
    joined = lambda parts: pa.array(["\n".join(line for part in parts for line in part.to_pylist())], pa.string())
    for own, lines in _runs(batches):
        if own != split:
            if kept:
                yield _rows(joined(kept), split, whole)
            split, kept, within, header = own, [], own in inside, own[1] == 0
            whole = not within
        if own[0] in returns:
            lines = pc.replace_substring_regex(lines, r"\r\z", "")
        ends = follow(*line_ends(lines), within)
        within = bool(ends[-1])
        last = np.flatnonzero(~ends) + 1
        if not len(last):
            kept.append(lines)
            continue
        first = joined([*kept, lines.slice(0, last[0])])
        rest = pc.binary_join(pa.ListArray.from_arrays(pa.array(last, pa.int32()), lines), "\n")
        kept = [lines.slice(last[-1])] if last[-1] < len(lines) else []
        if not whole:
            yield _rows(first, split, False)
            whole, first = True, first.slice(1)
        records = pa.concat_arrays([first, rest])
        records = records.filter(pc.not_equal(records, ""))
        if header and len(records):
            records, header = records.slice(1), False
        yield _rows(records, split)
    if kept:
        yield _rows(joined(kept), split, whole)


def large_files(spark: SparkSession, uris: Sequence[str]) -> dict[str, int]:
    """The files of some locations that one task should not read alone, each with its number.

    Compressed files cannot be split, and those in partition folders are left to Spark's reader.
    """
    files = spark.read.format("binaryFile").load(list(uris))
    if len(files.columns) > 4:
        return {}
    path = F.col("_metadata.file_path")
    packed = F.col("path").rlike(r"(?i)[.](gz|gzip|bz2|zst|zstd|lz4|snappy|deflate|xz|zlib)$")
    found = files.where((F.col("length") > WHOLE_FILE_BYTES) & ~packed).select(path.alias("path"), F.xxhash64(path).alias("file"))
    return {r.path: r.file for r in found.collect()}


def _has_columns(head: str, names: Sequence[str]) -> bool:
    """Whether a header names these columns; Spark numbers names that repeat or are empty."""
    found = next(csv.reader([head.removesuffix("\r")]))
    return len(found) == len(names) and all(n.lower() in (h.lower(), f"{h}{i}".lower(), "" if h else f"_c{i}") for i, (h, n) in enumerate(zip(found, names)))


def split_large_files(raw: DataFrame, uris: Sequence[str], options: Mapping[str, str]) -> DataFrame:
    """``raw``, the all-text rows that Spark's reader finds at ``uris``, with large files read in splits.

    Files whose lines end in CR alone stay with Spark's reader.
    """
    spark, path = raw.sparkSession, F.col("_metadata.file_path")
    large = large_files(spark, uris)
    if not large:
        return raw
    lines = spark.read.text(list(uris), lineSep="\n").where(path.isin(list(large)))
    lines = lines.select("value", F.xxhash64(path).alias("file"), F.col("_metadata.file_block_start").alias("start"))
    splits = lines.mapInArrow(_split_ends, "file long, start long, head string, outside boolean, inside boolean").collect()
    heads = {r.file: r.head for r in splits if r.start == 0}
    large = {name: file for name, file in large.items() if "\r" not in heads[file][:-1]}
    if not large:
        return raw
    for name, file in large.items():
        if not _has_columns(heads[file], raw.columns):
            raise ValueError(f"the header of {name} differs from that of other files: {heads[file]}")

    inside, within = set(), dict.fromkeys(large.values(), False)
    for r in sorted((r for r in splits if r.file in within), key=lambda r: r.start):
        if within[r.file]:
            inside.add((r.file, r.start))
        within[r.file] = r.inside if within[r.file] else r.outside
    returns = {file for file in within if heads[file].endswith("\r")}
    found = lines.where(F.col("file").isin(list(within))).mapInArrow(partial(_records, inside=inside, returns=returns), "record string, file long, start long, first boolean")
    records = found.where("first IS NULL").select("record")
    if inside or any(within.values()):
        upto = Window.partitionBy("file").orderBy("start", "first")
        pieces = found.where("first IS NOT NULL").withColumn("number", F.count_if("first").over(upto))
        joined = pieces.groupBy("file", "number").agg(F.sort_array(F.collect_list(F.struct("start", "record"))).alias("pieces"))
        records = records.unionByName(joined.select(F.array_join("pieces.record", "\n").alias("record")))
    schema = ", ".join(f"`{n.replace('`', '``')}` string" for n in raw.columns)
    rows = records.select(F.inline(F.array(F.from_csv("record", schema, {**options, "lineSep": "\n"}))))
    return raw.where(~path.isin(list(large))).unionByName(rows)
