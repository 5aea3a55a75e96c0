"""Reassemble CSV records from input splits that Spark creates at arbitrary line boundaries.

Whether a line ends inside a quoted field depends on whether it started inside one. Each line is
therefore a state transition function, and these functions compose. The first scan reduces each
split to one transition, and a prefix scan over a file's splits determines which start inside
quotes. A second scan then concatenates lines into records within each split. Only the first and
last fragments of each split are shuffled.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    assert_true,
    col,
    collect_list,
    concat,
    count_if,
    decode,
    desc,
    left,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
    validate_utf8,
    when,
    xxhash64,
)

from tablewright.errors import SchemaError
from tablewright.session import shared_folder, register_pickle_by_value
from tablewright.sources.csv import CsvFormat
from tablewright.tables.storage import MetadataStore, StagedRows

_SPLIT_SUMMARY_SCHEMA = "split BIGINT, file_name STRING, start BIGINT, if_outside BOOLEAN, if_inside BOOLEAN"
_RECORD_TOO_LARGE_MESSAGE = (
    "Malformed CSV: a record passes max_record_bytes, perhaps for a stray quote, in "
)
_RECORD_PARTS_SCHEMA = """file_name STRING, start BIGINT, is_first BOOLEAN, begins BOOLEAN, is_edge BOOLEAN,
    text STRING"""


def stage_record_parts(
    spark: SparkSession,
    path: str,
    csv: CsvFormat,
    multiline: bool,
    skip_blank_lines: bool = False,
) -> StagedRows:
    """Stage each split's complete records separately from its boundary fragments.

    The boundary fragments are the split's first record and any incomplete trailing record.
    """
    lines = _read_split_lines(spark, path, csv)
    register_pickle_by_value()
    open_splits = np.empty(0, np.int64)
    if multiline:
        quote_stays_open = csv.leaves_quote_open(concat(lit(csv.quote), "text"))
        lines = lines.withColumns(
            {
                "if_outside": csv.leaves_quote_open(lines.text),
                "if_inside": ~lines.text.contains(csv.quote) | quote_stays_open,
            }
        )
        open_splits = _find_splits_inside_quotes(lines.drop("text"))
    else:
        lines = lines.withColumns(
            dict.fromkeys(["if_outside", "if_inside"], lit(False))
        )
    blank_values = [""] if csv.line_terminator else ["", "\r"]
    lines = lines.withColumn(
        "may_skip", lit(skip_blank_lines) & lines.text.isin(blank_values)
    )
    parts = lines.mapInArrow(
        partial(_join_lines, open_splits=open_splits, csv=csv), _RECORD_PARTS_SCHEMA
    )
    return StagedRows(
        MetadataStore(spark, shared_folder(spark)), parts, partition_by="is_edge"
    )


def assemble_records(parts: DataFrame, csv: CsvFormat) -> tuple[DataFrame, DataFrame]:
    """Return the headers and data records, in the line schema of :mod:`tablewright.sources.csv`.

    Only headers have a ``line_no``, because the number of lines preceding a split is unknown.
    """
    file_window = Window.partitionBy("file_name").orderBy("start", desc("is_first"))
    record_size = F.sum(octet_length("text")).over(
        Window.partitionBy("file_name", "number")
    )
    error_message = concat(lit(_RECORD_TOO_LARGE_MESSAGE), "file_name")
    size_check = assert_true(col("size") <= csv.max_record_bytes, error_message)
    sorted_fragments = sort_array(collect_list(struct("start", "text")))["text"]
    boundary_records = (
        parts.filter("is_edge")
        .withColumn("number", count_if("begins").over(file_window))
        .withColumn("size", record_size)
        .filter(size_check.isNull())
        .groupBy("file_name", "number")
        .agg(array_join(sorted_fragments, csv.line_terminator or "\n").alias("text"))
    )

    def to_lines(df: DataFrame, line_no: int | None) -> DataFrame:
        text = col("text")
        if csv.line_terminator is None:
            text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
                text
            )
        line_no_col = lit(line_no).cast("int").alias("line_no")
        return df.select("file_name", line_no_col, text.alias("line_text"))

    data_lines = to_lines(boundary_records.filter("number > 1"), None)
    data_lines = data_lines.union(to_lines(parts.filter("NOT is_edge"), None))
    return to_lines(boundary_records.filter("number = 1"), 1), data_lines


def _read_split_lines(spark: SparkSession, path: str, csv: CsvFormat) -> DataFrame:
    """Read lines with their split IDs, using a session with deterministic split boundaries."""
    terminator = csv.line_terminator or "\n"
    encoding = codecs.lookup(csv.encoding).name
    if terminator.encode(encoding) != terminator.encode():
        raise ValueError(f"Files in {csv.encoding} cannot be split; use read_csv")
    # Pin the parallelism: by default, split sizes depend on the current number of executors.
    parallelism = str(spark.sparkContext.defaultParallelism)
    session = spark.newSession()
    read_settings = {
        name: value
        for name, value in spark.conf.getAll.items()
        if _is_read_setting(name)
    }
    for name, value in (
        {"spark.sql.files.minPartitionNum": parallelism} | read_settings
    ).items():
        session.conf.set(name, value)
    text = col("value")
    if encoding != "utf-8":
        text = decode(text.cast("binary"), csv.encoding)
    return session.read.text(path, lineSep=terminator).select(
        xxhash64("_metadata.file_path", "_metadata.file_block_start").alias("split"),
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("start"),
        validate_utf8(text).alias("text"),
    )


def _is_read_setting(setting: str) -> bool:
    return setting.startswith(("fs.", "spark.sql.files.", "spark.sql.execution.arrow."))


def _find_splits_inside_quotes(lines: DataFrame) -> np.ndarray:
    """Return the sorted IDs of splits that start inside a quoted field.

    This collects eight bytes per such split, which is less than Spark's own split list uses.
    """
    quote_states = (
        lines.mapInArrow(_summarize_splits, _SPLIT_SUMMARY_SCHEMA)
        .groupBy("file_name")
        .applyInArrow(_resolve_file_quote_states, "split BIGINT, unclosed STRING")
        .toArrow()
    )
    if malformed_files := quote_states["unclosed"].drop_null().to_pylist():
        raise SchemaError(
            f"Malformed CSV in {min(malformed_files)}: a quote is still open at the end"
        )
    return np.sort(quote_states["split"].to_numpy())


def _compute_quote_states(
    transitions: pa.RecordBatch | pa.Table, starts_in_quotes: bool
) -> np.ndarray:
    """Return whether a quote is open after each consecutive line or split."""
    if_outside = np.append(starts_in_quotes, transitions["if_outside"])
    if_inside = np.append(starts_in_quotes, transitions["if_inside"])
    # Each transition either resets the state to a constant, preserves it or toggles it.
    toggles = np.cumsum(if_outside & ~if_inside)
    last_reset = np.maximum.accumulate(
        np.where(if_outside == if_inside, np.arange(len(toggles)), 0)
    )
    return (if_outside[last_reset] ^ ((toggles - toggles[last_reset]) % 2 == 1))[1:]


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, Iterator[pa.RecordBatch]]]:
    def slice_by_split(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        boundaries = np.flatnonzero(np.diff(batch["split"].to_numpy())) + 1
        return (
            batch[start:end]
            for start, end in pairwise([0, *boundaries.tolist(), len(batch)])
        )

    chunks = (chunk for batch in batches for chunk in slice_by_split(batch))
    return groupby(
        chunks,
        lambda chunk: chunk.select(["split", "file_name", "start"])[:1].to_pydict(),
    )


def _summarize_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in _group_by_split(batches):
        states = [False, True]
        for chunk in chunks:
            states = [bool(_compute_quote_states(chunk, state)[-1]) for state in states]
        yield pa.record_batch(
            split | {"if_outside": states[:1], "if_inside": states[1:]}
        )


def _resolve_file_quote_states(splits: pa.Table) -> pa.Table:
    """Return the splits that start inside quotes, plus the file name if a quote is open at EOF."""
    splits = splits.sort_by("start")
    next_split_ids = pa.array([*splits["split"].to_pylist()[1:], None], pa.int64())
    unclosed = pa.array([None] * (len(splits) - 1) + [splits["file_name"][0].as_py()])
    return pa.table({"split": next_split_ids, "unclosed": unclosed}).filter(
        _compute_quote_states(splits, False)
    )


def _join_lines(
    batches: Iterator[pa.RecordBatch], open_splits: np.ndarray, csv: CsvFormat
) -> Iterator[pa.RecordBatch]:
    def build_batch(
        split: dict, lines: pa.Array, offsets: np.ndarray, **flags: bool
    ) -> pa.RecordBatch:
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, lines), csv.line_terminator or "\n"
        )
        values = {
            "file_name": split["file_name"][0],
            "start": split["start"][0],
            **flags,
        }
        columns = {
            name: pa.repeat(value, len(joined)) for name, value in values.items()
        }
        return pa.record_batch(columns | {"text": joined})

    for split, chunks in _group_by_split(batches):
        in_quotes = split["split"][0] in open_splits
        starts_record = not in_quotes
        is_first = True
        pending_lines = pa.array([], pa.string())
        for chunk in chunks:
            quote_states = _compute_quote_states(chunk, in_quotes)
            keep_mask = quote_states | ~chunk["may_skip"].to_numpy(zero_copy_only=False)
            if not keep_mask.any():
                continue
            chunk = chunk.filter(keep_mask)
            quote_states = quote_states[keep_mask]
            offsets = np.append(
                0, np.flatnonzero(~quote_states) + len(pending_lines) + 1
            ).astype(np.int32)
            lines = pa.concat_arrays([pending_lines, chunk["text"].cast(pa.string())])
            in_quotes = bool(quote_states[-1])
            pending_lines = lines[int(offsets[-1]) :]
            if pending_lines.nbytes > csv.max_record_bytes:
                raise ValueError(_RECORD_TOO_LARGE_MESSAGE + split["file_name"][0])
            if is_first and len(offsets) > 1:
                yield build_batch(
                    split,
                    lines,
                    offsets[:2],
                    is_first=True,
                    begins=starts_record,
                    is_edge=True,
                )
                starts_record, is_first, offsets = True, False, offsets[1:]
            if len(offsets) > 1:
                yield build_batch(
                    split, lines, offsets, is_first=False, begins=True, is_edge=False
                )
        if len(pending_lines):
            offsets = np.array([0, len(pending_lines)], np.int32)
            yield build_batch(
                split,
                pending_lines,
                offsets,
                is_first=is_first,
                begins=starts_record,
                is_edge=True,
            )
