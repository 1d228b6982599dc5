"""Build a globally sorted index of WARC archives using an external merge sort.

1. Each task reads an archive and writes its capture index lines as sorted runs.
2. Evenly spaced samples from the runs define the boundaries of balanced range partitions. A
   boundary is a full line, so a frequently captured URL may span partitions.
3. Each run is scanned once to find the byte offset at which each range starts.
4. One task per range merges its slice of every run through a loser tree into one part file.

Reading the part files in filename order yields captures sorted by URL key and timestamp.
"""

import io
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daymark.llm import loser_tree, task_files, warc_format
from daymark.llm.capture_lines import (
    CAPTURE_TYPES,
    DETAILS_SCHEMA,
    format_capture_line,
    build_url_key,
)
from daymark.llm.tasks import Batches, Columns, map_stream
from daymark.session import get_shuffle_partitions
from daymark.sinks.results import stage
from daymark.sinks.workspace import unique_name, new_work_folder
from daymark.sources import files

# Range boundaries are computed from a fixed number of samples per partition and sent to every task.
MAX_PARTS = 4096
_SAMPLES_PER_PART = 32
_LINES_PER_BATCH = 4096


class _Slice(NamedTuple):
    file: str
    offset: int
    n_lines: int


def write_capture_index(
    spark: SparkSession,
    archives: str,
    output: str,
    parts: int | None = None,
    run_lines: int = 250_000,
    fan_in: int = 128,
) -> None:
    """Write a CDXJ index of all responses and revisits in a ``write_archives`` output directory.

    Each task sorts ``run_lines`` lines or merges ``fan_in`` runs at a time, using multiple passes
    if needed. ``parts`` defaults to the session's shuffle partition count. Each capture produces
    one line, with ties broken by the rest of the line. A corrupt archive fails the job.
    """
    if fan_in < 2:
        raise ValueError("a merge takes at least two runs")
    parts = min(parts or get_shuffle_partitions(spark), MAX_PARTS)
    work_dir = task_files.create_output_folder(
        spark, new_work_folder(spark, "capture_runs")
    )
    manifest = task_files.read_manifest(spark, archives)
    n_captures = manifest.agg(F.sum("n_records")).first()[0] or 0
    spacing = max(n_captures // (parts * _SAMPLES_PER_PART), 1)

    sort_fn = partial(
        _write_sorted_runs,
        files.qualify_path(spark, archives),
        work_dir,
        run_lines,
        spacing,
    )
    schema = "file string, n_lines bigint, samples array<binary>"
    runs = stage(
        map_stream(task_files.repartition_by_file(manifest), sort_fn, schema), "runs"
    )
    slices = map_stream(
        task_files.repartition_by_file(runs.drop("samples")),
        partial(_slice_runs, _compute_range_boundaries(runs, parts)),
        "part int, file string, offset bigint, n_lines bigint",
    )
    merge_fn = partial(_merge_slices, work_dir, fan_in)
    map_stream(
        slices.repartitionById(parts, "part"), merge_fn, "line string"
    ).write.text(output)


def read_capture_index(
    spark: SparkSession, index_path: str, url: str | None = None
) -> DataFrame:
    """Read all captures in an index, or only those of ``url`` in chronological order.

    The columns are ``url_key``, ``captured_at`` and those of ``capture_lines.DETAILS_SCHEMA``.
    """
    lines = spark.read.text(index_path)
    if url is not None:
        lines = lines.where(
            F.col("value").startswith(f"{build_url_key(url)} ")
        ).orderBy("value")
    fields = F.split("value", " ", 3)
    return lines.select(
        fields[0].alias("url_key"),
        F.to_timestamp(F.concat(fields[1], F.lit("Z")), "yyyyMMddHHmmssX").alias(
            "captured_at"
        ),
        F.inline(F.array(F.from_json(fields[2], DETAILS_SCHEMA, {"mode": "FAILFAST"}))),
    )


def read_payloads(captures: DataFrame, archives: str) -> DataFrame:
    """Return ``page_id`` and ``payload`` for each response in ``captures``, read by byte offset."""
    archive_dir = files.qualify_path(captures.sparkSession, archives)

    def fetch_payloads(batches: Batches) -> Iterator[Columns]:
        for filename, file_rows in groupby(_rows(batches), lambda row: row["filename"]):
            with task_files.open_file(f"{archive_dir}/{filename}") as file:
                while rows := list(islice(file_rows, 64)):
                    records = (
                        next(warc_format.iter_records(file, row["offset"]))
                        for row in rows
                    )
                    yield [row["page_id"] for row in rows], [
                        record.http()[1] for record in records
                    ]

    responses = captures.where("record_type = 'response'").select(
        "page_id", "filename", "offset"
    )
    sorted_responses = responses.orderBy("filename", "offset")
    return map_stream(
        sorted_responses, fetch_payloads, "page_id bigint, payload binary"
    )


def _write_sorted_runs(
    archives: str, work: str, run_lines: int, spacing: int, batches: Batches
) -> Iterator[Columns]:
    for row in _rows(batches):
        with task_files.open_file(f"{archives}/{row['file']}") as file:
            lines = (
                format_capture_line(record, row["file"])
                for record in warc_format.iter_records(io.BufferedReader(file, 1 << 22))
                if record.fields["warc-type"] in CAPTURE_TYPES
            )
            while run := sorted(islice(lines, run_lines)):
                # Vary the starting offset so that runs do not all sample the same quantiles.
                samples = run[sum(map(len, run)) % spacing :: spacing]
                yield [_write_run(run, work).file], [len(run)], [samples]


def _compute_range_boundaries(runs: DataFrame, parts: int) -> list[bytes]:
    samples = runs.select(F.explode("samples").alias("line"))
    sampled_rows = (
        samples.orderBy(F.xxhash64("line"))
        .limit(2 * parts * _SAMPLES_PER_PART)
        .collect()
    )
    lines = sorted(bytes(row.line) for row in sampled_rows)
    step = max(math.ceil(len(lines) / parts), 1)
    return lines[step::step]


def _slice_runs(borders: list[bytes], batches: Batches) -> Iterator[Columns]:
    for run in _rows(batches):
        offset, slices = 0, []
        full_run = _Slice(run["file"], 0, run["n_lines"])
        for partition_id, lines in groupby(
            _read_lines(full_run), partial(bisect_right, borders)
        ):
            sizes = [len(line) for line in lines]
            slices.append((partition_id, run["file"], offset, len(sizes)))
            offset += sum(sizes)
        yield zip(*slices)


def _merge_slices(work: str, fan_in: int, batches: Batches) -> Iterator[Columns]:
    slices = [
        _Slice(row["file"], row["offset"], row["n_lines"]) for row in _rows(batches)
    ]
    while len(slices) > fan_in:
        slices = [*slices[fan_in:], _write_run(_merged(slices[:fan_in]), work)]
    merged = _merged(slices)
    while lines := [line[:-1] for line in islice(merged, _LINES_PER_BATCH)]:
        yield (lines,)


def _merged(slices: list[_Slice]) -> Iterator[bytes]:
    return loser_tree.merge([_read_lines(run) for run in slices])


def _write_run(lines: Iterable[bytes], work: str) -> _Slice:
    path = f"{work}/{unique_name('run')}.cdxj"
    n_lines = 0
    with task_files.create_file(path) as file:
        for line in lines:
            file.write(line)
            n_lines += 1
    return _Slice(path, 0, n_lines)


def _read_lines(run: _Slice) -> Iterator[bytes]:
    with task_files.open_file(run.file) as file:
        file.seek(run.offset)
        yield from islice(io.BufferedReader(file, task_files.BUFFER_BYTES), run.n_lines)


def _rows(batches: Batches) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())
