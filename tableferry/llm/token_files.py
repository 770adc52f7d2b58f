"""Store a tokenised corpus as flat binary files that a training job can memory-map.

Each part of the corpus consists of three headerless, little-endian files:

- ``<part>.tokens``: the concatenated token ids of its documents, unsigned, 2 or 4 bytes each;
- ``<part>.offsets``: each document's start offset plus the final end offset, unsigned 64-bit;
- ``<part>.ids``: the document ids, signed 64-bit. Null ids sort last and are omitted.

The ``manifest`` Parquet table lists the parts with their global document and token offsets. It is
written last and references only the output of successful tasks, so orphaned files from a lost
executor are never read.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tableferry.errors import TargetExists
from tableferry.llm.arrays import (
    CHUNK_BYTES,
    pack_binary,
    slice_by_size,
    rebatch_by_text_size,
)
from tableferry.llm.documents import select_id_and_text
from tableferry.llm.groups import chunk_duplicates, exclusive_prefix_sum
from tableferry.llm.tasks import Batches, compute_num_groups, map_batches
from tableferry.llm.tokenizer import Vocabulary
from tableferry.storage import FileSystem, join_uri, to_spark_uri

TOKENS_PER_TASK = 1 << 24

PART_SCHEMA = pa.schema(
    {
        "part": pa.string(),
        "id_bytes": pa.int32(),
        "documents": pa.int64(),
        "tokens": pa.int64(),
    }
)
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "start": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
    }
)


def write_token_files(docs: DataFrame, uri: str, vocabulary: Vocabulary) -> None:
    """Tokenise each full text, append the end-of-document id, and write in ascending ``doc_id`` order.

    ``uri`` must be a directory accessible to all executors, on a shared mount or an Arrow-supported
    file system. Raises ``TargetExists`` if it already contains a complete corpus.

    Null or empty text produces only the end-of-document id. Null ids sort last, rows with duplicate
    ids are all written, shortest first, and other columns are ignored. Empty input produces an
    empty manifest.
    """
    spark = docs.sparkSession
    manifest_uri = join_uri(uri, "manifest")
    if FileSystem(spark, manifest_uri).visible_names(manifest_uri):
        raise TargetExists(f"{uri} holds token files already")
    sort_keys = [F.col("doc_id").asc_nulls_last(), F.length("text"), F.xxhash64("text")]
    partitioned_df = chunk_duplicates(
        select_id_and_text(docs), "doc_id"
    ).repartitionByRange(*sort_keys, "first_copy")
    sorted_df = partitioned_df.drop("first_copy").sortWithinPartitions(*sort_keys)
    write_part = partial(
        _write_part, folder=_TaskDirectory.at(spark, uri), vocabulary=vocabulary
    )
    # The manifest has one row per task. Write it as a single file so that the commit is atomic.
    parts_df = map_batches(sorted_df, write_part, PART_SCHEMA).repartition(1)
    part_window = Window.orderBy("part")
    offset_columns = {
        "first_document": exclusive_prefix_sum(F.col("documents"), part_window),
        "first_token": exclusive_prefix_sum(F.col("tokens"), part_window),
    }
    parts_df.withColumns(offset_columns).write.mode("append").parquet(manifest_uri)


def read_token_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read a tokenised corpus, combining small parts per task. Mounted files are memory-mapped.

    Returns ``doc_id``, ``start`` (the document's global token offset), ``n_tokens`` and
    ``token_ids``, packed as little-endian uint32 regardless of their width on disk.
    """
    manifest_df = spark.read.parquet(join_uri(uri, "manifest"))
    read_parts = partial(_read_parts, folder=_TaskDirectory.at(spark, uri))
    num_parts, num_tokens = manifest_df.agg(F.count("*"), F.sum("tokens")).first()
    num_tasks = (
        min(num_parts, compute_num_groups(manifest_df, num_tokens, TOKENS_PER_TASK))
        if num_parts
        else 1
    )
    return map_batches(manifest_df.repartition(num_tasks), read_parts, DOCUMENT_SCHEMA)


@dataclass(frozen=True)
class _TaskDirectory:
    """A directory accessed by tasks: a local path if mounted, otherwise an Arrow-compatible URI."""

    location: str

    @classmethod
    def at(cls, spark: SparkSession, uri: str) -> _TaskDirectory:
        uri = to_spark_uri(uri)
        filesystem = FileSystem(spark, uri)
        qualified_uri = filesystem.qualified(uri)
        if qualified_uri.startswith("file:"):
            return cls(filesystem.absolute_path(uri))
        return cls(re.sub("^s3a:", "s3:", qualified_uri))

    def create(self, name: str) -> pa.NativeFile:
        filesystem, path = fs.FileSystem.from_uri(self.location)
        filesystem.create_dir(path)
        return filesystem.open_output_stream(f"{path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        filesystem, path = fs.FileSystem.from_uri(self.location)
        if isinstance(filesystem, fs.LocalFileSystem):
            return pa.memory_map(f"{path}/{name}")
        return filesystem.open_input_file(f"{path}/{name}")


def _write_part(
    batches: Batches, folder: _TaskDirectory, vocabulary: Vocabulary
) -> Batches:
    chunks = rebatch_by_text_size(batches)
    first_chunk = next(chunks, None)
    if first_chunk is None:
        return
    encoder = vocabulary.encoder()
    # Use a unique name per task attempt so that retries never collide with partially written files.
    part_name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}"
    num_docs = num_tokens = 0
    with (
        folder.create(f"{part_name}.tokens") as token_file,
        folder.create(f"{part_name}.offsets") as offset_file,
        folder.create(f"{part_name}.ids") as id_file,
    ):
        offset_file.write(np.zeros(1, "<u8"))
        for chunk in chain([first_chunk], chunks):
            token_ids, offsets = encoder.encode_documents(chunk["text"])
            token_file.write(token_ids)
            offset_file.write((num_tokens + offsets[1:]).astype("<u8"))
            id_file.write(chunk["doc_id"].drop_null().to_numpy().astype("<i8"))
            num_docs, num_tokens = num_docs + chunk.num_rows, num_tokens + len(
                token_ids
            )
    yield pa.record_batch(
        [[part_name], [encoder.dtype.itemsize], [num_docs], [num_tokens]], PART_SCHEMA
    )


def _read_parts(batches: Batches, folder: _TaskDirectory) -> Batches:
    for part in (row for batch in batches for row in batch.to_pylist()):
        part_name = part["part"]
        id_bytes = part["id_bytes"]
        with (
            folder.open(f"{part_name}.tokens") as token_file,
            folder.open(f"{part_name}.offsets") as offset_file,
            folder.open(f"{part_name}.ids") as id_file,
        ):
            file_sizes = token_file.size(), offset_file.size()
            if file_sizes != (id_bytes * part["tokens"], 8 * (part["documents"] + 1)):
                raise OSError(
                    f"the files of {part_name} do not have the sizes that the manifest gives"
                )
            offsets = np.frombuffer(offset_file.read_buffer(), "<i8")
            non_null_ids = pa.array(np.frombuffer(id_file.read(), "<i8"))
            null_ids = pa.nulls(
                part["documents"] - len(non_null_ids), non_null_ids.type
            )
            doc_ids = pa.concat_arrays([non_null_ids, null_ids])
            for doc_slice in slice_by_size(np.diff(offsets), CHUNK_BYTES // 4):
                bounds = offsets[doc_slice.start : doc_slice.stop + 1]
                data = token_file.read_buffer(id_bytes * int(bounds[-1] - bounds[0]))
                token_ids = pack_binary(
                    np.frombuffer(data, f"<u{id_bytes}").astype("<u4"),
                    bounds - bounds[0],
                )
                starts = part["first_token"] + bounds[:-1]
                yield pa.record_batch(
                    [doc_ids[doc_slice], starts, np.diff(bounds), token_ids],
                    DOCUMENT_SCHEMA,
                )
