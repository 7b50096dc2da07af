"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A folder holds numbered shards and a Parquet `manifest` that lists them. A shard is an Arrow IPC
file: a stream of record batches followed by a footer with the batch offsets. All batches except a
shard's last have the same number of rows, so any sequence can be located by division and read
zero-copy. Each row is one sequence:

    input_ids       fixed-size list of uint16, or uint32 for a large vocabulary
    attention_mask  fixed-size list of booleans, false for the padding at the end of a shard
    doc_ids         the documents that end in this sequence
    doc_ends        for each of those documents, the offset just past its end token

Documents are concatenated in id order and never span shards. Each task attempt writes a uniquely
named file, and the manifest lists only the attempt that Spark commits. A lost executor can
therefore leave an orphaned file, but never an incorrect shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow import parquet
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from letwatch.llm import corpus
from letwatch.llm.batches import to_list_array, owners, flatten_list_array
from letwatch.llm.tokenizing import Encoder
from letwatch.session import materialize, shuffle_partitions
from letwatch.sinks.files import ControlFile
from letwatch.tasks import Batches, resolve_file_system

MANIFEST = "manifest"
_MANIFEST_SCHEMA = (
    "shard bigint, file_name string, documents bigint, tokens bigint, sequences bigint, "
    "batch_sequences bigint"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: Encoder,
    *,
    sequence_length: int = 1024,
    batch_sequences: int = 512,
) -> DataFrame:
    """Encode the documents into `folder`, which must be new or empty, and return its manifest.

    Writes one shard per non-empty sorted partition. An empty or null text is encoded as just the
    end token. Every row is written, and rows that share an id are ordered by text. An empty input
    produces an empty manifest.
    """
    if sequence_length < 1 or batch_sequences < 1:
        raise ValueError("sequence_length and batch_sequences must be at least 1")
    output_dir = ControlFile(docs.sparkSession, folder)
    if output_dir.child_names():
        raise FileExistsError(f"{folder} is not empty")
    write_partition = partial(
        _write_shard,
        folder=output_dir.uri(),
        encoder=encoder.on_workers(docs.sparkSession),
        length=sequence_length,
        rows=batch_sequences,
    )
    partitioned_docs = corpus.select_texts(docs).repartitionByRange("doc_id")
    shards = partitioned_docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )
    cumulative_window = Window.partitionBy(F.lit(0)).orderBy("shard")
    offset_columns = {
        "first_token": F.sum("tokens").over(cumulative_window) - F.col("tokens"),
        "first_sequence": F.sum("sequences").over(cumulative_window)
        - F.col("sequences"),
    }
    materialize(shards, "shards").withColumns(offset_columns).write.parquet(
        f"{folder}/{MANIFEST}"
    )
    return docs.sparkSession.read.parquet(f"{folder}/{MANIFEST}")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: `doc_id`, its global token offset `start`, and `token_ids`."""
    shards = spark.read.parquet(f"{folder}/{MANIFEST}").select(
        "file_name", "first_token"
    )
    read_partition = partial(_read_shards, folder=ControlFile(spark, folder).uri())
    return shards.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, "doc_id bigint, start bigint, token_ids array<int>"
    )


class TokenFiles:
    """Random-access reader for the sequences in a local or mounted folder. Needs no Spark session."""

    def __init__(self, folder: str | Path):
        self._folder = Path(folder)
        self._shards = (
            parquet.read_table(self._folder / MANIFEST).sort_by("shard").to_pylist()
        )
        self._ends = np.cumsum(
            [shard["sequences"] for shard in self._shards], dtype=np.int64
        )
        self._readers: dict[str, pa.ipc.RecordBatchFileReader] = {}

    def __len__(self) -> int:
        return int(self._ends[-1]) if self._shards else 0

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask as views of the memory-mapped file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        shard = self._shards[np.searchsorted(self._ends, index, side="right")]
        file_name = shard["file_name"]
        if file_name not in self._readers:
            self._readers[file_name] = pa.ipc.open_file(
                pa.memory_map(str(self._folder / file_name))
            )
        batch_index, row = divmod(
            index - shard["first_sequence"], shard["batch_sequences"]
        )
        batch = self._readers[file_name].get_batch(batch_index)
        return (
            batch["input_ids"][row].values.to_numpy(),
            batch["attention_mask"][row].values,
        )


def _write_shard(
    batches: Batches, folder: str, encoder: Encoder, length: int, rows: int
) -> Batches:
    sequence_batches = _iter_sequence_batches(encoder.encode(batches), length, rows)
    if (first_batch := next(sequence_batches, None)) is None:
        return
    shard = TaskContext.get().partitionId()
    file_name = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    fs, path = resolve_file_system(folder)
    fs.create_dir(path)
    num_documents = num_tokens = num_sequences = 0
    with fs.open_output_stream(f"{path}/{file_name}") as file:
        with pa.ipc.new_file(file, first_batch.schema) as writer:
            for batch in chain([first_batch], sequence_batches):
                writer.write_batch(batch)
                num_documents += len(batch["doc_ids"].values)
                num_tokens += batch["attention_mask"].values.true_count
                num_sequences += len(batch)
    totals = {
        "documents": num_documents,
        "tokens": num_tokens,
        "sequences": num_sequences,
    }
    yield pa.RecordBatch.from_pylist(
        [{"shard": shard, "file_name": file_name, **totals, "batch_sequences": rows}]
    )


def _iter_sequence_batches(
    encoded: Iterable[tuple], length: int, rows: int
) -> Iterator[pa.RecordBatch]:
    """Pack the stream of encoded documents into batches of `rows` sequences."""
    tokens_per_batch = length * rows
    ids = np.empty(0, np.uint8)
    doc_ids = np.empty(0, np.int64)
    doc_ends = np.empty(0, np.int64)
    for batch, new_ids, offsets in encoded:
        doc_ids = np.append(doc_ids, batch["doc_id"].to_numpy())
        doc_ends = np.append(doc_ends, offsets[1:] + len(ids))
        ids = np.append(ids, new_ids)
        while len(ids) >= tokens_per_batch:
            num_complete = np.searchsorted(doc_ends, tokens_per_batch, side="right")
            yield _build_sequence_batch(
                ids[:tokens_per_batch],
                doc_ids[:num_complete],
                doc_ends[:num_complete],
                length,
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[num_complete:]
            doc_ends = doc_ends[num_complete:] - tokens_per_batch
    if len(ids):
        yield _build_sequence_batch(ids, doc_ids, doc_ends, length)


def _build_sequence_batch(
    ids: np.ndarray, doc_ids: np.ndarray, doc_ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    mask = np.arange(len(padded)) < len(ids)
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, length), side="right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, length),
            "doc_ids": to_list_array(doc_ids, list_offsets),
            "doc_ends": to_list_array(
                ((doc_ends - 1) % length + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _read_shards(batches: Batches, folder: str) -> Batches:
    fs, path = resolve_file_system(folder)
    for shard in [row for batch in batches for row in batch.to_pylist()]:
        with fs.open_input_file(f"{path}/{shard['file_name']}") as file:
            reader = pa.ipc.open_file(file)
            sequence_batches = map(reader.get_batch, range(reader.num_record_batches))
            yield from _reassemble_documents(sequence_batches, shard["first_token"])


def _reassemble_documents(sequence_batches: Batches, start: int) -> Batches:
    """Rebuild documents from a shard's sequences; `start` is the shard's global token offset."""
    buffered_ids: list[np.ndarray] = []
    for batch in sequence_batches:
        doc_ends, list_offsets = flatten_list_array(batch["doc_ends"])
        doc_ends = (
            doc_ends
            + owners(list_offsets) * batch["input_ids"].type.list_size
            + sum(map(len, buffered_ids))
        )
        unpadded = (
            batch["input_ids"].flatten().filter(batch["attention_mask"].flatten())
        )
        buffered_ids.append(unpadded.to_numpy().astype(np.int32))
        if len(doc_ends):
            ids = np.concatenate(buffered_ids)
            doc_offsets = np.append(0, doc_ends)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_ids"].flatten(),
                    "start": start + doc_offsets[:-1],
                    "token_ids": to_list_array(ids[: doc_ends[-1]], doc_offsets),
                }
            )
            buffered_ids = [ids[doc_ends[-1] :]]
            start = start + doc_ends[-1]
