"""Pack token pieces into sequences of fixed length with few gaps.

Pieces of equal length are interchangeable, so the plan is made over a
histogram: best-fit decreasing places whole runs of equal pieces at once and
never sees a document. Each piece then takes the planned slot of its rank among
the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pixellog.llm.positions import number_within
from pixellog.session import cut_lineage, ship_package

# The word pattern that belongs to the byte-level vocabulary.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Vocabulary(NamedTuple):
    """Ids of byte tokens, and of special tokens, which are found whole in a text; the tokenizer file that has both."""

    ranks: dict[bytes, int]
    special_tokens: dict[str, int]
    definition: str


def read_ranks(path: str) -> dict[bytes, int]:
    """Vocabulary of a rank file: lines of a base64 token and its id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def read_special_tokens(path: str) -> dict[str, int]:
    """Tokens that a tokenizer file adds to its vocabulary, and their ids."""
    with open(path, encoding="utf-8") as file:
        added = json.load(file)["added_tokens"]
    for token in added:
        if token["lstrip"] or token["rstrip"] or token["single_word"]:
            raise ValueError(f"{path}: {token['content']} depends on the text around it, which is not supported")
    return {token["content"]: token["id"] for token in added}


class Coder:
    """Turns texts into ids: the same ones as the tokenizer file gives, but faster."""

    def __init__(self, vocabulary: Vocabulary):
        ranks, special_tokens, self.definition = vocabulary
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special_tokens)

    def ids(self, text: str) -> list[int]:
        try:
            return self.fast.encode(text, allowed_special="all")
        except ValueError:
            # Its pattern gives up on white space of about a million signs.
            return Tokenizer.from_str(self.definition).encode(text, add_special_tokens=False).ids


def token_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int, columns: list[str]
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``capacity``.

    Each document ends with ``end_id``. Only documents longer than ``capacity``
    are cut; all their pieces are full but the first. Returns ``columns`` of the
    document with ``piece``, ``start``, ``length`` and ``ids``, the ids as
    unsigned 32-bit little-endian numbers. Null text counts as empty, whose only
    id is ``end_id``. A special token written in a text becomes its single id.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(vocabulary)
    kept = documents.select(F.coalesce("text", F.lit("")).alias("_text"), *columns)
    fields = [f"{name} {kind}" for name, kind in kept.dtypes[1:]]
    schema = ", ".join([*fields, "piece int", "start long", "length long", "ids binary"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            rows = []
            for place, text in enumerate(batch.column(0).to_pylist()):
                ids = np.array([*coder.ids(text), end_id], "<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(min(first, len(ids)), len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(bounds, bounds[1:])):
                    rows.append((place, piece, start, end - start, ids[start:end].tobytes()))
            if not rows:
                continue
            place, piece, start, length, ids = zip(*rows)
            documents_ = [column.take(pa.array(place)) for column in batch.columns[1:]]
            pieces = [pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(ids)]
            names = [*batch.schema.names[1:], "piece", "start", "length", "ids"]
            yield pa.RecordBatch.from_arrays([*documents_, *pieces], names)

    return kept.mapInArrow(cut, schema)


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over a histogram of lengths.

    Returns runs ``(length, first_rank, count, first_sequence, offset)``: pieces
    of that length with these ranks go to consecutive sequences at that offset.
    The number of runs depends on the lengths that occur, not on the counts.
    """
    # Runs of sequences with equal room left: room -> [(first_sequence, count)].
    open_runs: dict[int, list[tuple[int, int]]] = {}
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = min((room for room in open_runs if room >= length), default=None)
            if room is None:
                per_sequence = capacity // length
                room, fresh = capacity, -(-left // per_sequence)
                open_runs[room] = [(sequences, fresh)]
                sequences += fresh
            first, size = open_runs[room].pop()
            taken = min(size, left)
            if size > taken:
                open_runs[room].append((first + taken, size - taken))
            if not open_runs[room]:
                del open_runs[room]
            plan.append((length, rank, taken, first, capacity - room))
            if room > length:
                open_runs.setdefault(room - length, []).append((first, taken))
            rank, left = rank + taken, left - taken
    return plan


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled from offset 0 without gaps. Only the counts of the
    lengths, at most ``capacity`` of them, reach the driver.
    """
    ranked = cut_lineage(number_within(pieces, "length", "_rank"))
    counts = {row["length"]: row["count"] for row in ranked.groupBy("length").count().collect()}
    runs = [(length, (rank, count, first, offset)) for length, rank, count, first, offset in plan_sequences(counts, capacity)]
    by_length: dict[int, list] = {}
    for length, run in runs:
        by_length.setdefault(length, []).append(run)
    schema = "_length long, _runs array<struct<rank: long, count: long, first: long, offset: long>>"
    plan = ranked.sparkSession.createDataFrame(list(by_length.items()), schema)
    run = F.filter("_runs", lambda r: (r["rank"] <= F.col("_rank")) & (F.col("_rank") < r["rank"] + r["count"]))[0]
    return (
        ranked.join(F.broadcast(plan), F.col("length") == F.col("_length"))
        .withColumn("_run", run)
        .withColumn("sequence_id", F.col("_run.first") + F.col("_rank") - F.col("_run.rank"))
        .withColumn("offset", F.col("_run.offset"))
        .drop("_rank", "_run", "_runs", "_length")
    )


def default_vocabulary() -> Vocabulary:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    with open(f"{path}.json", encoding="utf-8") as file:
        return Vocabulary(read_ranks(f"{path}.tiktoken"), read_special_tokens(f"{path}.json"), file.read())


def pack_documents(
    documents: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Where each piece of each document goes, without its ids.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.
    Rows that repeat an id are packed each on their own.
    """
    pieces = token_pieces(documents, vocabulary or default_vocabulary(), capacity, end_id, ["doc_id"])
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity)


def packed_sequences(
    documents: DataFrame, capacity: int = 1024, end_id: int = 2, vocabulary: Vocabulary | None = None
) -> DataFrame:
    """Training sequences: ``sequence_id, input_ids, doc_ids, starts``.

    ``input_ids`` has at most ``capacity`` ids; ``starts`` holds the offset of
    each piece in it and ``doc_ids`` the document that it comes from.
    """
    pieces = token_pieces(documents, vocabulary or default_vocabulary(), capacity, end_id, ["doc_id"])
    packed = pack_pieces(pieces.select("doc_id", "length", "ids"), capacity)
    # A sequence has at most ``capacity`` pieces, since each holds an id.
    in_order = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(in_order.alias("pieces")).select(
        "sequence_id", "pieces.ids", F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.offset").alias("starts")
    )

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, ids, *others = batch.columns
            joined = [np.frombuffer(b"".join(pieces), "<i4") for pieces in ids.to_pylist()]
            columns = [number, pa.array(joined, pa.list_(pa.int32())), *others]
            yield pa.RecordBatch.from_arrays(columns, ["sequence_id", "input_ids", "doc_ids", "starts"])

    return sequences.mapInArrow(join, "sequence_id long, input_ids array<int>, doc_ids array<long>, starts array<long>")
