"""Byte-level BPE with transducer-based encoding and streaming decoding."""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from ledgerflow.llm.arrays import slice_by_size, flat_bytes, lengths_to_offsets
from ledgerflow.llm.pieces import PieceCache, iter_piece_batches
from ledgerflow.llm.tokens.boundaries import between_words, nowhere
from ledgerflow.llm.tokens.splitting import RegexSplitter
from ledgerflow.llm.tokens.transducer import MergeTransducer
from ledgerflow.llm.tokens.utf8 import Utf8StreamDecoder
from ledgerflow.llm.tokens.vocabulary import SPLIT_PATTERN, parse_ranks
from ledgerflow.llm.workers import BATCH_BYTES, map_texts, prepare_workers

_ID_BYTES = 4
_IDS_PER_CHUNK = 1 << 16


def with_token_ids(
    documents: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `token_ids` by encoding each full text with the `.tiktoken` file at `ranks_path`.

    Each match of `pattern` is encoded separately, with no special tokens. Null and empty texts produce
    an empty array. Rows are encoded independently, regardless of `doc_id`, without a shuffle.
    """
    spark = documents.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec(ranks_path, pattern))
    return documents.withColumn(
        "token_ids",
        map_texts(spark, lambda texts: codec.value.encode(texts), "array<int>"),
    )


def with_decoded_text(df: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `token_ids`.

    A null array decodes to an empty string. Null or unknown ids and invalid UTF-8 bytes decode to U+FFFD.
    """
    prepare_workers(df.sparkSession)
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(ranks_path))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield from map(
                codec.value.decode,
                slice_by_size(ids, _lengths(ids), BATCH_BYTES // _ID_BYTES),
            )

    return df.withColumn("decoded", arrow_udf(decode, "string")("token_ids"))


def with_round_trip(
    documents: DataFrame, ranks_path: str | Path, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add `round_trip`, a struct of `token_ids` and `decoded` as above, using one Python UDF instead of two."""
    spark = documents.sparkSession
    codec = spark.sparkContext.broadcast(BytePairCodec(ranks_path, pattern))

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.value.decode(ids)], ["token_ids", "decoded"]
        )

    return documents.withColumn(
        "round_trip",
        map_texts(spark, encode_and_decode, "token_ids array<int>, decoded string"),
    )


class BytePairCodec:
    """BPE codec that is serialised with the raw ranks file and builds its lookup tables lazily on first use."""

    def __init__(self, ranks_path: str | Path, pattern: str = SPLIT_PATTERN):
        self._content = Path(ranks_path).read_bytes()
        self._split = RegexSplitter(pattern)
        self._boundaries = between_words if pattern == SPLIT_PATTERN else nowhere

    def encode(self, texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> pa.Array:
        ids = [np.empty(0, np.int32)]
        byte_counts = np.zeros(len(texts), np.int64)
        for text_indices, pieces in iter_piece_batches(
            texts, self._boundaries, batch_bytes
        ):
            packed, offsets = flat_bytes(self._packed_ids(pieces))
            ids.append(packed.view(np.int32))
            np.add.at(byte_counts, text_indices, np.diff(offsets))
        return pa.ListArray.from_arrays(
            lengths_to_offsets(byte_counts // _ID_BYTES), np.concatenate(ids)
        )

    def decode(self, sequences: pa.Array) -> pa.Array:
        ids = sequences.flatten().fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(lengths_to_offsets(_lengths(sequences)).tolist()):
            chunks = (
                ids[offset : min(offset + _IDS_PER_CHUNK, stop)]
                for offset in range(start, stop, _IDS_PER_CHUNK)
            )
            texts.append("".join(self.decode_stream(chunks)))
        return pa.array(texts, pa.string())

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush any buffered bytes."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._spellings) - 1
        for chunk in chunks:
            # Viewed as unsigned, negative ids are also out of vocabulary.
            clamped_ids = np.minimum(
                np.asarray(chunk, np.int64).view(np.uint64), unknown_id
            )
            data, _ = flat_bytes(self._spellings.take(clamped_ids))
            yield decoder.feed(data.tobytes())
        yield decoder.finish()

    @cached_property
    def _packed_ids(self) -> PieceCache:
        transducer = MergeTransducer(parse_ranks(self._content))

        def encode(pieces: list[str]) -> list[bytes]:
            return [
                b"".join(map(transducer.encode, self._split(piece))) for piece in pieces
            ]

        return PieceCache(encode, pa.large_binary())

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a final entry for all unknown ids."""
        tokens = {rank: token for token, rank in parse_ranks(self._content).items()}
        return pa.array(
            [tokens.get(rank, "�".encode()) for rank in range(max(tokens) + 2)],
            pa.large_binary(),
        )


def _lengths(sequences: pa.Array) -> np.ndarray:
    return sequences.value_lengths().fill_null(0).to_numpy()
