"""Tokenization of full documents using a vocabulary file from the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sunledger.llm import texts as tx
from sunledger.llm.frames import iter_slices
from sunledger.llm.ragged import Ragged, sizes_to_offsets, vstack
from sunledger.session import configure

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# The BPE merge loop is quadratic in word length.
_LONGEST_PLAIN_WORD = 100


def tokenize(
    docs: DataFrame, vocabulary: str | None = None, eos_id: int = 0
) -> DataFrame:
    """Return each row's ``doc_id`` and ``ids``: its token ids followed by ``eos_id``, as little-endian uint32.

    The ids match ``Tokenizer.encode(text, add_special_tokens=False)``; null texts are treated as empty. The
    ``vocabulary`` file, by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``, is read on the driver and
    broadcast to the executors.
    """
    path = (
        Path(vocabulary)
        if vocabulary
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    tokenizer_json = path.read_text(encoding="utf-8")
    broadcast_config = configure(docs.sparkSession).sparkContext.broadcast(
        (tokenizer_json, _get_merge_ranks(tokenizer_json))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _Encoder(*broadcast_config.value)
        for batch in batches:
            for row_slice in iter_slices(batch["text"], 1 << 22):
                ids = encoder.encode(batch["text"][row_slice])
                packed_ids = tx.as_binary(
                    Ragged(
                        ids.values.astype("<u4").view(np.uint8), ID_BYTES * ids.offsets
                    )
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": packed_ids}
                )

    text = F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit(""))).alias(
        "text"
    )
    tokens = docs.select(F.col("doc_id").cast("long"), text).mapInArrow(
        encode_batches, "doc_id long, ids binary"
    )
    return tokens.withColumn(
        "ids", F.concat("ids", F.lit(eos_id.to_bytes(ID_BYTES, "little")))
    )


class _Encoder:
    """Batch encoder that matches a tokenizer's output and is several times faster for plain byte-level BPE.

    In that case no token crosses the start of a word, so each distinct word in a batch is encoded once. Letter-only
    words also skip pre-tokenization and go directly to ``tiktoken``'s merge loop, using the same merge ranks.
    """

    def __init__(self, tokenizer_json: str, ranks: dict[bytes, int] | None) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.merger = ranks and tiktoken.Encoding(
            "words", pat_str="[^\n]+", mergeable_ranks=ranks, special_tokens={}
        )
        self.token_bytes = np.array([len(token) for token in ranks or ()])

    def encode(self, texts: pa.Array) -> Ragged:
        if not self.merger:
            return self._encode_each(texts)
        data = tx.encode_utf8(texts)
        starts = _word_starts(data)
        words = tx.as_binary(Ragged(data.values, starts)).dictionary_encode()
        distinct_words = words.dictionary.cast(pa.string())
        use_fast_path = pc.match_substring_regex(distinct_words, r"^ ?\pL+$").to_numpy(
            zero_copy_only=False
        )
        use_fast_path &= (
            pc.binary_length(distinct_words).to_numpy() <= _LONGEST_PLAIN_WORD
        )
        encoded_words = vstack(
            [
                self._merge(distinct_words.filter(use_fast_path)),
                self._encode_each(distinct_words.filter(~use_fast_path)),
            ]
        )
        word_to_row = (
            np.where(
                use_fast_path,
                use_fast_path.cumsum(),
                use_fast_path.sum() + (~use_fast_path).cumsum(),
            )
            - 1
        )
        ids = encoded_words.take(word_to_row[words.indices.to_numpy()])
        return Ragged(ids.values, ids.offsets[np.searchsorted(starts, data.offsets)])

    def _encode_each(self, texts: pa.Array) -> Ragged:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), np.uint32),
            sizes_to_offsets([len(row) for row in ids]),
        )

    def _merge(self, words: pa.Array) -> Ragged:
        data = tx.encode_utf8(words)
        ids = np.array(
            self.merger.encode_ordinary(
                tx.pad_rows(data, b"", b"\n").values.tobytes().decode()
            ),
            np.uint32,
        )
        return Ragged(
            ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), data.offsets)
        )


def _get_merge_ranks(tokenizer_json: str) -> dict[bytes, int] | None:
    """Map token bytes to ids if merging by lowest id provably matches the tokenizer; otherwise return ``None``.

    The results match when ids follow the merge order and each token's text encodes to that same token.
    """
    config = json.loads(tokenizer_json)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    if (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("use_regex", True),
            model.get("type"),
        )
        != ("ByteLevel", True, "BPE")
        or pre_tokenizer["add_prefix_space"]
        or any(config.get(step) for step in ("normalizer", "truncation", "padding"))
        or any(
            token["lstrip"] or token["rstrip"] or re.search(r"[\s.,]", token["content"])
            for token in added_tokens
        )
    ):
        return None
    # The vocabulary stores printable bytes as themselves and maps the rest to code points starting at 256.
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != tx.SPACE
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    alphabet = sorted(
        map(chr, [*printable, *byte_decoder]),
        key=lambda token: model["vocab"].get(token, -1),
    )
    tokens = [*alphabet, *("".join(pair).replace(" ", "") for pair in model["merges"])]
    encode = Tokenizer.from_str(tokenizer_json).model.tokenize
    if any(
        [piece.id for piece in encode(token)] != [rank]
        for rank, token in enumerate(tokens)
    ):
        return None
    return {
        token.translate(byte_decoder).encode("latin-1"): rank
        for rank, token in enumerate(tokens)
    }


def _word_starts(data: Ragged) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer always splits, followed by the end offset of the data.

    These are the space before a word, a full stop or comma after an ASCII letter, and the start of a line
    following one that ends in a full stop.
    """
    values = data.values
    # In UTF-8, every non-ASCII whitespace character starts with one of these lead bytes.
    is_non_space = (values > tx.SPACE) & ~tx.is_in(values, b"\xc2\xe1\xe2\xe3")
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[:-2] = (values[:-1] == tx.SPACE) & is_non_space[1:]
    is_boundary[1:-1] |= tx.is_between(values[:-1] | 0x20, "a", "z") & tx.is_in(
        values[1:], b".,"
    )
    is_boundary[2:-1] |= (
        (values[:-2] == ord(".")) & (values[1:-1] == ord("\n")) & is_non_space[2:]
    )
    is_boundary[data.offsets] = True
    return np.flatnonzero(is_boundary)
