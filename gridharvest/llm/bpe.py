"""Byte-level BPE tokenizer: encodes text with a lazily built transducer and decodes ids with a UTF-8 state machine."""

import os
from base64 import b64decode
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from gridharvest.llm.arrays import to_binary_array, flatten_binary_array
from gridharvest.llm.bpe_transducer import BoundedCache, BpeTransducer
from gridharvest.llm.tasks import TEXT_BYTES, with_computed_column
from gridharvest.llm.utf8_stream import Utf8StreamDecoder

# Pre-tokenization pattern for the 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
# Maximum number of words whose token ids are cached per worker.
WORD_CACHE_SIZE = 1 << 18
CHUNK_TOKENS = 2048

# Letters and numbers assigned after Unicode 16, the version tiktoken 0.14 uses for splitting. They are excluded from
# both character classes so that the `regex` module's newer Unicode tables don't change any token ids.
_NEWER_UNICODE_RANGES = (
    "0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 "
    "10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 "
    "16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 "
    "1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 "
    "1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F"
)
_NEWER_UNICODE_CHARS = regex.sub(
    r"(\w+) ?", lambda match: chr(int(match[1], 16)), _NEWER_UNICODE_RANGES
)
_PRETOKENIZE_REGEX = regex.compile(
    regex.sub(r"\\p\{[LN]\}", rf"[\g<0>--[{_NEWER_UNICODE_CHARS}]]", SPLIT_PATTERN),
    regex.VERSION1,
)
# Bytes that cannot start a whitespace character. A space followed by one of them always starts a new pattern match.
_IS_NON_SPACE_BYTE = np.array(
    [byte > 0x20 and byte not in b"\xc2\xe1\xe2\xe3" for byte in range(256)]
)


class Tokenizer:
    """BPE tokenizer for a rank table that uses `SPLIT_PATTERN`, without special tokens. Token ids match tiktoken's."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a `.tiktoken` file, defaulting to the 50k rank file in the `TOKENIZER_DIR` directory."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS), "rb"
        ) as file:
            entries = [line.split() for line in file if line.strip()]
        return cls({b64decode(token): int(rank) for token, rank in entries})

    def __reduce__(self) -> tuple:
        """Pickle only the ranks: each worker builds its own transducer and reuses it across tasks."""
        return Tokenizer, (self.ranks,)

    def encode(self, texts: pa.Array, packed: bool = False) -> pa.Array:
        """Encode each text in a binary array as a list of token ids or, if `packed`, little-endian 32-bit integers."""
        data, offsets = flatten_binary_array(texts)
        is_boundary = np.append(
            (data[:-1] == ord(" ")) & _IS_NON_SPACE_BYTE.take(data[1:]), [False, False]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        encoded_words = pa.array(
            map(self._words.__getitem__, words.dictionary.to_numpy(False)), pa.binary()
        )
        ids, id_offsets = flatten_binary_array(encoded_words.take(words.indices))
        offsets = id_offsets[np.searchsorted(word_offsets, offsets)]
        if packed:
            return to_binary_array(ids, offsets).cast(pa.binary())
        return pa.ListArray.from_arrays(offsets // 4, ids.view("<i4"))

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode list or packed token ids, `CHUNK_TOKENS` at a time. Nulls decode to empty strings."""

        def decode_value(value: pa.Scalar) -> str:
            is_list = isinstance(value, pa.ListScalar)
            ids = (
                value.values.fill_null(-1).to_numpy()
                if is_list
                else np.frombuffer(value.as_buffer(), "<u4")
            )
            chunks = (
                ids[start : start + CHUNK_TOKENS]
                for start in range(0, len(ids), CHUNK_TOKENS)
            )
            return "".join(self.decode_stream(chunks))

        return pa.array(
            [decode_value(value) if value.is_valid else "" for value in token_ids],
            pa.string(),
        )

    def decode_stream(self, chunks: Iterable[Sequence[int]]) -> Iterator[str]:
        """Yield the characters completed by each chunk of ids, then flush the decoder. Unknown ids become U+FFFD."""
        decoder = Utf8StreamDecoder()
        unknown_id = len(self._tokens) - 1
        for chunk in chunks:
            ids = np.minimum(np.asarray(chunk, np.int64).view(np.uint64), unknown_id)
            yield decoder.feed(b"".join(self._tokens[ids].tolist()))
        yield decoder.close()

    @cached_property
    def _words(self) -> BoundedCache:
        encode_piece = BpeTransducer(self.ranks).encode

        def encode_word(word: bytes) -> bytes:
            return b"".join(
                [
                    encode_piece(piece.encode())
                    for piece in _PRETOKENIZE_REGEX.findall(
                        word.decode(errors="replace")
                    )
                ]
            )

        return BoundedCache(encode_word, WORD_CACHE_SIZE)

    @cached_property
    def _tokens(self) -> np.ndarray:
        tokens_by_rank = {rank: token for token, rank in self.ranks.items()}
        return np.array(
            [
                tokens_by_rank.get(rank, "\ufffd".encode())
                for rank in range(max(tokens_by_rank) + 2)
            ],
            object,
        )


def encode(docs: DataFrame, tokenizer: Tokenizer, packed: bool = False) -> DataFrame:
    """Add or replace `token_ids` with the tokenized `text`: an array or, if `packed`, binary with four bytes per id.

    All rows are preserved, and null text produces no ids. Invalid UTF-8 is read as U+FFFD. No shuffle is needed.
    Empty input gives empty output. Long texts are encoded in full, using memory proportional to their size.
    """
    return _apply_tokenizer(
        docs,
        tokenizer,
        "token_ids",
        _token_ids_type(packed),
        partial(Tokenizer.encode, packed=packed),
    )


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add or replace `decoded` with the text decoded from `token_ids`, in either array or packed format.

    All rows are preserved, and nulls decode to empty strings. Unknown ids and malformed UTF-8 become U+FFFD.
    """
    return _apply_tokenizer(
        df, tokenizer, "decoded", "string", Tokenizer.decode, "token_ids"
    )


def encode_and_decode(
    docs: DataFrame, tokenizer: Tokenizer, packed: bool = False
) -> DataFrame:
    """Run `encode` and then `decode` in the same Python worker, so token ids can be validated as they are produced."""

    def round_trip(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids = tokenizer.encode(texts, packed)
        return pa.StructArray.from_arrays([ids, tokenizer.decode(ids)], ["ids", "text"])

    df = _apply_tokenizer(
        docs,
        tokenizer,
        "decoded",
        f"struct<ids: {_token_ids_type(packed)}, text: string>",
        round_trip,
    )
    return df.withColumns({"token_ids": df.decoded.ids, "decoded": df.decoded.text})


def _token_ids_type(packed: bool) -> str:
    return "binary" if packed else "array<int>"


def _apply_tokenizer(
    df: DataFrame,
    tokenizer: Tokenizer,
    output_col: str,
    data_type: str,
    func: Callable,
    input_expr: str = TEXT_BYTES,
) -> DataFrame:
    """Compute `output_col` with `func`. The vocabulary is broadcast, as it is about 1 MB regardless of corpus size."""
    tokenizer_bc = df.sparkSession.sparkContext.broadcast(tokenizer)
    return with_computed_column(
        df,
        output_col,
        data_type,
        lambda values: func(tokenizer_bc.value, values),
        input_expr,
    )
