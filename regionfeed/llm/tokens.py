"""Encode text to token IDs with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) file.

No BOS, EOS or other special tokens are added, and no truncation or padding is applied. Special
token strings inside the input follow the library's default handling.
"""

import hashlib
import json
import os
import string
from array import array
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from regionfeed.llm.texts import (
    WHITE_SPACE,
    byte_mask,
    lengths_to_offsets,
    pack_strings,
    unpack_strings,
)

TOKEN_ID_BYTES = 4
WORD_CACHE_SIZE = 500_000
_MAX_CACHED_WORD_BYTES = 48
_WORDS_PER_TEXT, _TEXTS_PER_CALL = 48, 256
_LIBRARY_BY_SUFFIX = {".json": "tokenizers", ".model": "sentencepiece"}
# UTF-8 lead bytes of the two-byte and three-byte ranges that contain no whitespace characters.
_NON_SPACE_2_BYTE_LEADS = bytes(range(0xC3, 0xE0))
_NON_SPACE_3_BYTE_LEADS = bytes(range(0xE4, 0xF0))


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of ``name`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


class SharedTokenizer:
    """A tokenizer that is broadcast to the executors and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str):
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_SUFFIX:
            raise ValueError(
                f"A tokenizer file ends in one of {sorted(_LIBRARY_BY_SUFFIX)}: {path}"
            )
        content = file.read_bytes()
        self._library = _LIBRARY_BY_SUFFIX[file.suffix]
        library_version = f"{self._library} {version(self._library)}\n".encode()
        self.version = hashlib.sha256(library_version + content).hexdigest()
        self._shared = spark.sparkContext.broadcast({"content": content})

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as one binary value of little-endian uint32 token IDs."""
        state = self._shared.value
        if "encoder" not in state:
            encoder_cls = (
                JsonEncoder if self._library == "tokenizers" else SentencePieceEncoder
            )
            state["encoder"] = encoder_cls(state["content"])
        return state["encoder"].encode(texts)


class SentencePieceEncoder:
    def __init__(self, content: bytes):
        import sentencepiece

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.Array:
        encoded = self._processor.encode(texts.to_pylist(), num_threads=1)
        return pa.array(
            [array("I", ids).tobytes() for ids in encoded], pa.large_binary()
        )


class JsonEncoder:
    """A ``tokenizers`` encoder that caches token IDs per word when the output stays identical.

    Byte-level BPE never merges across word boundaries, so a text's token IDs are the concatenation
    of its words' IDs. All other tokenizer types encode whole texts without the cache.
    """

    def __init__(self, content: bytes):
        # Each Spark task has a single core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(content)
        self._token_bytes = (
            _token_bytes(config) if _supports_word_cache(config) else None
        )
        added_token_chars = "".join(
            token["content"] for token in config["added_tokens"]
        )
        self._punctuation = "".join(
            set(string.punctuation) - set(added_token_chars)
        ).encode()
        self._known: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._token_bytes is None:
            return pa.array(self._ask(texts), pa.large_binary())
        data, offsets = unpack_strings(texts)
        is_boundary = self._word_ends(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = pack_strings(data, boundaries).dictionary_encode()
        ids, id_offsets = unpack_strings(
            self._look_up(words.dictionary).take(words.indices)
        )
        return pack_strings(ids, id_offsets[np.searchsorted(boundaries, offsets)])

    def _word_ends(self, data: bytes) -> np.ndarray:
        """Flag safe split points: whitespace after a word, and punctuation after a letter."""
        ends_non_space = byte_mask(data, bytes(range(0x21, 0x7F))).copy()
        ends_non_space[1:] |= byte_mask(data, _NON_SPACE_2_BYTE_LEADS)[:-1]
        ends_non_space[2:] |= byte_mask(data, _NON_SPACE_3_BYTE_LEADS)[:-2]
        is_letter = byte_mask(data, string.ascii_letters.encode())
        is_word_end = np.zeros(len(data) + 1, bool)
        is_word_end[1:-1] = ends_non_space[:-1] & byte_mask(data, WHITE_SPACE)[1:]
        is_word_end[1:-1] |= is_letter[:-1] & byte_mask(data, self._punctuation)[1:]
        return is_word_end

    def _look_up(self, words: pa.Array) -> pa.Array:
        cache_keys = words.to_numpy(zero_copy_only=False)
        cached_ids = pa.array(list(map(self._known.get, cache_keys)), pa.large_binary())
        is_cache_miss = cached_ids.is_null()
        new_words = words.filter(is_cache_miss)
        new_ids = self._encode_words(new_words)
        # Frequent words appear early, so a full cache needs no eviction.
        if len(self._known) < WORD_CACHE_SIZE:
            is_short = pc.less_equal(
                pc.binary_length(new_words), _MAX_CACHED_WORD_BYTES
            )
            cacheable = (
                a.filter(is_short).to_numpy(zero_copy_only=False)
                for a in (new_words, new_ids)
            )
            self._known.update(zip(*cacheable))
        return pc.replace_with_mask(cached_ids, is_cache_miss, new_ids)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in concatenated batches to halve the cost, then split IDs by byte offset."""
        data, offsets = unpack_strings(words)
        is_text_start = ~self._word_ends(data)[offsets]
        is_text_start[::_WORDS_PER_TEXT] = True
        ids = b"".join(
            self._ask(
                pack_strings(data, offsets[is_text_start]).cast(pa.large_string())
            )
        )
        token_offsets = lengths_to_offsets(
            self._token_bytes[np.frombuffer(ids, np.uint32)]
        )
        return pack_strings(
            ids, np.searchsorted(token_offsets, offsets) * TOKEN_ID_BYTES
        )

    def _ask(self, texts: pa.Array) -> list[bytes]:
        return [
            array("I", encoding.ids).tobytes()
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXTS_PER_CALL].to_pylist(),
                add_special_tokens=False,
            )
        ]


def _supports_word_cache(config: dict) -> bool:
    """Return whether this is a lossless byte-level BPE that encodes each word independently."""
    from tokenizers.pre_tokenizers import ByteLevel

    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and all(
            token["content"].split() == [token["content"]]
            and not any(map(token.get, ("lstrip", "rstrip", "single_word")))
            for token in config["added_tokens"]
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return each token's byte length, indexed by ID. The vocabulary uses one symbol per byte."""
    lengths = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    lengths |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    lookup = np.zeros(max(lengths) + 1, np.int64)
    lookup[list(lengths)] = list(lengths.values())
    return lookup
