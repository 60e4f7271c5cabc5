"""Turning texts into token ids inside a task."""

import json
import os
import re
from array import array
from functools import cache, lru_cache
from itertools import pairwise
from pathlib import Path

import tiktoken
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetlake.errors import SettingError

TOKEN_ID_BYTES = 4

# How a byte-level tokenizer splits a text before it merges.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")
# tiktoken takes quadratic time for an endless word, and runs out of stack in endless white space.
_LONG_RUN_LENGTH = 4096


def get_tokenizer_path(name: str) -> Path:
    """The file of that name in the folder that the environment variable TOKENIZER_DIR names."""
    if not (folder := os.environ.get("TOKENIZER_DIR")):
        raise SettingError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


def token_ids_to_bytes(ids: list[int]) -> bytes:
    """Token ids as unsigned 32-bit integers in the byte order of Arrow's buffers, which is little-endian."""
    return array("I", ids).tobytes()


class Encoder:
    """Gives the ids that a `tokenizers` definition gives when it adds no special tokens.

    The merges of a plain byte-level BPE are run by tiktoken, which is several times faster. A text on which the two
    libraries could differ goes to `tokenizers` itself, and so do all texts for any other kind of tokenizer.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._fast = _to_tiktoken_encoding(self._tokenizer)
        self._agree_on = cache(self._split_alike)

    def encode(self, text: str) -> bytes:
        """The ids of the whole text, in the form of `id_bytes`."""
        return token_ids_to_bytes(
            self._fast.encode_ordinary(text)
            if self._fast and self._is_plain(text)
            else self._ids(text)
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _is_plain(self, text: str) -> bool:
        blocks = (
            text[end - _LONG_RUN_LENGTH : end]
            for end in range(_LONG_RUN_LENGTH, len(text), _LONG_RUN_LENGTH)
        )
        return (
            not any(token in text for token in self._added)
            and all(" " in block and not block.isspace() for block in blocks)
            and all(map(self._agree_on, set(_NON_LATIN_1_PATTERN.findall(text))))
        )

    def _split_alike(self, character: str) -> bool:
        """The libraries may follow different versions of Unicode, and so disagree on what is a letter or a digit."""
        probe = character.join(["a", "'s 1", "! ", "\n\n", "e"])
        return self._fast.encode_ordinary(probe) == self._ids(probe)


def _to_tiktoken_encoding(tokenizer: Tokenizer) -> tiktoken.Encoding | None:
    """The same tokenizer in tiktoken's terms, if it is a byte-level BPE whose ids follow the order of its merges."""
    splitter = tokenizer.pre_tokenizer
    model = json.loads(tokenizer.to_str())["model"]
    is_byte_level = (
        isinstance(splitter, ByteLevel)
        and splitter.use_regex
        and not splitter.add_prefix_space
    )
    has_options = any(
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    )
    if (
        not is_byte_level
        or tokenizer.normalizer is not None
        or model["type"] != "BPE"
        or has_options
    ):
        return None
    # A printable byte is written as the character with its number, and the others in turn as those from 256 on.
    alphabet = sorted(ByteLevel.alphabet())
    unprintable = iter([byte for byte in range(256) if chr(byte) not in alphabet])
    byte_of = {
        letter: ord(letter) if ord(letter) < 256 else next(unprintable)
        for letter in alphabet
    }
    ids = model["vocab"]
    merged = ["".join(pair) for pair in model["merges"]]
    if not ids.keys() >= set(alphabet) or any(
        ids[earlier] >= ids[later] for earlier, later in pairwise(merged)
    ):
        return None
    ranks = {bytes(map(byte_of.get, token)): ids[token] for token in alphabet + merged}
    return tiktoken.Encoding(
        "byte-level", pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> Encoder:
    """The encoder of this process, which is built once for all its tasks."""
    return Encoder(definition)
