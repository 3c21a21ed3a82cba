"""Encode full texts as token ids using a vocabulary file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import tiktoken
from tokenizers import Tokenizer

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"

# The byte-level BPE pre-tokenisation regex, and the bytes that its vocabulary files store unescaped.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_LONG_RUN_CHARS = 512


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a vocabulary file. It is serialised with each task, so executors need no copy of the file.

    ``end_id`` is appended to every document. If ``plain_specials`` is set, special token strings inside a text are
    encoded as ordinary text.
    """

    definition: str
    end_id: int
    plain_specials: bool

    @classmethod
    def load(
        cls, path: str | None = None, *, end_id: int = 0, plain_specials: bool = False
    ) -> Self:
        """Load a local vocabulary file. Defaults to ``DEFAULT_VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
        vocab_path = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        return cls(vocab_path.read_text(encoding="utf-8"), end_id, plain_specials)

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that fits every token id."""
        max_id = max(
            self.end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        return "<u2" if max_id < 2**16 else "<u4"

    def encoder(self) -> Callable[[str], np.ndarray]:
        """Return a function that encodes a text as token ids followed by ``end_id``. Build it once per task.

        Plain byte-level BPE uses ``tiktoken``, which produces the same ids four times as fast. Other vocabularies,
        and texts with runs long enough to exceed its regex engine's limits, fall back to ``tokenizers``.
        """
        fast_encoding, fallback_tokenizer = (
            _byte_level_encoding(json.loads(self.definition)),
            None,
        )
        allowed_special = set() if self.plain_specials else "all"
        end_token = np.array([self.end_id], np.uint32)

        def encode(text: str) -> np.ndarray:
            nonlocal fallback_tokenizer
            if fast_encoding and not _has_long_run(text):
                ids = fast_encoding.encode_to_numpy(
                    text, allowed_special=allowed_special, disallowed_special=()
                )
            else:
                fallback_tokenizer = fallback_tokenizer or Tokenizer.from_str(
                    self.definition
                )
                fallback_tokenizer.no_truncation()
                fallback_tokenizer.no_padding()
                fallback_tokenizer.encode_special_tokens = self.plain_specials
                ids = np.array(
                    fallback_tokenizer.encode(text, add_special_tokens=False).ids,
                    np.uint32,
                )
            return np.concatenate([ids, end_token])

        return encode


def _byte_level_encoding(config: dict) -> tiktoken.Encoding | None:
    """Convert to a ``tiktoken`` encoding. Return None unless it is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or not token["special"]
            for token in added_tokens
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        return None
    merge_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    special_tokens = {token["content"]: token["id"] for token in added_tokens}
    if merge_ids != sorted(set(merge_ids)) or len(
        model["vocab"].keys() - special_tokens
    ) != 256 + len(merge_ids):
        return None
    byte_decoder = {
        256 + i: byte
        for i, byte in enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)))
    }
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): token_id
        for token, token_id in model["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _has_long_run(text: str) -> bool:
    blocks = (
        text[start : start + _LONG_RUN_CHARS]
        for start in range(0, len(text) - _LONG_RUN_CHARS + 1, _LONG_RUN_CHARS)
    )
    return any(" " not in block or block.isspace() for block in blocks)
