"""Encoding texts with public tokenizer files, inside tasks."""

from __future__ import annotations

import base64
import json
import re
from functools import lru_cache

import numpy as np

#: Characters whose lower case, composition and class are the same in every library.
_PLAIN = re.compile("[^\t\n\r\x20-\x7e -¬®-į–—‘-„…]")
_LETTER = "a-zªµºß-öø-į"
_DIGIT = "0-9²³¹¼-¾"
_PIECE = re.compile(f"[{_LETTER}]+|'(?:s|t|re|ve|m|ll|d)|[{_DIGIT}]|[^\\s{_LETTER}{_DIGIT}]+")
#: Words whose ids a worker process remembers; beyond that it starts afresh.
_REMEMBERED = 200_000
_BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_characters() -> dict[str, int]:
    """The printable stand-in of each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class WordEncoder:
    """Ids of a lower-case BPE vocabulary with word ends, the same as the ``tokenizers`` library gives.

    That library encodes about one megabyte a second. Latin text takes a
    faster way: words are cut out, each closed by one space that stands for
    the word end, and merged by ``tiktoken`` under the same merge order; ids
    of recent words are remembered. Texts with other characters or special tokens go through the library.
    """

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            model = json.load(f)["model"]
        known, end = _byte_characters(), "</w>"

        def raw(token: str) -> bytes:
            closed = token.endswith(end) and token != end
            return bytes(known[c] for c in (token.removesuffix(end) if closed else token)) + b" " * closed

        vocab = model["vocab"]
        order = [c for c in vocab if len(c) == 1] + [c + end for c in known]
        order += ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        ranks: dict[bytes, int] = {}
        ids = []
        for token in order:
            if raw(token) not in ranks:
                ranks[raw(token)] = len(ids)
                ids.append(vocab[token])
        self.ids = np.array(ids, np.uint32)
        self.closing = np.array([token.endswith(b" ") for token in ranks])
        self.recent: dict[str, bytes] = {}
        self.fast = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if _PLAIN.search(text) or "<|" in text:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        words, recent = _PIECE.findall(text.lower()), self.recent
        try:
            parts = [recent[w] for w in words]
        except KeyError:
            if len(recent) > _REMEMBERED:
                recent.clear()
            new = list(set(words).difference(recent))
            ranks = self.fast.encode_to_numpy(" ".join([*new, ""]), disallowed_special=())
            data, start = self.ids[ranks].tobytes(), 0
            for w, end in zip(new, (4 * np.flatnonzero(self.closing[ranks]) + 4).tolist(), strict=True):
                recent[w], start = data[start:end], end
            parts = [recent[w] for w in words]
        return np.frombuffer(b"".join(parts), np.uint32)


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process."""
    return WordEncoder(path)


@lru_cache(maxsize=2)
def byte_encoder(path: str):
    """A ``tiktoken`` encoding from a file of byte-level ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("bytes", pat_str=_BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
