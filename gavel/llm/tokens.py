"""Token ids and offsets from a tokenizer's vocabulary file, whichever library reads it.

``codec(path)`` loads a file once per Python worker. A byte-level BPE vocabulary in ``.json``
form whose merges are listed in id order gives the same ids through tiktoken as through
tokenizers, several times faster, so it is read that way; every other ``.json`` file goes
through tokenizers and a ``.model`` file through sentencepiece. Special strings inside a text
are read as each library reads them by default.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

#: The split pattern of byte-level BPE with its default regular expression.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space between two other characters starts a word for every tokenizer with offsets.
SPACE = re.compile(r"(?<=\S)\s(?=\S)")
#: By ``SPLIT``, so does white space or punctuation after a letter or digit. This is what texts
#: without spaces between words offer. Rare letters, whose class depends on the Unicode version, are left out.
WORD_END = re.compile(r"(?<=[^\W_\U00010000-\U0010FFFF])(?=[\s!-/:-@\[-`{-~、。，！？；：「」（）])")


def tokenizer_file(name: str) -> str:
    """A file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class RankCodec:
    """Byte-level BPE by merge ranks. Offsets are in UTF-8 bytes."""

    breaks = WORD_END

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        import tiktoken

        self.encoding = tiktoken.Encoding("bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                                          special_tokens=special)
        self.lengths = np.zeros(max([*ranks.values(), *special.values()]) + 1, dtype=np.int64)
        for token, i in [*ranks.items(), *((k.encode(), v) for k, v in special.items())]:
            self.lengths[i] = len(token)

    def ids(self, text: str) -> list[int]:
        return self.encoding.encode(text, allowed_special="all")

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        ends = np.cumsum(self.lengths[self.ids(text)])
        return np.concatenate(([0], ends[:-1])), ends

    def width(self, text: str) -> int:
        return len(text.encode())


class FileCodec:
    """Any file that tokenizers reads. Offsets are in code points."""

    breaks = SPACE

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def spans(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        pairs = self.tokenizer.encode(text, add_special_tokens=False).offsets
        both = np.array(pairs, dtype=np.int64).reshape(-1, 2)
        return both[:, 0], both[:, 1]

    def width(self, text: str) -> int:
        return len(text)


class PieceCodec:
    """A sentencepiece model, which has no word boundaries to rely on (white space is part of
    its pieces and is normalised), so it offers no offsets and texts are encoded whole."""

    spans = None

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def ids(self, text: str) -> list[int]:
        return self.model.encode(text)


def _byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable bytes stand for
    themselves, the others take the code points from 256 on, in order."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]] | None:
    """Merge ranks and special tokens, or None where ids alone don't give the merge order."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    plain = (model.get("type") == "BPE" and split.get("type") == "ByteLevel"
             and not split.get("add_prefix_space") and split.get("use_regex", True)
             and not spec.get("normalizer") and not model.get("dropout")
             and not model.get("ignore_merges") and not model.get("continuing_subword_prefix")
             and not model.get("end_of_word_suffix"))
    if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"]
                        for t in spec["added_tokens"]):
        return None
    vocab, letters = model["vocab"], _byte_letters()
    pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
    merged = [vocab["".join(p)] for p in pairs]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    known = {k: v for k, v in vocab.items() if k not in special}
    if merged != sorted(set(merged)) or len(known) != len(merged) + 256:
        return None
    return {bytes(letters[c] for c in k): v for k, v in known.items()}, special


@lru_cache(maxsize=4)
def codec(path: str) -> RankCodec | FileCodec | PieceCodec:
    if path.endswith(".model"):
        return PieceCodec(path)
    ranks = _ranks(path)
    return RankCodec(*ranks) if ranks else FileCodec(path)
