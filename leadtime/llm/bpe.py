"""Byte-level BPE token ids for whole columns of texts.

A vocabulary file in the ``tokenizers`` JSON format is read as it is.  Its added tokens keep
their own ids wherever their strings stand in a text.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken

from leadtime.llm import textbatch as tb

VOCABULARY = "byte_bpe_50k.json"

# Text encoded at once: larger slices share more words.
SLICE_BYTES = 6 << 20

# How byte-level BPE of this family cuts a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BLANK = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


def default_vocabulary() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in such vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


@functools.cache
def encoder(path: str) -> tiktoken.Encoding:
    """The encoder of a vocabulary file; one per process."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in word): i for word, i in content["model"]["vocab"].items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)


@functools.cache
def _token_bytes(path: str) -> np.ndarray:
    """Bytes per token of a vocabulary file."""
    known = encoder(path)
    sizes = np.zeros(known.n_vocab, np.int64)
    for word in known.token_byte_values():
        sizes[known.encode_single_token(word)] = len(word)
    return sizes


def token_ids(texts: pa.Array, path: str) -> tuple[np.ndarray, np.ndarray]:
    """Offsets per text and the ids of all texts in a row; null counts as empty.

    A token never reaches back over a single blank between two words, so texts are cut there
    and each distinct word is encoded once, all in one call; the tokens' byte lengths tell
    where a word ends.  A text with white space at an end or beside a blank is
    encoded whole, as is one that holds an added token.
    """
    known = encoder(path)
    encode = known.encode_ordinary
    texts = pc.fill_null(texts, "")
    added = "".join(f"|{re.escape(token)}" for token in sorted(known.special_tokens_set))
    whole = pc.match_substring_regex(texts, f"^{_BLANK}|{_BLANK}$|{_BLANK} | {_BLANK}{added}").to_numpy(zero_copy_only=False)
    lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
    coded = lists.flatten().dictionary_encode()
    counts = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
    code = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)

    words = coded.dictionary
    ids = [np.array(encode("".join(" " + w for w in words.to_pylist())), np.uint32)]
    ends = np.cumsum(pc.add(pc.binary_length(words), 1).to_numpy(zero_copy_only=False))
    sizes = [np.diff(np.searchsorted(np.cumsum(_token_bytes(path)[ids[0]]), ends, side="right"), prepend=0)]
    # The first word of a text has no blank before it.
    first = tb.starts_of(counts)[:-1]
    alone = [known.encode(texts[row].as_py(), allowed_special="all") if whole[row] else encode(words[code[at]].as_py()) for row, at in enumerate(first)]
    code[first] = len(words) + np.arange(len(first))
    sizes = np.concatenate([*sizes, np.fromiter(map(len, alone), np.int64, len(alone))]).astype(np.int64)
    flat = np.concatenate([*ids, *(np.array(found, np.uint32) for found in alone)])

    lengths = sizes[code]
    ends = tb.starts_of(lengths)
    at = np.repeat(tb.starts_of(sizes)[:-1][code] - ends[:-1], lengths) + np.arange(ends[-1])
    return ends[tb.starts_of(counts)], flat[at]
