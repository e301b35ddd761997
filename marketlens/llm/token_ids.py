"""Token ids of whole texts under a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

from marketlens.llm.pretokens import SPLIT_PATTERN, byte_symbols

#: White space in a row that `tiktoken` cannot split any more, with some distance.
_TOO_LONG = 500_000


@lru_cache(maxsize=2)
def encoder(content: bytes) -> Callable[[str], array]:
    """A function from a text to its ids, by the vocabulary in the content of a tokenizer file.

    The ids are those of the `tokenizers` library: added tokens found inside a
    text get their own id, none are put around it. `tiktoken` computes them, which
    takes a fifth of the time and gives the same ids where merges are ranked by id. Texts
    with very long white space, at which it fails, go to `tokenizers` itself.
    """
    import tiktoken
    from tokenizers import Tokenizer

    file = json.loads(content)
    ids = file["model"]["vocab"]
    merges = [m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"]]
    made = [ids[a + b] for a, b in merges]
    if made != sorted(made):
        raise ValueError("the merges of this tokenizer file are not in the order of their ids")
    byte_of = byte_symbols()
    added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
    encoding = tiktoken.Encoding(
        "tokenizer file", pat_str=SPLIT_PATTERN, special_tokens=added,
        mergeable_ranks={bytes(map(byte_of.__getitem__, token)): i
                         for token, i in ids.items() if token not in added},
    )

    @lru_cache(maxsize=1)
    def patient() -> Tokenizer:
        return Tokenizer.from_str(content.decode())

    def encode(text: str) -> array:
        if len(text) >= _TOO_LONG and max(map(len, re.findall(r"\s+", text)), default=0) >= _TOO_LONG:
            return array("I", patient().encode(text, add_special_tokens=False).ids)
        if any(token in text for token in added):
            return array("I", encoding.encode(text, allowed_special="all"))
        return array("I", encoding.encode_ordinary(text))

    return encode


@lru_cache(maxsize=2)
def vocabulary_size(content: bytes) -> int:
    """One more than the largest id of the tokenizer file."""
    file = json.loads(content)
    return 1 + max([*file["model"]["vocab"].values(),
                    *(t["id"] for t in file.get("added_tokens", []))])
