"""Tokenizer results for whole texts from results for their distinct pre-tokens.

A pre-token here is a word with the white space before it. The tokenizers read never
join characters across the end of one, so the tokens of a text are those of its
pre-tokens, one after another. Natural text repeats its words: each Python worker
keeps the results for the pre-tokens it has met and asks the library only for new ones.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable
from typing import Any

from pyspark import Broadcast
from pyspark.sql import SparkSession

#: Pre-tokens that a worker remembers; about 200 bytes each.
REMEMBERED = 1_000_000

_SPACE_AFTER_SPACE = re.compile(r"\s ")
_ENDS = re.compile(r"(?<=\S)(?= )")
_memos: dict[tuple[str, str], "PretokenMemo"] = {}


class PretokenMemo(dict):
    """Results of `encode` by pre-token, without its first space; up to a bound, beyond which it starts anew."""

    def __init__(self, encode: Callable[[str], Any], adds_space: bool, remembered: int = REMEMBERED):
        """`adds_space`: the library itself puts a space before whatever it encodes."""
        super().__init__()
        self.encode = encode
        self.adds_space = adds_space
        self.remembered = remembered

    def __missing__(self, word: str) -> Any:
        result = self[word] = self.encode(word if self.adds_space else " " + word)
        return result

    def of(self, text: str) -> list[Any]:
        """Results for the pre-tokens of a text, in order."""
        if len(self) > self.remembered:
            self.clear()
        if text[:1] == " " or _SPACE_AFTER_SPACE.search(text):
            head, *rest = _ENDS.split(text)
            rest = [x[1:] for x in rest]
        else:
            head, *rest = text.split(" ")
        return [self.encode(head), *map(self.__getitem__, rest)]


def tokenizer_file(spark: SparkSession, path: str) -> Broadcast:
    """The name and content of a tokenizer's file, a few megabytes, for the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast((os.path.basename(path), f.read()))


def pretoken_memo(file: Broadcast, kind: str, result: Callable[[list[int]], Any]) -> PretokenMemo:
    """This worker's memo for a tokenizer; `result` makes what is kept from a pre-token's ids, and `kind` names it."""
    name, content = file.value
    key = hashlib.sha1(content).hexdigest(), kind
    if key not in _memos:
        _memos[key] = _memo(name, content, result)
    return _memos[key]


def _memo(name: str, content: bytes, result: Callable[[list[int]], Any]) -> PretokenMemo:
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        lone_space = [model.piece_to_id("▁")]
        return PretokenMemo(lambda text: result(model.encode(text) if text else lone_space), adds_space=True)
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    import tokenizers

    library = tokenizers.Tokenizer.from_buffer(content)
    return PretokenMemo(lambda text: result(library.encode(text, add_special_tokens=False).ids), adds_space=False)
