"""Token counts of documents, for budgets and context limits."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from salesmart.llm.columns import add_columns
from salesmart.llm.pretokens import pretoken_memo, tokenizer_file


def count_tokens(documents: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Add `n_tokens`, the number of tokens that a tokenizer gives for each whole text.

    `tokenizer` is the path of a byte-level `.json` file of the tokenizers library or of a
    sentencepiece `.model`. Pieces are counted once for each distinct pre-token that a worker meets; a document's count
    is the sum over its pre-tokens, so no token ids are built for documents. Start, end and padding tokens are not
    counted. Null and empty texts have no tokens.
    """
    file = tokenizer_file(documents.sparkSession, tokenizer)

    def count(column: pa.Array) -> list:
        memo = pretoken_memo(file, "count", len)
        return [pa.array([sum(memo.of(x)) if x else 0 for x in column.to_pylist()], pa.int64())]

    return add_columns(documents, "n_tokens long", count, text)
