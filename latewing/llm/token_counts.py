"""Token counts of whole texts, by a compiled transducer in every task."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from latewing.llm.transducers import TokenCounter, token_counter


@cache
def _counter(path: str) -> TokenCounter:
    return token_counter(path)


def token_counts(text: Column, tokenizer: str) -> Column:
    """Tokens of each text for the byte-level vocabulary in ``tokenizer``, a file on every machine.

    Nothing is added at the ends; the strings of special tokens count as one token each. Null
    and empty texts have none.
    """
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(tokenizer)
        for texts in batches:
            yield pd.Series([counter.count(t) if t else 0 for t in texts], dtype="int64")

    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, "long")(text)
