"""Removing passages, given as byte spans, from the texts of a table."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cut(text: str, spans: list[int], least: int = 0) -> str:
    """``text`` without the byte spans (start, end, start, end, ...; in order, may overlap).

    Spans that touch are one passage; passages shorter than ``least`` bytes stay.
    """
    data, kept, at = text.encode(), [], 0
    passages: list[list[int]] = []
    for start, end in zip(spans[::2], spans[1::2]):
        if passages and start <= passages[-1][1]:
            passages[-1][1] = max(end, passages[-1][1])
        else:
            passages.append([start, end])
    for start, end in passages:
        if end - start >= least:
            kept.append(data[at:start])
            at = end
    return b"".join([*kept, data[at:]]).decode()


def without_spans(docs: DataFrame, spans: DataFrame, key: str, text: str, least: int = 0) -> DataFrame:
    """``docs`` with the spans cut out of ``text``; all columns and rows stay.

    ``spans`` has _key, _print (hash of the text, for repeated keys), start and end.  Only texts with spans pass
    through Python.
    """

    @F.pandas_udf("string")
    def shortened(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([None if c is None else cut(t, list(c), least) for t, c in zip(texts, cuts)], dtype=object)

    per_text = spans.groupBy("_key", "_print").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_spans"))
    per_text = per_text.withColumn("_spans", F.flatten(F.transform("_spans", lambda s: F.array(s["start"], s["end"]))))
    met = docs.join(per_text, docs[key].eqNullSafe(per_text["_key"]) & (F.hash(docs[text]) == per_text["_print"]), "left")
    changed = shortened(F.when(per_text["_spans"].isNotNull(), docs[text]), per_text["_spans"])
    return met.select(*[F.coalesce(changed, docs[c]).alias(c) if c == text else docs[c] for c in docs.columns])
