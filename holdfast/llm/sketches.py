"""Document fingerprints as threshold-scaled sketches (Broder, 1997; Irber and others, 2022).

A sketch keeps every shingle hash in the lowest ``fraction`` of the hash range. All texts are thus sampled at the
same rate and in the same places, so a paragraph can be found in a book, which a sketch of fixed size cannot do,
and the union of sketches is the sketch of the union.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import to_list_array
from holdfast.llm.frames import skew_safe_join
from holdfast.llm.shingles import SHINGLE_WORDS, shingle_hashes, sort_and_deduplicate
from holdfast.llm.tasks import map_texts
from holdfast.sources.scratch import checkpoint_df


def _build_sketches(texts: pa.Array, width: int, highest: int) -> pa.ListArray:
    hashes, offsets = shingle_hashes(texts, width)
    hashes = (hashes >> np.uint64(1)).view(np.int64)
    lengths = np.diff(offsets)
    smallest = np.minimum.reduceat(hashes, offsets[:-1][lengths > 0])
    kept = np.flatnonzero(
        hashes <= np.repeat(np.maximum(smallest, highest), lengths[lengths > 0])
    )
    return to_list_array(
        *sort_and_deduplicate(hashes[kept], np.searchsorted(kept, offsets))
    )


@dataclass(frozen=True)
class ScaledSketcher:
    """Makes and compares sketches: ascending arrays of 63-bit hashes. All but :meth:`sketch` is built-in functions.

    A text too short to have a hash under the threshold keeps its smallest one as a stand-in, so that different short
    texts still differ. A null text, or one without words, has the empty sketch.
    """

    fraction: float = 0.1
    width: int = SHINGLE_WORDS

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.width < 1:
            raise ValueError(
                "A sketch needs a fraction above 0 and up to 1, and shingles of at least one word"
            )

    @property
    def highest(self) -> int:
        """The greatest hash that is retained."""
        return int(self.fraction * (1 << 63)) - 1

    def sketch(self, text: Column | str) -> Column:
        """The sketch of each whole text. It depends on nothing else, so equal texts have equal sketches."""
        return map_texts(
            text,
            partial(_build_sketches, width=self.width, highest=self.highest),
            "array<long>",
        )

    def rescale(self, sketch: Column) -> Column:
        """This sketcher's sketch of a text, from one that was made with a greater fraction."""
        return F.filter(
            sketch, lambda value, place: (value <= self.highest) | (place == 0)
        )

    def merge(self, first: Column, second: Column) -> Column:
        """The sketch of all shingles of both texts."""
        return self.rescale(F.sort_array(F.array_union(first, second)))

    def containment(self, part: Column, whole: Column) -> Column:
        """The estimated share of the shingles of ``part`` that are in ``whole``; null if ``part`` retained none."""
        return F.when(
            F.get(part, 0) <= self.highest,
            F.size(F.array_intersect(part, whole)) / F.size(part),
        )

    @staticmethod
    def resemblance(first: Column, second: Column) -> Column:
        """The estimated Jaccard similarity, from 0 to 1. Two empty sketches resemble each other fully."""
        shared = F.size(F.array_intersect(first, second))
        return F.coalesce(
            F.try_divide(shared, F.size(first) + F.size(second) - shared), F.lit(1.0)
        )

    @staticmethod
    def to_text(sketch: Column) -> Column:
        """The hashes as big-endian bytes in unbroken Base64."""
        digits = F.array_join(
            F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
        )
        return F.replace(F.base64(F.unhex(digits)), F.lit("\r\n"))

    def merge_groups(
        self, sketches: DataFrame, by: Sequence[str] = (), sketch_col: str = "sketch"
    ) -> DataFrame:
        """The merged sketch of each group, or of all rows, with one row per ``hash``, as it can be of any size."""
        hashes = sketches.select(*by, F.explode(sketch_col).alias("hash"))
        return hashes.filter(F.col("hash") <= self.highest).distinct()

    def containment_in(
        self,
        sketches: DataFrame,
        collection: DataFrame,
        id_col: str = "doc_id",
        sketch_col: str = "sketch",
    ) -> DataFrame:
        """``doc_id`` and its ``containment`` in a collection from :meth:`merge_groups`, such as an earlier crawl.

        Rows that share an id, null included, are merged into one document.
        """
        hashes = sketches.select(
            F.col(id_col).alias("doc_id"), F.explode_outer(sketch_col).alias("hash")
        )
        hashes = checkpoint_df(hashes.distinct())
        found = skew_safe_join(
            hashes, collection.select("hash").distinct(), ["hash"], "doc_id"
        )
        tally = hashes.select(
            "doc_id",
            (F.col("hash") <= self.highest).alias("retained"),
            F.lit(False).alias("found"),
        )
        tally = tally.union(found.select("doc_id", F.lit(False), F.lit(True)))
        share = F.try_divide(F.count_if("found"), F.count_if("retained"))
        return tally.groupBy("doc_id").agg(share.alias("containment"))
