"""Document fingerprints from closed syncmers over word pieces.

A text is cut into words, and long words into pieces of at most eight
characters, so texts without spaces work too.  A run of ``K`` pieces is an
anchor when the smallest of its piece hashes lies at one of its two ends.
That depends on the run alone: an edit moves no anchor outside the runs it
touches, and about every second piece starts one.  Anchors keep their text
order, so two documents can be lined up by the positions of shared ones.
All expressions are Spark's own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE = r"[^\x20\x09-\x0D]{1,8}"
K = 4


def anchors(text: Column, k: int = K) -> Column:
    """Distinct 32-bit anchor hashes in the order of their first place in the text.

    Short texts in which no run of pieces is an anchor have one, the hash of
    the whole text; null and empty texts have none.
    """
    def of_pieces(hashes: Column) -> Column:
        def anchor(first: Column, i: Column) -> Column:
            rest = [F.get(hashes, i + j) for j in range(1, k)]
            inner = F.least(*rest[:-1]) if k > 3 else rest[0]
            return F.when((first <= inner) | (rest[-1] <= inner), F.hash(first, *rest))
        last = F.greatest(F.size(hashes) - (k - 1), F.lit(0))
        return F.array_except(F.transform(F.slice(hashes, F.lit(1), last), anchor), F.array(F.lit(None).cast("int")))

    def or_whole(found: Column) -> Column:
        return F.when(F.size(found) == 0, F.array(F.hash(text))).otherwise(found)

    hashes = F.transform(F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), lambda p: F.xxhash64(p))
    # The one-element transforms bind the hashes and anchors once for all that reads them.
    found = F.transform(F.transform(F.array(hashes), of_pieces), or_whole)
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<int>")).otherwise(F.element_at(found, 1))


def fingerprints(docs: DataFrame, text_col: str = "text", out: str = "anchors", k: int = K) -> DataFrame:
    """The documents with their anchors as column ``out``, which replaces a column of that name.

    Equal texts have equal anchors.  Repeated rows are fingerprinted each.
    """
    return docs.withColumn(out, anchors(F.col(text_col), k))


def as_string(found: Column) -> Column:
    """The anchors in text order, as one string."""
    return F.array_join(found.cast("array<string>"), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared share of two documents' anchors, from 0 (none) to 1 (all); two empty texts are alike."""
    both = F.size(a) + F.size(b)
    return F.when(both == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / both)
