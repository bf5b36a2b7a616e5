"""Display labels for codes shown on the dashboard; a code without a label shows as itself."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, functions as F


def label(code: Column, labels: dict[str, str]) -> Column:
    """The label of a code, or the code itself when it has none (NULL stays NULL)."""
    mapping = F.create_map(*[F.lit(x) for x in chain.from_iterable(labels.items())])
    return F.coalesce(F.try_element_at(mapping, code), code)
