"""Normal form of a team name, for finding spelling variants.

The normal form applies Unicode NFKC, then case folding, then replaces every
run of white space (ideographic and non-breaking spaces included) with one
space and strips both ends.  Spark has no Unicode normalization function, so
this one is an Arrow-batched pandas UDF; callers apply it to distinct names
only, never to every archive line.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_WHITE_RUN = re.compile(r"\s+")


def normal_form_text(name: str | None) -> str | None:
    """The normal form of one name (None stays None)."""
    if name is None:
        return None
    folded = unicodedata.normalize("NFKC", name).casefold()
    return _WHITE_RUN.sub(" ", folded).strip()


def _normal_form_udf():
    # Built inside a function so the UDF ships by value: executors need only
    # the standard library and pandas, not this package.
    def normalize(names: pd.Series) -> pd.Series:
        import re as _re
        import unicodedata as _ud

        white = _re.compile(r"\s+")
        return names.map(
            lambda s: white.sub(" ", _ud.normalize("NFKC", s).casefold()).strip(),
            na_action="ignore",
        )

    return F.pandas_udf(normalize, T.StringType())


def normal_form(name: Column) -> Column:
    """Column version of :func:`normal_form_text`."""
    return _normal_form_udf()(name)
