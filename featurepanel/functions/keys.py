"""Key and name normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from featurepanel.functions._util import as_col

# Characters stripped from both ends of typed text: space and tab.
BLANKS = " \t"


def trim_blanks(col) -> Column:
    """Remove leading and trailing spaces and tabs; NULL stays NULL."""
    return F.btrim(as_col(col), F.lit(BLANKS))


def feature_key(col) -> Column:
    """Canonical feature name: blanks trimmed at both ends, then lower-cased.

    ``' feat_1'``, ``'FEAT_1'`` and ``'feat_1 '`` all become ``'feat_1'``;
    inner blanks are kept, so ``'Feat_ 1'`` stays an unknown name.
    """
    return F.lower(trim_blanks(col))
