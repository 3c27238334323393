"""Board-name normalisation.

Feeds pad names with ASCII spaces or the ideographic space U+3000, and the second
provider changes letter case, so names are compared after normalising them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Padding characters the feeds add around names: ASCII space and ideographic space U+3000.
_PAD = "[ 　]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_trailing(c) -> Column:
    """Name with trailing ASCII spaces and U+3000 removed."""
    return F.regexp_replace(_col(c), f"{_PAD}+$", "")


def name_key(c) -> Column:
    """Matching key of a name: padding removed on both sides, then lower-cased."""
    return F.lower(F.regexp_replace(_col(c), f"^{_PAD}+|{_PAD}+$", ""))
