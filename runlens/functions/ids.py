"""Text rules for ids and names.

Job ids are GUID text. The scheduler prints them in upper case, but an older
export wrote lower case, so every id is upper-cased on the way in and ids
compare ignoring case everywhere. Name matching ignores case too, but keeps
blanks and accents: ``'Backup '`` does not equal ``'BACKUP'``, and ``'ü'`` does
not equal ``'u'``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def canon_id(col: ColumnOrName = "job_id") -> Column:
    """The id in its canonical, upper-case form."""
    return F.upper(F.col(col) if isinstance(col, str) else col)


_GUID = r"^[0-9A-F]{8}(-[0-9A-F]{4}){3}-[0-9A-F]{12}\z"
_GUID_BYTES = 16
# Longer than a packed GUID, so that no other text can look like one.
_OTHER = bytes(_GUID_BYTES + 1)


def pack_id(col: ColumnOrName = "job_id") -> Column:
    """A canonical id in fewer bytes, for rows on their way between tasks: a GUID takes 16 instead of 36.

    Different ids stay different, whatever their form, and :func:`unpack_id` gives the id back.
    """
    c = F.col(col) if isinstance(col, str) else col
    guid = F.unhex(F.replace(c, F.lit("-"), F.lit("")))
    return F.when(c.rlike(_GUID), guid).otherwise(F.concat(F.lit(_OTHER), c.cast("binary")))


def unpack_id(col: ColumnOrName = "job_id") -> Column:
    """The id that :func:`pack_id` packed."""
    c = F.col(col) if isinstance(col, str) else col
    digits = F.hex(c)
    guid = F.concat_ws("-", *[F.substring(digits, start, length) for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))])
    other = F.substr(c, F.lit(len(_OTHER) + 1)).cast("string")
    return F.when(F.length(c) == _GUID_BYTES, guid).otherwise(other)


def upper_in(col: ColumnOrName, values: Iterable[str]) -> Column:
    """True where the upper-cased column equals one of the upper-cased values."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c).isin([v.upper() for v in values])


def upper_startswith(col: ColumnOrName, prefix: str) -> Column:
    """True where the column starts with ``prefix``, ignoring case only."""
    c = F.col(col) if isinstance(col, str) else col
    return F.startswith(F.upper(c), F.lit(prefix.upper()))
