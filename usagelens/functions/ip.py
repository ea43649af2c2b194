"""IPv4 address expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def ipv4_number(text: Column) -> Column:
    """Dotted IPv4 text as a 32-bit number; NULL unless it is four decimal parts 0 to 255."""
    parts = F.split(text, r"\.")
    number = (
        parts[0].cast("bigint") * 16777216
        + parts[1].cast("bigint") * 65536
        + parts[2].cast("bigint") * 256
        + parts[3].cast("bigint")
    )
    return F.when(text.rlike(_IPV4), number)


def prefix16(number: Column) -> Column:
    """The /16 block of an address number."""
    return F.shiftright(number, 16)
