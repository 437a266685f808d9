"""IPv4 expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_DOTTED_QUAD = r"^([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\.([0-9]{1,3})\z"


def ipv4_to_long(c) -> Column:
    """Address as a number, or null unless the text is exactly four decimal octets 0..255."""
    col = F.col(c) if isinstance(c, str) else c
    octets = [F.regexp_extract(col, _DOTTED_QUAD, i).cast("long") for i in range(1, 5)]
    ok = col.rlike(_DOTTED_QUAD)
    for o in octets:
        ok = ok & (o <= 255)
    value = octets[0] * 16777216 + octets[1] * 65536 + octets[2] * 256 + octets[3]
    return F.when(ok, value)


def _quad(text: str) -> int:
    a, b, c, d = (int(x) for x in text.split("."))
    return (a << 24) | (b << 16) | (c << 8) | d


def cidr_bounds(block: str) -> tuple[int, int]:
    """[from, to) of a CIDR block such as '10.0.0.0/8', or of an 'a.b.c.d-e.f.g.h' range."""
    if "/" in block:
        base, bits = block.split("/")
        size = 1 << (32 - int(bits))
        start = _quad(base) & ~(size - 1) & 0xFFFFFFFF
        return start, start + size
    lo, hi = block.split("-")
    return _quad(lo), _quad(hi)
