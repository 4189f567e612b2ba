"""Text helpers: case folding, first regex captures, HTML entities, integers in JSON."""

from __future__ import annotations

import html.entities
from collections.abc import Callable
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``, which may use it many times.

    Catalyst substitutes column aliases into every place they are used, so an
    expensive expression (a JSON parse of a large body, a regex over a page)
    referenced several times would run several times.  A lambda variable is
    bound once, which keeps it to one evaluation.
    """
    return F.get(F.transform(F.array(value), body), 0)


@cache
def _fold_tables() -> tuple[str, str, dict[str, str]]:
    """Unicode full case folding as Python's ``str.casefold`` defines it.

    Returns the characters that fold to one other character (as two aligned
    strings for ``translate``) and those that fold to several characters.
    """
    src, dst, multi = [], [], {}
    for cp in range(0x110000):
        if 0xD800 <= cp <= 0xDFFF:
            continue
        ch = chr(cp)
        folded = ch.casefold()
        if folded == ch:
            continue
        if len(folded) == 1:
            src.append(ch)
            dst.append(folded)
        else:
            multi[ch] = folded
    return "".join(src), "".join(dst), multi


def casefold(c: Column) -> Column:
    """Full Unicode case folding, equal to Python's ``str.casefold``, on the JVM.

    One ``translate`` applies every one-to-one fold; the few characters that
    fold to several (such as ``ß`` to ``ss``) are expanded only in the rare
    strings that contain them.
    """
    src, dst, multi = _fold_tables()
    folded = F.translate(c, src, dst)
    cls = "[" + "".join(f"\\x{{{ord(ch):X}}}" for ch in multi) + "]"
    table = _map_literal("multi-char-folds", multi)

    def expand(text: Column) -> Column:
        parts = F.split(text, cls, -1)
        hits = F.regexp_extract_all(text, F.lit("(" + cls + ")"), F.lit(1))
        mapped = F.concat(F.transform(hits, lambda h: F.element_at(table, h)), F.array(F.lit("")))
        joined = F.array_join(F.zip_with(parts, mapped, lambda p, d: F.concat(p, d)), "")
        return F.when(text.rlike(cls), joined).otherwise(text)

    return let(folded, expand)


def first_capture(c: Column, pattern: str, group: int = 1) -> Column:
    """First capture of ``pattern`` in ``c``; NULL when ``c`` is NULL or nothing matches.

    Unlike ``regexp_extract``, an absent match is NULL rather than ``''``, so an
    empty capture stays distinguishable from a missing one.
    """
    return F.get(F.regexp_extract_all(c, F.lit(pattern), F.lit(group)), 0)


# Entity references: decimal, hexadecimal or named, each closed by ';'.  Numbers and
# the older names also count without it, unless a name or value goes on.
_OLDER_NAMES = "|".join(sorted((n for n in html.entities.html5 if not n.endswith(";")), key=len, reverse=True))
_NUMBER = "#[0-9]{1,8}|#[xX][0-9a-fA-F]{1,8}"
_ENTITY = f"&(?:(?:{_NUMBER}|[A-Za-z][A-Za-z0-9]{{0,31}});|(?:{_NUMBER}|{_OLDER_NAMES})(?![=;A-Za-z0-9]))"

# Numeric references from 128 to 159 mean the characters of Windows-1252.
_WINDOWS = {chr(c): bytes([c]).decode("cp1252") for c in range(128, 160) if c not in (0x81, 0x8D, 0x8F, 0x90, 0x9D)}


# Frequent references in attribute values, decoded by plain replacement (never '&amp;').
_COMMON_REFS = [("&quot;", '"'), ("&#34;", '"'), ("&#39;", "'"), ("&apos;", "'"), ("&lt;", "<"), ("&gt;", ">")]


_LITERALS: dict[tuple[str, int], Column] = {}


def _map_literal(key: str, table: dict[str, str]) -> Column:
    """A constant string-to-string map column, built once per Spark context.

    Building a large literal costs one call into the JVM per element, so the
    column is kept and reused by every query of the same context.
    """
    sc = SparkContext._active_spark_context
    cache_key = (key, id(sc))
    if cache_key not in _LITERALS:
        names = sorted(table)
        _LITERALS[cache_key] = F.map_from_arrays(
            F.array(*[F.lit(n) for n in names]), F.array(*[F.lit(table[n]) for n in names])
        )
    return _LITERALS[cache_key]


def _named_entities() -> Column:
    """Map from entity name to its text, from the HTML5 table in Python's standard library."""
    table = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}
    return _map_literal("html5-entities", table)


def _code_point_text(cp: Column) -> Column:
    """One character for a Unicode code point; U+FFFD for NUL, surrogates and out of range."""
    valid = (cp > 0) & (cp <= 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    safe = F.when(valid, cp).otherwise(F.lit(0xFFFD))
    text = F.decode(F.unhex(F.lpad(F.hex(safe), 8, "0")), "UTF-32")
    return F.translate(text, "".join(_WINDOWS), "".join(_WINDOWS.values()))


def html_unescape(c: Column) -> Column:
    """Decode named and numeric HTML character references, all on the JVM.

    The text is split around the references; each reference is decoded and the
    pieces are joined again.  Unknown names are kept as written.
    """
    named = _named_entities()

    def decode(written: Column) -> Column:
        ref = F.translate(written, "&;", "")
        is_hex = ref.startswith("#x") | ref.startswith("#X")
        is_dec = ref.startswith("#") & ~is_hex
        dec = F.when(is_dec, F.substring(ref, 2, 16).cast("bigint"))
        hx = F.when(is_hex, F.conv(F.substring(ref, 3, 16), 16, 10).cast("bigint"))
        return (
            F.when(is_dec, _code_point_text(dec))
            .when(is_hex, _code_point_text(hx))
            .otherwise(F.coalesce(F.element_at(named, ref), written))
        )

    def general(text: Column) -> Column:
        parts = F.split(text, _ENTITY, -1)
        refs = F.regexp_extract_all(text, F.lit(_ENTITY), F.lit(0))
        decoded = F.concat(F.transform(refs, decode), F.array(F.lit("")))
        joined = F.array_join(F.zip_with(parts, decoded, lambda p, d: F.concat(p, d)), "")
        return F.when(text.contains("&"), joined).otherwise(text)

    # The most frequent references are replaced directly first.  None of them
    # yields '&', so no new reference can appear and no reference is decoded twice.
    common = c
    for ref, ch in _COMMON_REFS:
        common = F.replace(common, F.lit(ref), F.lit(ch))
    return let(common, general)


def int_valued(text: Column, type_name: str = "int") -> Column:
    """Integer from a JSON value read as text: a number or numeric text with no fraction.

    Returns NULL when the value is missing, not numeric, fractional or out of range.
    """
    d = F.trim(text).try_cast("decimal(38,18)")
    # The cast rounds, so digits after the point are looked at as written.
    fraction = text.rlike(r"\.[0-9]*[1-9]") & ~text.rlike("[eE]")
    whole = d.isNotNull() & (d == F.floor(d)) & ~fraction
    return F.when(whole, d.try_cast(type_name))
