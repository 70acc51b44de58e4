"""Parsing of distinguished names (DNs) and security identifiers (SIDs) of directory objects.

A DN lists its components (RDNs) leaf first, as in ``CN=Ann,OU=Dev,DC=corp``.
Backslash-escaped commas are not treated as separators, and escape sequences are preserved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.functions.arrays import bind_once

_RDN_SEPARATOR = r"(?<!\\),"


def rdn_values(dn: Column, attribute_type: str) -> Column:
    """Extract all RDN values of a case-insensitive attribute type such as ``OU``, leaf first."""
    pattern = (
        rf"(?is)(?:\A|{_RDN_SEPARATOR}){attribute_type}=(.*?)(?={_RDN_SEPARATOR}|\z)"
    )
    return F.regexp_extract_all(dn, F.lit(pattern))


def innermost_ou(dn: Column) -> Column:
    """Return the name of the innermost organizational unit, or null if there is none."""
    return F.get(rdn_values(dn, "OU"), 0)


def common_name(dn: Column) -> Column:
    """Return the first ``CN`` value, falling back to the full DN."""
    return F.coalesce(F.get(rdn_values(dn, "CN"), 0), dn)


def parent_dn(dn: Column) -> Column:
    """Return the parent container's DN, or null for a single-component DN."""
    return F.get(F.split(dn, _RDN_SEPARATOR, 2), 1)


def dn_and_ancestors(dn: Column) -> Column:
    """Return an array of the DN followed by its ancestor DNs up to the root."""

    def build_suffixes(rdns: Column) -> Column:
        return F.transform(
            rdns,
            lambda _, index: F.array_join(F.slice(rdns, index + 1, F.size(rdns)), ","),
        )

    return bind_once(F.split(dn, _RDN_SEPARATOR), build_suffixes)


def sid_text(sid: Column) -> Column:
    """A binary security identifier as ``S-1-5-32-544``, or null if its length is wrong.

    The bytes are a revision, a count, a six-byte big-endian authority and then ``count``
    little-endian numbers of four bytes.
    """

    def read_big_endian(start: int, length: int) -> Column:
        return F.conv(F.hex(F.substring(sid, start, length)), 16, 10)

    sub_authority_hex = F.hex(F.substr(sid, F.lit(9)))
    hex_words = F.regexp_extract_all(
        F.regexp_replace(sub_authority_hex, "(..)(..)(..)(..)", "$4$3$2$1"),
        F.lit("(.{8})"),
    )
    sub_authorities = F.transform(hex_words, lambda word: F.conv(word, 16, 10))
    has_valid_length = F.length(sid) == 8 + 4 * read_big_endian(2, 1).try_cast("int")
    return F.when(
        has_valid_length,
        F.concat_ws(
            "-",
            F.lit("S"),
            read_big_endian(1, 1),
            read_big_endian(3, 6),
            sub_authorities,
        ),
    )
