"""License scanner configuration: sentence patterns for license notices and the rules built on them."""

from __future__ import annotations

from typing import NamedTuple

# Ordered from least to most restrictive. A text with several licenses gets the most restrictive.
CATEGORIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")
PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, PROPRIETARY = CATEGORIES


class LicenseRule(NamedTuple):
    """A license and the ordered sequence of sentence IDs that identifies it.

    ``a|b`` matches either sentence, and ``a?`` marks a sentence as optional.
    """

    license: str
    category: str
    sentences: str


# Case-insensitive prefilter. Every known sentence contains one of these; all others are skipped.
LEGAL_KEYWORDS = """
    licen right warrant redistribut permission domain under provided subject governed advertising
""".split()

# An unrecognized sentence matching this pattern makes the license "unknown" rather than "none".
LICENSE_MENTION_PATTERN = (
    r"licen[cs]ed? under|licen[cs]e agreement|spdx license identifier|copyright"
)

# Maps spelling variants to the canonical form used by the patterns below.
SPELLING_REPLACEMENTS = {
    r"licenc": "licens",
    r"\b(?:version|ver|v) ?(?=\d)|(?<=gpl)v(?=\d)": " ",
    r"\b(?:gnu )?affero general public license": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license": "lgpl",
    r"\b(?:gnu )?general public license|\bgnu gpl": "gpl",
    r"\bmozilla public license": "mpl",
    r"\bcreative commons": "cc",
    r"\bcreativecommons org licenses": "licensed under cc",
    r"\bcreativecommons org publicdomain zero": "licensed under cc0",
    r"\battribution": "by",
    r"\bnon ?commercial": "nc",
    r"\bshare ?alike": "sa",
    r"\bno ?deriv(?:ative)?s": "nd",
}

# Matches the grant phrase that precedes a license name, such as "licensed under".
_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?<!never )(?:licensed|released|distributed|available|published|provided"
    r"|modify it) under|subject to|governed by|spdx license identifier|^ ?license)"
    r"(?: \S+){0,9}?(?<! not) "
)
_GNU_VERSIONS = {"agpl": ("3.0",), "lgpl": ("3.0", "2.1"), "gpl": ("3.0", "2.0")}
_CREATIVE_COMMONS_TERMS = {
    "by nc nd": RESTRICTED,
    "by nc sa": RESTRICTED,
    "by nc": RESTRICTED,
    "by nd": RESTRICTED,
    "by sa": COPYLEFT,
    "by": PERMISSIVE,
}
_CREATIVE_COMMONS_VERSIONS = ("4.0", "3.0", "2.0")


def _version_pattern(number: str) -> str:
    return number.replace(".", r"\.").replace(r"\.0", r"(?:\.0)?")


def _versioned_notices(
    name: str, pattern: str, category: str, versions: tuple[str, ...]
) -> dict:
    """Build one notice per version, plus a fallback for unlisted or missing versions."""
    known_versions = "|".join(map(_version_pattern, versions))
    notices = {
        f"{name}-{v}": (rf"{pattern} {_version_pattern(v)}", category) for v in versions
    }
    return notices | {
        name: (rf"(?>{pattern})(?! (?:nc|nd|sa|{known_versions})(?!\S))", category)
    }


def _license_context_pattern(word: str) -> str:
    """Match an ambiguous word only after "under", before a version, or near a license mention."""
    context = r"(?<=under |licens.{1,200})|(?=\S+ \d(?:\.\d)?(?!\S)|.{1,200}licens)"
    return f"(?={word})(?:{context}){word}"


# Licenses a single sentence can grant, mapped to (name pattern in normalized text, category).
_NOTICES = {
    **_versioned_notices(
        "Apache",
        _license_context_pattern("apache") + "(?: software)?(?: license)?",
        PERMISSIVE,
        ("2.0",),
    ),
    "MIT": (_license_context_pattern("mit"), PERMISSIVE),
    "ISC": (_license_context_pattern("isc"), PERMISSIVE),
    "BSD-3-Clause": ("(?:bsd 3 clause|3 clause bsd|new bsd)", PERMISSIVE),
    "BSD-2-Clause": ("(?:bsd 2 clause|2 clause bsd|simplified bsd)", PERMISSIVE),
    **_versioned_notices("MPL", "mpl", COPYLEFT, ("2.0",)),
    "CC0-1.0": ("cc(?:0| zero)", PUBLIC_DOMAIN),
    "Unlicense": ("unlicense", PUBLIC_DOMAIN),
}
for _name, _versions in _GNU_VERSIONS.items():
    _words = f"{_name}(?: {_name})?(?: license)?(?: as published by the free software foundation)?"
    _NOTICES |= _versioned_notices(
        _name.upper(), f"{_words}(?: either)?", COPYLEFT, _versions
    )
for _terms, _category in _CREATIVE_COMMONS_TERMS.items():
    _name = f"CC {_terms}".upper().replace(" ", "-")
    _NOTICES |= _versioned_notices(
        _name, f"cc {_terms}", _category, _CREATIVE_COMMONS_VERSIONS
    )

# Headings of full license texts: name, version and publication date.
_HEADINGS = {
    "AGPL-3.0": "agpl 3 19 november 2007",
    "Apache-2.0": r"apache license 2\.0 january 2004",
    "GPL-2.0": "gpl 2 june 1991",
    "GPL-3.0": "gpl 3 29 june 2007",
    "LGPL-2.1": r"lgpl 2\.1 february 1999",
    "LGPL-3.0": "lgpl 3 29 june 2007",
}

# Maps each sentence ID to the regex that matches its normalized text.
SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-condition": "the above copyright notice and this permission notice shall be included",
    "isc-permission": "permission to use copy modify and(?: or)? distribute this software for any",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": r"software is provided(?: by(?: \S+){1,12}?)? as is",
    "later-version": r"or at your option any later version|gpl \S+ or later",
    "unlicense-release": "free and unencumbered software released into the public domain",
    "public-domain": "(?<!not )(?:dedicated|released|placed) (?:to|into|in) the public domain",
    **{
        f"under-{name}": _LICENSED_UNDER_PATTERN + pattern
        for name, (pattern, _) in _NOTICES.items()
    },
    **{f"heading-{name}": pattern for name, pattern in _HEADINGS.items()},
}

# Order matters: each rule consumes the sentences it matches, so later rules cannot reuse them.
_PREAMBLE = "copyright? all-rights-reserved?"
_BSD_SEQUENCE = f"{_PREAMBLE} bsd-permission bsd-source bsd-binary"
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_SEQUENCE} bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, f"{_BSD_SEQUENCE} bsd-endorsement as-is?"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_SEQUENCE} as-is?"),
    LicenseRule("MIT", PERMISSIVE, f"{_PREAMBLE} mit-permission mit-condition as-is?"),
    LicenseRule("ISC", PERMISSIVE, f"{_PREAMBLE} isc-permission as-is"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense-release public-domain"),
    *(
        LicenseRule(
            f"{name}-or-later", COPYLEFT, f"{_PREAMBLE} under-{name} later-version"
        )
        for name in _NOTICES
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, category, f"{_PREAMBLE} under-{name}")
        for name, (_, category) in _NOTICES.items()
    ),
    *(
        LicenseRule(name, _NOTICES[name][1], f"{_PREAMBLE} heading-{name}")
        for name in _HEADINGS
    ),
    LicenseRule("Public-Domain", PUBLIC_DOMAIN, "public-domain"),
    LicenseRule("All-Rights-Reserved", PROPRIETARY, "all-rights-reserved"),
)
