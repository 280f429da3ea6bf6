"""Reference data for the licence scanner: normalisation rules, sentence patterns and licence matching rules.

Patterns are Java regular expressions over normalised sentences: lower case, with single spaces replacing all
punctuation except the dot in a version number, and `NORMALIZATION_RULES` applied. The wording comes from the public
licence texts, and licences are named by their SPDX identifiers.
"""

from typing import NamedTuple

# Usage categories, ordered from least to most restrictive.
USAGE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "noncommercial",
    "reserved",
)

# Stems that mark a sentence as legal text. Every wording in SENTENCE_PATTERNS has one, or one of GRANT_PHRASES.
LEGAL_STEMS = (
    "licen",
    "copyright",
    "rights",
    "permi",
    "warrant",
    "redistribut",
    "liable",
    "gpl",
    "commons",
    "domain",
    "apache",
    "cc-by",
    "cc by",
    "cc0",
    "©",
)

_GRANT_VERBS = (
    "released",
    "distributed",
    "published",
    "available",
    "provided",
    "offered",
    "shared",
)
_GOVERNING_PHRASES = ("governed by", "covered by", "subject to the terms of")

# Phrases that can grant a licence without any legal stem. They count only when followed by a licence name.
GRANT_PHRASES = (
    *(f"{verb} under" for verb in _GRANT_VERBS),
    *_GOVERNING_PHRASES,
    "modify it under",
)

# (pattern, replacement) pairs that rewrite equivalent wordings to the form the sentence patterns use. Applied in order.
NORMALIZATION_RULES = (
    (r"licenc", "licens"),
    (r"\b(?:gnu )?(?:affero general public license|agpl)", "agpl"),
    (r"\b(?:gnu )?(?:(?:lesser|library) general public license|lgpl)", "lgpl"),
    (r"\b(?:gnu )?(?:general public license|gpl)", "gpl"),
    (r"\bmozilla public license", "mpl"),
    (r"\beclipse public license", "epl"),
    (r"\bcreative ?commons(?: org licenses)?", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv[a-z]*(?: works)?", "nd"),
    (r"(?:(?<=gpl)| )(?:version|ver|v) ?(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (rf"\b(?:{'|'.join(_GRANT_VERBS)}) under\b", "licensed under"),
    (rf"\b(?:{'|'.join(_GOVERNING_PHRASES)})\b", "licensed under"),
    (r"\bunder (?:the terms (?:and conditions )?of )?(?:the |an? )?", "under "),
    (r"^license |\bspdx license identifier ", "licensed under "),
)

# Optional text between a licence name and its version number.
_VERSION_PREFIX_PATTERN = "(?: software)?(?: license)?(?: as published by the free software foundation)?(?: either)?"


class LicenseRule(NamedTuple):
    """Identifies a licence by its consecutive `sentences`. A `fallback` applies only if no other rule has matched."""

    license: str
    usage: str
    sentences: tuple[str, ...]
    fallback: bool = False


def _expand_versions(
    family: str, name: str, usage: str, *versions: str
) -> list[tuple[str, str, str]]:
    """Return an entry per version of a licence family, followed by one for notices that give no version."""

    def build_pattern(version: str) -> str:
        version_pattern = version.removesuffix(".0").replace(".", r"\.")
        return f"{name}{_VERSION_PREFIX_PATTERN} {version_pattern}"

    return [
        *(
            (f"{family}-{version}", usage, build_pattern(version))
            for version in versions
        ),
        (family, usage, name),
    ]


def _creative_commons_versions(terms: str, usage: str) -> list[tuple[str, str, str]]:
    name = f"cc {terms.lower().replace('-', ' ')}"
    return _expand_versions(f"CC-{terms}", name, usage, "2.0", "2.5", "3.0", "4.0")


# Licences that a single sentence can grant by name, as (identifier, usage category, normalised name pattern).
_NAMED_LICENSES = (
    *_expand_versions("AGPL", "agpl", "copyleft", "3.0"),
    *_expand_versions("LGPL", "lgpl", "copyleft", "2.0", "2.1", "3.0"),
    *_expand_versions("GPL", "gpl", "copyleft", "2.0", "3.0"),
    *_expand_versions("MPL", "mpl", "copyleft", "1.1", "2.0"),
    *_expand_versions("EPL", "epl", "copyleft", "1.0", "2.0"),
    *_expand_versions("Apache", "apache", "permissive", "1.1", "2.0"),
    *_creative_commons_versions("BY-NC-SA", "noncommercial"),
    *_creative_commons_versions("BY-NC-ND", "noncommercial"),
    *_creative_commons_versions("BY-NC", "noncommercial"),
    *_creative_commons_versions("BY-ND", "no_derivatives"),
    *_creative_commons_versions("BY-SA", "copyleft"),
    *_creative_commons_versions("BY", "permissive"),
    ("CC0-1.0", "public_domain", "(?:cc )?(?:cc0|cc zero)"),
    ("BSD-3-Clause", "permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    ("BSD-2-Clause", "permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
    ("BSD", "permissive", "bsd"),
    ("MIT", "permissive", "mit"),
    ("ISC", "permissive", "isc"),
    ("Unlicense", "public_domain", "unlicense"),
)

# (sentence ID, pattern) pairs. A sentence gets the ID of the first pattern found in it.
SENTENCE_PATTERNS = (
    (
        "denial",
        r"(?:not|never|no longer) (?:been |be )?(?:licensed under|in the public domain)",
    ),
    (
        "mit_grant",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit_condition",
        "copyright notice and this permission notice .{0,40}shall be included in all copies",
    ),
    (
        "isc_grant",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    ),
    (
        "bsd_grant",
        "redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd_source",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd_binary",
        "redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "bsd_endorsement",
        "to endorse or promote products derived from this software without .{0,30}permission",
    ),
    (
        "unlicense_grant",
        "free and unencumbered software released into the public domain",
    ),
    ("apache_title", "apache license 2 january 2004"),
    *(
        (f"under_{license}", f"(?:licensed|modify it|redistribute it) under {name}")
        for license, _, name in _NAMED_LICENSES
    ),
    (
        "dedication",
        "(?:dedicated to|released into|placed in|this \\w+ is in) the public domain",
    ),
    ("compliance", "may not use this file except in compliance with the license"),
    (
        "license_location",
        "(?:obtain|received) a copy of the (?:license|[al]?gpl)|see the (?:license|[al]?gpl) for",
    ),
    ("no_warranty", "as is .{0,60}warrant\\w+|without any warranty"),
    ("no_liability", "in no event shall .{0,80}be liable"),
    ("rights_reserved", "all rights reserved"),
    ("copyright", "(?:copyright|©) (?:c |© )?\\d{4}"),
)

# Rules in evaluation order. A match consumes its sentences, so longer rules come before any that match part of them.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        ("bsd_grant", "bsd_source", "bsd_binary", "bsd_endorsement"),
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", ("bsd_grant", "bsd_source", "bsd_binary")
    ),
    LicenseRule(
        "BSD-1-Clause", "permissive", ("bsd_grant", "bsd_source", "no_warranty")
    ),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_condition")),
    LicenseRule("MIT-0", "permissive", ("mit_grant", "no_warranty")),
    LicenseRule("ISC", "permissive", ("isc_grant", "no_warranty")),
    LicenseRule("Unlicense", "public_domain", ("unlicense_grant",)),
    LicenseRule("Apache-2.0", "permissive", ("apache_title",)),
    *(
        LicenseRule(license, usage, (f"under_{license}",))
        for license, usage, _ in _NAMED_LICENSES
    ),
    LicenseRule("public-domain", "public_domain", ("dedication",)),
    LicenseRule("all-rights-reserved", "reserved", ("rights_reserved",), fallback=True),
)
