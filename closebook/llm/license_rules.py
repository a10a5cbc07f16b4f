"""License detection signatures, listed in tie-breaking order.

Patterns are matched against a text's words joined by single spaces, ignoring ASCII case. So
``GPL-2.0`` matches ``gpl 2 0``, URLs are split into words, and comment markers and line breaks
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple

from closebook.llm.license_phrases import LICENSE_NAMES, LICENSE_EXCERPTS


class Priority(IntEnum):
    """Strength of the evidence. When two detections overlap, the higher-priority one is kept."""

    HINT = 0
    NAME = 1
    EXACT = 2
    TAG = 3
    DENIAL = 4


class Signature(NamedTuple):
    """A whole-word regex that identifies the license ``label``. Negations have no label.

    ``keywords`` lists the words required in every match, rarest first, with alternatives separated
    by ``|``. The pattern is evaluated only on texts that contain all of them. Detections from a
    ``pinned`` signature are never suppressed.
    """

    label: str | None
    priority: Priority
    keywords: str
    pattern: str
    pinned: bool = False


_LICENSE = "licen[sc]e"
_LICENSE_WORD = "license|licence"
_VERSION = "(?:version |ver |v |v)?"
_OR_LATER = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
_SPDX_TAG = f"spdx {_LICENSE} identifier"

# Unambiguous phrases that are always reported, regardless of context.
PINNED_SIGNATURES = (
    Signature("mit", Priority.NAME, "mit license under", "under the mit license", True),
    Signature(
        "apache-2", Priority.EXACT, "apache license", "apache license version 2", True
    ),
    Signature("cc-by-nc", Priority.NAME, "nc cc", "cc by nc", True),
)

# (keywords, pattern) for phrases that negate a license or would cause false positives.
_NEGATIONS = (
    ("licensed|licenced not", f"not {_LICENSE}d under (?:the |an? )?[^ ]+"),
    ("released not under", "not released under (?:the |an? )?[^ ]+"),
    ("distributed not under", "not distributed under (?:the |an? )?[^ ]+"),
    ("covered not", "not covered by (?:the |an? )?[^ ]+"),
    ("longer under", "no longer (?:[^ ]+ )?under (?:the |an? )?[^ ]+"),
    ("compatible|incompatible", "(?:in)?compatible with (?:the )?[^ ]+"),
    ("compatible|incompatible gpl", "gpl (?:in)?compatible"),
    ("domain public not", "not (?:in )?(?:the )?public domain"),
    ("laws licensed|licenced", f"{_LICENSE}d under the laws"),
)

# (label, keywords, pattern) for excerpts from license texts and standard notices.
_LICENSE_TEXT_PATTERNS = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining",
    ),
    (
        "mit",
        "portions",
        "included in all copies or substantial portions of the software",
    ),
    (
        "isc",
        "hereby fee",
        "distribute this software for any purpose with or without fee is hereby",
    ),
    (
        "bsd",
        "redistribution binary",
        "redistribution and use in source and binary forms",
    ),
    (
        "bsd-3-clause",
        "endorse neither",
        "neither the name of (?:[^ ]+ ){1,20}be used to endorse",
    ),
    (
        "bsd-4-clause",
        "advertising mentioning",
        "all advertising materials mentioning features",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "boost-1",
        "organization obtaining",
        "to any person or organization obtaining a copy",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "you can buy me a beer in return"),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "apache-2",
        "asf apache",
        f"{_LICENSE}d to the apache software foundation asf under one",
    ),
    (
        "mpl-2",
        "mpl distributed",
        "if a copy of the mpl was not distributed with this file",
    ),
    (
        "postgresql",
        "fee",
        "without fee and without a written agreement is hereby granted",
    ),
    ("cc0-1", "waived", "has waived all copyright and related or neighbou?ring rights"),
    ("fsfap", "royalty medium", "are permitted in any medium without royalty provided"),
    ("public-domain", "disclaims", "the authors? disclaims copyright to this"),
    ("public-domain", "creativecommons mark", "creativecommons org publicdomain mark"),
    ("cc0-1", "creativecommons zero", "creativecommons org publicdomain zero"),
    ("unlicense", "unlicense org", "unlicense org"),
    ("mit", "opensource mit", "opensource org licenses? mit"),
    ("isc", "opensource isc", "opensource org licenses? isc"),
    ("apache-2", "apache org", "apache org licenses license 2 0"),
    ("mit-0", "mit attribution", "mit no attribution"),
    ("bsd-2-clause", "bsd clause", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-3-clause", "bsd clause", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-4-clause", "bsd clause", "bsd (?:4|four) clause|(?:4|four) clause bsd"),
    ("0bsd", "bsd clause", "bsd (?:0|zero) clause|(?:0|zero) clause bsd"),
    ("bsd-2-clause", "simplified|freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd original", f"original bsd {_LICENSE}"),
)

# (label, keywords, pattern) for unversioned license names and rights reservations.
_COMMON_NAMES = (
    ("mit", f"{_LICENSE_WORD} mit|expat", f"(?:mit|expat) {_LICENSE}|{_LICENSE} mit"),
    ("mit", "licensed|licenced mit", f"mit {_LICENSE}d|{_LICENSE}d under (?:the )?mit"),
    ("mit", "lizenz|licencia mit", "der mit lizenz|licencia mit"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSE}d?"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa (?:open source )?{_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("ruby", f"ruby {_LICENSE_WORD}", f"ruby {_LICENSE}"),
    ("vim", f"vim {_LICENSE_WORD}", f"vim {_LICENSE}"),
    ("curl", f"curl {_LICENSE_WORD}", f"curl {_LICENSE}"),
    ("unicode", f"unicode {_LICENSE_WORD}", f"unicode (?:inc )?{_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beerware|ware", f"beer ?ware {_LICENSE}"),
    ("cc0-1", "cc0", "cc0"),
    ("cc0-1", "commons zero", "creative commons zero"),
    (
        "public-domain",
        "domain public",
        "(?:in|into|to) the public domain|public domain mark",
    ),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine public", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|al|en el) dominio p[uúÚ]blico"),
    ("all-rights-reserved", "reserved rights", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits tous", "tous droits r[eéÉ]serv[eéÉ]s"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "copying prohibited",
        "unauthori[sz]ed copying (?:[^ ]+ ){1,12}prohibited",
    ),
    (
        "proprietary",
        "reproduced part",
        "no part of this (?:[^ ]+ ){1,3}may be reproduced",
    ),
    ("proprietary", f"agreement {_LICENSE_WORD}", f"end user {_LICENSE} agreement"),
    (
        "non-commercial",
        "commercial|noncommercial only",
        "non ?commercial (?:use|purposes) only",
    ),
    (
        "research-only",
        "purposes research only",
        "for (?:academic )?research purposes only",
    ),
)

# (label, keywords, pattern) for phrases that indicate a license without identifying it.
_HINTS = (
    (
        "unknown",
        "licensed|licenced",
        f"{_LICENSE}d under (?:the terms of )?(?:the |an? )?[^ ]+",
    ),
    ("unknown", "spdx", f"{_SPDX_TAG} [^ ]+"),
    ("cc", "commons creative", "creative commons"),
    ("cc", "reserved some", "some rights reserved"),
)

# Unversioned SPDX identifiers, used directly as labels.
_PLAIN_SPDX_IDS = (
    *(
        "mit",
        "mit-0",
        "isc",
        "0bsd",
        "bsd-2-clause",
        "bsd-3-clause",
        "bsd-4-clause",
        "zlib",
        "x11",
    ),
    *(
        "ncsa",
        "openssl",
        "postgresql",
        "ruby",
        "vim",
        "curl",
        "json",
        "unlicense",
        "wtfpl",
    ),
)


class _LicenseFamily(NamedTuple):
    """A versioned license. ``short`` is its identifier and ``name`` matches its full name."""

    label: str
    short: str
    keywords: str
    name: str
    versions: str


_PUBLIC = f"public {_LICENSE}"
_GPL = f"(?:general {_PUBLIC}|gpl)"
_OR_LATER_FAMILIES = ("agpl", "lgpl", "gpl", "gfdl")
_FAMILIES = (
    _LicenseFamily("agpl", "agpl", "affero", f"(?:gnu )?affero {_GPL}", "1.0 3.0"),
    _LicenseFamily(
        "lgpl",
        "lgpl",
        "lesser|library",
        f"(?:gnu )?(?:lesser|library) {_GPL}",
        "2.0 2.1 3.0",
    ),
    _LicenseFamily("gpl", "gpl", "gpl|general", f"(?:gnu )?{_GPL}", "1.0 2.0 3.0"),
    _LicenseFamily(
        "gfdl", "gfdl", "gnu free", f"gnu free documentation {_LICENSE}", "1.1 1.2 1.3"
    ),
    _LicenseFamily(
        "apache", "apache", "apache", f"apache (?:software )?{_LICENSE}", "1.0 1.1 2.0"
    ),
    _LicenseFamily("mpl", "mpl", "mozilla", f"mozilla {_PUBLIC}", "1.0 1.1 2.0"),
    _LicenseFamily("epl", "epl", "eclipse", f"eclipse {_PUBLIC}", "1.0 2.0"),
    _LicenseFamily(
        "eupl", "eupl", "european union", f"european union {_PUBLIC}", "1.0 1.1 1.2"
    ),
    _LicenseFamily(
        "cddl",
        "cddl",
        "common",
        f"common development and distribution {_LICENSE}",
        "1.0 1.1",
    ),
    _LicenseFamily("cpl", "cpl", f"{_LICENSE_WORD} common", f"common {_PUBLIC}", "1.0"),
    _LicenseFamily(
        "artistic", "artistic", "artistic", f"artistic {_LICENSE}", "1.0 2.0"
    ),
    _LicenseFamily(
        "afl", "afl", "academic free", f"academic free {_LICENSE}", "2.1 3.0"
    ),
    _LicenseFamily(
        "osl", "osl", f"{_LICENSE_WORD} open", f"open software {_LICENSE}", "2.1 3.0"
    ),
    _LicenseFamily(
        "boost", "bsl", "boost software", f"boost software {_LICENSE}", "1.0"
    ),
    _LicenseFamily(
        "busl",
        "busl",
        f"{_LICENSE_WORD} business",
        f"business source {_LICENSE}",
        "1.1",
    ),
    _LicenseFamily(
        "sspl", "sspl", f"{_LICENSE_WORD} server", f"server side {_PUBLIC}", "1.0"
    ),
    _LicenseFamily("elastic", "elastic", "elastic", f"elastic {_LICENSE}", "2.0"),
    _LicenseFamily(
        "ofl", "ofl", "font open", f"(?:sil )?open font {_LICENSE}", "1.0 1.1"
    ),
    _LicenseFamily("lppl", "lppl", "latex", f"latex project {_PUBLIC}", "1.2 1.3c"),
    _LicenseFamily(
        "psf",
        "psf",
        "python foundation",
        f"python software foundation {_LICENSE}",
        "2.0",
    ),
    _LicenseFamily("php", "php", "php", f"php {_LICENSE}", "3.0 3.01"),
    _LicenseFamily("zpl", "zpl", "zope", f"zope {_PUBLIC}", "2.0 2.1"),
    _LicenseFamily(
        "upl", "upl", "permissive", f"universal permissive {_LICENSE}", "1.0"
    ),
    _LicenseFamily("cecill", "cecill", "cecill", f"cecill(?: {_LICENSE})?", "2.0 2.1"),
    _LicenseFamily("odbl", "odbl", "database open", f"open database {_LICENSE}", "1.0"),
    _LicenseFamily(
        "pddl", "pddl", "dedication", f"public domain dedication and {_LICENSE}", "1.0"
    ),
    _LicenseFamily(
        "ogl",
        "ogl",
        f"{_LICENSE_WORD} government",
        f"open government {_LICENSE}",
        "2.0 3.0",
    ),
)

# Creative Commons license terms, with their valid combinations and versions.
_CC_TERMS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "nd": "no ?deriv(?:s|atives|ative works)",
    "sa": "share ?alike",
}
_CC_KINDS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _versioned_label(label: str, version: str) -> str:
    return f"{label}-{version.removesuffix('.0')}"


def _number(version: str) -> str:
    """Return a regex for a version number, treating a trailing ``.0`` as optional."""
    major, minor = version.split(".")
    return f"{major}(?: 0|(?! [0-9] ))" if minor == "0" else f"{major} {minor}"


def _spdx_signature(label: str) -> Signature:
    return Signature(
        label, Priority.TAG, "spdx", f"{_SPDX_TAG} {label.replace('-', ' ')}"
    )


def _family_signatures(family: _LicenseFamily) -> Iterator[Signature]:
    short_id = family.short
    yield Signature(family.label, Priority.NAME, family.keywords, family.name)
    for version in family.versions.split():
        label = _versioned_label(family.label, version)
        version_pattern = _number(version)
        major = version[0]
        id_keywords = f"{short_id}|{short_id}{major}|{short_id}v{major}"
        id_pattern = f"(?:gnu )?{short_id}(?: {_VERSION}|v?){version_pattern}"
        if family.name.startswith(short_id):
            # The identifier is also an ordinary word or a product, as in "Apache 2.0 is installed".
            id_pattern = f"under (?:the )?{id_pattern}|{_LICENSE} {id_pattern}|{id_pattern} {_LICENSE}d?"
        qualifier = f"(?:{short_id} |as published by the free software foundation (?:either )?)?"
        variants = (
            (
                Priority.TAG,
                f"spdx {short_id}",
                f"{_SPDX_TAG} {short_id} {version_pattern}",
            ),
            (Priority.EXACT, id_keywords, id_pattern),
            (
                Priority.EXACT,
                family.keywords,
                f"{family.name} {qualifier}{_VERSION}{version_pattern}",
            ),
        )
        for priority, keywords, pattern in variants:
            yield Signature(label, priority, keywords, pattern)
            if family.label in _OR_LATER_FAMILIES:
                or_later_pattern = f"{pattern} (?:of the {_LICENSE} )?{_OR_LATER}"
                yield Signature(
                    f"{label}-or-later", priority, keywords, or_later_pattern
                )


def _creative_commons_signatures(kind: str) -> Iterator[Signature]:
    label = "cc-" + kind.replace(" ", "-")
    terms = " ".join(_CC_TERMS[term] for term in kind.split())
    variants = (
        (f"cc {kind}", f"cc {kind}"),
        ("commons creative", f"creative commons (?:{terms}|(?:cc )?{kind})"),
        (f"creativecommons {kind}", f"creativecommons org licenses {kind}"),
    )
    for keywords, pattern in variants:
        yield Signature(label, Priority.NAME, keywords, pattern)
        for version in _CC_VERSIONS:
            versioned_pattern = (
                f"{pattern} (?:{_LICENSE} )?{_VERSION}{version.replace('.', ' ')}"
            )
            yield Signature(
                _versioned_label(label, version),
                Priority.EXACT,
                keywords,
                versioned_pattern,
            )


SIGNATURES = (
    *PINNED_SIGNATURES,
    *(Signature(None, Priority.DENIAL, *negation) for negation in _NEGATIONS),
    *map(_spdx_signature, _PLAIN_SPDX_IDS),
    *(
        Signature(label, Priority.EXACT, *rule)
        for label, *rule in _LICENSE_TEXT_PATTERNS + LICENSE_EXCERPTS
    ),
    *(signature for family in _FAMILIES for signature in _family_signatures(family)),
    *(
        signature
        for kind in _CC_KINDS
        for signature in _creative_commons_signatures(kind)
    ),
    *(
        Signature(label, Priority.NAME, *rule)
        for label, *rule in _COMMON_NAMES + LICENSE_NAMES
    ),
    *(Signature(label, Priority.HINT, *rule) for label, *rule in _HINTS),
)
