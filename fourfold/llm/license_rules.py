"""License detection rules, ordered from the weakest evidence to the strongest.

A rule has a label, the keywords that every match contains, a regular expression and a priority. It
matches whole words in text normalized to lowercase words separated by single spaces, so "GPL-2.0+"
becomes "gpl 2 0". Labels follow SPDX identifiers, in lowercase and without ".0". A rule without a
label only suppresses other matches.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    label: str | None
    keywords: list[str]
    pattern: str
    priority: int


MENTION, NAME, WORDING, DECLARATION = 1, 2, 3, 4

# Confidence that a document has a license, by detection priority.
CONFIDENCE = {MENTION: 0.5, NAME: 0.8, WORDING: 0.95, DECLARATION: 1.0}

# Phrases that are always reported, regardless of overlapping matches.
FIRM_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

LICENSE_PATTERN = "licen[cs]e"
VERSION_PREFIX_PATTERN = "(?:version |ver |v ?)?"
LICENSED_UNDER_PATTERN = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
OR_LATER_PATTERN = "or (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
FSF_PATTERN = "as published by the free software foundation (?:either )?"


def word_gap_pattern(max_words: int) -> str:
    return f"(?: [^ ]+){{0,{max_words}}}?"


_BSD_PATTERN = f"redistribution and use in source and binary forms{word_gap_pattern(40)} redistributions in binary form must reproduce"

MENTIONS = [
    ("gpl", "general public", f"(?:gnu )?general public {LICENSE_PATTERN}"),
    ("gpl", "gpl", f"gnu gpl|{LICENSED_UNDER_PATTERN}gpl|gpl licen[cs]ed?"),
    (
        "lgpl",
        "general public",
        f"(?:gnu )?(?:lesser|library) general public {LICENSE_PATTERN}",
    ),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    (
        "agpl",
        "affero",
        f"(?:gnu )?affero (?:general public {LICENSE_PATTERN}|gpl(?: {LICENSE_PATTERN})?)",
    ),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation free", f"(?:gnu )?free documentation {LICENSE_PATTERN}"),
    ("gfdl", "gfdl", "gfdl"),
    (
        "apache",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN}|{LICENSED_UNDER_PATTERN}apache",
    ),
    ("bsd", "bsd", f"bsd (?:style |like )?licen[cs]ed?|{LICENSED_UNDER_PATTERN}bsd"),
    ("mpl", "mozilla public", f"mozilla public {LICENSE_PATTERN}"),
    ("epl", "eclipse public", f"eclipse public {LICENSE_PATTERN}"),
    ("eupl", "european public", f"european union public {LICENSE_PATTERN}"),
    (
        "cddl",
        "development distribution",
        f"common development and distribution {LICENSE_PATTERN}",
    ),
    (
        "artistic",
        "artistic",
        f"{LICENSED_UNDER_PATTERN}(?:perl )?artistic {LICENSE_PATTERN}",
    ),
    ("afl", "academic free", f"academic free {LICENSE_PATTERN}"),
    ("osl", "open software", f"open software {LICENSE_PATTERN}"),
    ("ofl", "font open", f"(?:sil )?open font {LICENSE_PATTERN}"),
    ("lppl", "latex project", f"latex project public {LICENSE_PATTERN}"),
    ("cecill", "cecill", f"cecill {LICENSE_PATTERN}|licence cecill"),
    ("ogl", "government open", f"open government {LICENSE_PATTERN}"),
    (
        "cc",
        "creative commons",
        f"creative commons (?:{LICENSE_PATTERN}|lizenz)|licenci?[ae] creative commons",
    ),
    ("public-domain", "domain public", "(?:is|are) in the public domain"),
    ("public-domain", "gemeinfrei", "gemeinfrei"),
    ("public-domain", "domaine public", "dans le domaine public"),
    ("public-domain", "dominio", "(?:de|en el) dominio p[uú]blico"),
    ("all-rights-reserved", "rights reserved", "all rights reserved"),
    ("all-rights-reserved", "rechte vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "droits tous", "tous (?:les )?droits r[eé]serv[eé]s"),
    ("all-rights-reserved", "derechos reservados", "todos los derechos reservados"),
    ("all-rights-reserved", "diritti riservati", "tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "direitos reservados", "todos os direitos reservados"),
    ("all-rights-reserved", "rechten voorbehouden", "alle rechten voorbehouden"),
    ("all-rights-reserved", "prawa wszelkie", "wszelkie prawa zastrze[zż]one"),
    ("all-rights-reserved", "forbeholdt rettigheter", "alle rettigheter forbeholdt"),
    ("all-rights-reserved", "kaikki oikeudet", "kaikki oikeudet pid[aä]tet[aä][aä]n"),
    ("all-rights-reserved", "urheberrechtlich", "urheberrechtlich gesch(?:ü|ue)tzt"),
    (
        "all-rights-reserved",
        "interdite reproduction",
        f"(?:toute )?reproduction{word_gap_pattern(8)} interdite",
    ),
    ("all-rights-reserved", "prohibida", "prohibida (?:la|su) reproducci[oó]n"),
    ("proprietary", "licensed sold", "is licensed not sold"),
    (
        "proprietary",
        "confidential proprietary",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement user", f"end user {LICENSE_PATTERN} agreement"),
    (
        "non-commercial",
        "commercial only",
        "for (?:personal (?:and )?)?non commercial (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial prohibited",
        "commercial use is (?:strictly )?prohibited",
    ),
    (
        "research-only",
        "research only",
        "for (?:academic |educational (?:and|or) )?research (?:use|purposes) only",
    ),
]

NAMES = [
    (
        "mit",
        "mit",
        f"mit (?:x11 |expat )?licen[cs]ed?|{LICENSED_UNDER_PATTERN}mit(?: {LICENSE_PATTERN})?|licen[cs]e mit",
    ),
    ("mit", "expat", f"expat {LICENSE_PATTERN}"),
    (
        "mit-0",
        "mit",
        f"(?:{LICENSED_UNDER_PATTERN})?mit (?:no attribution|0 {LICENSE_PATTERN})",
    ),
    ("x11", "x11", f"x11 {LICENSE_PATTERN}"),
    ("isc", "isc", f"isc licen[cs]ed?|{LICENSED_UNDER_PATTERN}isc"),
    (
        "apache-1",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "apache-1.1",
        "apache",
        f"apache (?:software )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "apache-2",
        "apache",
        f"apache (?:software |public )?{LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    (
        "apache-2",
        "apache",
        f"apache {VERSION_PREFIX_PATTERN}2(?: 0)? licen[cs]ed?|(?:{LICENSED_UNDER_PATTERN}|{LICENSE_PATTERN} )apache {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("0bsd", "bsd zero", "zero clause bsd|bsd zero clause"),
    ("bsd-2-clause", "bsd clause", "(?:2|two) clause bsd|bsd (?:2|two) clause"),
    ("bsd-2-clause", "bsd simplified", f"simplified bsd {LICENSE_PATTERN}"),
    ("bsd-2-clause", "freebsd", f"freebsd {LICENSE_PATTERN}"),
    ("bsd-3-clause", "bsd clause", "(?:3|three) clause bsd|bsd (?:3|three) clause"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {LICENSE_PATTERN}"),
    (
        "bsd-3-clause-clear",
        "bsd clear",
        f"clear bsd {LICENSE_PATTERN}|bsd 3 clause clear",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:4|four) clause bsd|bsd (?:4|four) clause|original bsd {LICENSE_PATTERN}",
    ),
    (
        "mpl-1",
        "mozilla public",
        f"mozilla public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "mpl-1.1",
        "mozilla public",
        f"mozilla public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    (
        "mpl-2",
        "mozilla public",
        f"mozilla public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("mpl-1.1", "mpl", f"mpl {VERSION_PREFIX_PATTERN}1 1"),
    ("mpl-2", "mpl", f"mpl {VERSION_PREFIX_PATTERN}2(?: 0)?"),
    (
        "npl-1.1",
        "netscape public",
        f"netscape public {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}1 1)?",
    ),
    (
        "epl-1",
        "eclipse public",
        f"eclipse public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1(?: 0)?",
    ),
    (
        "epl-2",
        "eclipse public",
        f"eclipse public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2(?: 0)?",
    ),
    ("epl-1", "epl", f"epl {VERSION_PREFIX_PATTERN}1 0"),
    ("epl-2", "epl", f"epl {VERSION_PREFIX_PATTERN}2 0"),
    (
        "cpl-1",
        "common public",
        f"common public {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}1 0)?",
    ),
    ("cpal-1", "attribution common", f"common public attribution {LICENSE_PATTERN}"),
    ("ipl-1", "ibm public", f"ibm public {LICENSE_PATTERN}"),
    ("cddl-1", "cddl", f"cddl {VERSION_PREFIX_PATTERN}1(?: 0)?"),
    ("cddl-1.1", "cddl", f"cddl {VERSION_PREFIX_PATTERN}1 1"),
    ("eupl-1.1", "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 1"),
    ("eupl-1.2", "eupl", f"eupl {VERSION_PREFIX_PATTERN}1 2"),
    (
        "eupl-1.2",
        "european public",
        f"european union public {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 2",
    ),
    (
        "artistic-1",
        "artistic",
        f"artistic {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 0",
    ),
    (
        "artistic-2",
        "artistic",
        f"artistic (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 0",
    ),
    (
        "afl-2.1",
        "academic free",
        f"academic free {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}2 1",
    ),
    (
        "afl-3",
        "academic free",
        f"academic free {LICENSE_PATTERN} (?:afl )?{VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "osl-3",
        "open software",
        f"open software {LICENSE_PATTERN} (?:osl )?{VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    (
        "ecl-2",
        "community educational",
        f"educational community {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}2 0)?",
    ),
    (
        "bsl-1",
        "boost software",
        f"boost software {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}1 0)?",
    ),
    ("zlib", "zlib", f"zlib (?:libpng )?{LICENSE_PATTERN}"),
    ("libpng", "libpng", f"libpng {LICENSE_PATTERN}"),
    ("curl", "curl", f"curl {LICENSE_PATTERN}"),
    ("openssl", "openssl", f"openssl {LICENSE_PATTERN}"),
    ("postgresql", "postgresql", f"postgresql {LICENSE_PATTERN}"),
    (
        "psf-2",
        "foundation python",
        f"python software foundation {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}2)?",
    ),
    (
        "php-3.01",
        "php",
        f"php {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}3 01|version 3 01 of the php {LICENSE_PATTERN}",
    ),
    ("ruby", "ruby", f"ruby (?:s )?{LICENSE_PATTERN}"),
    ("vim", "vim", f"vim {LICENSE_PATTERN}"),
    (
        "zpl-2.1",
        "zope",
        f"zope public {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}2 1)?",
    ),
    (
        "ncsa",
        "ncsa",
        f"(?:university of illinois )?ncsa (?:open source )?{LICENSE_PATTERN}",
    ),
    ("upl-1", "permissive universal", f"universal permissive {LICENSE_PATTERN}"),
    ("ms-pl", "microsoft public", f"microsoft public {LICENSE_PATTERN}"),
    ("ms-rl", "microsoft reciprocal", f"microsoft reciprocal {LICENSE_PATTERN}"),
    ("apsl-2", "apple source", f"apple public source {LICENSE_PATTERN}"),
    ("nasa-1.3", "agreement nasa", "nasa open source agreement"),
    ("rpl-1.5", "public reciprocal", f"reciprocal public {LICENSE_PATTERN}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{LICENSE_PATTERN}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software (?:and document )?)?(?:notice and )?{LICENSE_PATTERN}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{LICENSE_PATTERN}(?: agreement)?"),
    (
        "mulanpsl-2",
        "mulan",
        f"mulan (?:psl|permissive software {LICENSE_PATTERN})(?: {VERSION_PREFIX_PATTERN}2)?",
    ),
    ("blueoak-1", "blue oak", f"blue oak model {LICENSE_PATTERN}"),
    (
        "cecill-2.1",
        "cecill",
        f"cecill (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}2 1",
    ),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("lppl-1.3", "lppl", f"lppl {VERSION_PREFIX_PATTERN}1 3c?"),
    (
        "ofl-1.1",
        "font open",
        f"open font {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}1 1",
    ),
    ("ofl-1.1", "ofl", f"ofl {VERSION_PREFIX_PATTERN}1 1"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "beer ware", f"beer ware {LICENSE_PATTERN}"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc0-1", "commons zero", "creative commons zero"),
    ("public-domain", "domain mark", "public domain mark"),
    ("odbl-1", "database open", f"open database {LICENSE_PATTERN}"),
    ("odbl-1", "odbl", "odbl"),
    (
        "odc-by-1",
        "attribution commons",
        f"open data commons attribution {LICENSE_PATTERN}",
    ),
    ("odc-by-1", "odc", "odc by"),
    ("pddl-1", "dedication domain", f"public domain dedication and {LICENSE_PATTERN}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {LICENSE_PATTERN} agreement) sharing",
    ),
    (
        "ogl-uk-3",
        "government open",
        f"open government {LICENSE_PATTERN} {VERSION_PREFIX_PATTERN}3(?: 0)?",
    ),
    ("etalab-2", "licence ouverte", "licence ouverte"),
    ("dl-de-2", "datenlizenz", "datenlizenz deutschland"),
    ("fal-1.3", "art", f"free art {LICENSE_PATTERN}|licence art libre"),
    ("opl-1", "open publication", f"open publication {LICENSE_PATTERN}"),
    ("cern-ohl", "cern", f"cern (?:ohl|open hardware {LICENSE_PATTERN})"),
    ("tapr-ohl-1", "tapr", f"tapr (?:ohl|open hardware {LICENSE_PATTERN})"),
    ("shl", "solderpad", f"solderpad (?:hardware )?{LICENSE_PATTERN}"),
    ("qpl-1", "public q", f"q public {LICENSE_PATTERN}"),
    ("spl-1", "public sun", f"sun public {LICENSE_PATTERN}"),
    ("sissl", "industry sun", f"sun industry standards source {LICENSE_PATTERN}"),
    ("lpl-1.02", "lucent", f"lucent public {LICENSE_PATTERN}"),
    ("erlpl-1.1", "erlang", f"erlang public {LICENSE_PATTERN}"),
    ("edl-1", "distribution eclipse", f"eclipse distribution {LICENSE_PATTERN}"),
    ("efl-2", "eiffel forum", f"eiffel forum {LICENSE_PATTERN}"),
    ("ftl", "freetype", f"freetype (?:project )?{LICENSE_PATTERN}"),
    ("oldap-2.8", "openldap", f"openldap public {LICENSE_PATTERN}"),
    ("imagemagick", "imagemagick", f"imagemagick {LICENSE_PATTERN}"),
    ("wxwindows", "wxwindows", f"wxwindows (?:library )?{LICENSE_PATTERN}"),
    ("cpol-1.02", "code project", f"code project open {LICENSE_PATTERN}"),
    ("cal-1", "autonomy cryptographic", f"cryptographic autonomy {LICENSE_PATTERN}"),
    ("parity-7", "parity public", f"parity public {LICENSE_PATTERN}"),
    ("fsl-1.1", "functional source", f"functional source {LICENSE_PATTERN}"),
    ("ipa", "font ipa", f"ipa font {LICENSE_PATTERN}"),
    ("ubuntu-font-1", "font ubuntu", f"ubuntu font {LICENSE_PATTERN}"),
    ("nlod", "norwegian open", f"norwegian {LICENSE_PATTERN} for open government data"),
    ("ogl-canada-2", "canada government", f"open government {LICENSE_PATTERN} canada"),
    ("iodl-2", "data italian", f"italian open data {LICENSE_PATTERN}"),
    ("c-uda-1", "agreement computational", "computational use of data agreement"),
    ("open-game-1", "game open", f"open game {LICENSE_PATTERN}"),
    ("sspl-1", "server side", f"server side public {LICENSE_PATTERN}"),
    ("busl-1.1", "business source", f"business source {LICENSE_PATTERN}"),
    (
        "elastic-2",
        "elastic",
        f"elastic {LICENSE_PATTERN}(?: {VERSION_PREFIX_PATTERN}2(?: 0)?)?",
    ),
    ("commons-clause", "clause commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("hippocratic", "hippocratic", f"hippocratic {LICENSE_PATTERN}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
]

WORDINGS = [
    (
        "mit",
        "hereby permission",
        "permission is hereby granted free of charge to any person obtaining a copy",
    ),
    (
        "mit",
        "portions substantial",
        "shall be included in all copies or substantial portions of the software",
    ),
    ("json", "evil software", "the software shall be used for good not evil"),
    (
        "isc",
        "fee permission",
        "permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    ),
    (
        "hpnd",
        "documentation fee",
        "distribute this software and its documentation for any purpose (?:and )?without fee",
    ),
    (
        "bsl-1",
        "hereby organization",
        "permission is hereby granted free of charge to any person or organization",
    ),
    ("bsd-2-clause", "binary redistribution", _BSD_PATTERN),
    (
        "bsd-3-clause",
        "endorse redistribution",
        f"{_BSD_PATTERN}{word_gap_pattern(60)} to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising redistribution",
        f"{_BSD_PATTERN}{word_gap_pattern(40)} all advertising materials(?:{word_gap_pattern(70)} to endorse or promote products)?",
    ),
    ("apache-2", "apache licenses", "apache org licenses license 2 0"),
    (
        "apache-2",
        "apache contributor",
        "licensed to the apache software foundation asf under one or more contributor",
    ),
    (
        "mpl-2",
        "mozilla subject",
        f"source code form is subject to the terms of the mozilla public {LICENSE_PATTERN} v 2 0",
    ),
    ("epl-1", "eclipse legal", "eclipse org legal epl v10"),
    ("epl-2", "eclipse legal", "eclipse org legal epl 2 0"),
    ("mpl-2", "mozilla mpl", "mozilla org mpl 2 0"),
    ("mit", "licenses opensource", "opensource org licenses mit"),
    ("gpl-2", "gnu licenses", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gnu licenses", "gnu org licenses gpl 3 0"),
    ("gfdl", "invariant sections", "with no invariant sections no front cover texts"),
    (
        "fsfap",
        "medium royalty",
        "with or without modification are permitted in any medium without royalty",
    ),
    (
        "fsful",
        "permission unlimited",
        "gives unlimited permission to copy (?:and or )?distribute",
    ),
    ("libpng", "png reference", "the png reference library is supplied as is"),
    (
        "ijg",
        "independent jpeg",
        "based in part on the work of the independent jpeg group",
    ),
    (
        "zlib",
        "misrepresented origin",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer return", "you can buy me a beer in return"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("artistic-1", "itself perl", "under the same terms as perl (?:5 )?itself"),
    (
        "openssl",
        "openssl project",
        "includes software developed by the openssl project",
    ),
    ("ofl-1.1", "font reserved", "with reserved font names?"),
    ("cc0-1", "creativecommons zero", "creativecommons org publicdomain zero"),
    (
        "cc0-1",
        "waived",
        "(?:has|have) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "public-domain",
        "domain public",
        "(?:released|placed|dedicated|put) (?:this [^ ]+ )?(?:in|into|to) the public domain",
    ),
    ("public-domain", "government states", "work of the united states government"),
    (
        "proprietary",
        "reproduced",
        f"no part of this [^ ]+ may be reproduced{word_gap_pattern(30)} without{word_gap_pattern(4)} permission",
    ),
    (
        "proprietary",
        "prohibited strictly",
        f"unauthori[sz]ed (?:copying|reproduction|distribution){word_gap_pattern(12)} is strictly prohibited",
    ),
    (
        "no-ai-training",
        "used",
        f"may not be used{word_gap_pattern(6)} train(?:ing)?{word_gap_pattern(3)} "
        "(?:ai|artificial intelligence|machine learning|language models?)",
    ),
    (
        "no-ai-training",
        "mining reserved",
        f"text and data mining{word_gap_pattern(8)} reserved",
    ),
]

DECLARATIONS = [
    (None, "not under", f"not {LICENSED_UNDER_PATTERN}[^ ]+(?: [^ ]+)?"),
    (None, "longer under", f"no longer {LICENSED_UNDER_PATTERN}[^ ]+(?: [^ ]+)?"),
    (None, "incompatible", "incompatible with (?:the )?[^ ]+(?: [^ ]+)?"),
]

# Identifiers recognized after "SPDX-License-Identifier:", in addition to the GNU families below.
SPDX_IDENTIFIERS = """
0BSD AFL-3.0 Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 BUSL-1.1
CC0-1.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 ISC MIT MIT-0 MPL-1.1 MPL-2.0 MS-PL NCSA OFL-1.1 OSL-3.0
PostgreSQL SSPL-1.0 Unlicense UPL-1.0 WTFPL Zlib
""".lower().split()

# Each GNU license's keyword, full name and versions.
GNU_FAMILIES = {
    "gpl": ("general", f"general public {LICENSE_PATTERN}", ("1", "2", "3")),
    "lgpl": (
        "general",
        f"(?:lesser|library) general public {LICENSE_PATTERN}",
        ("2", "2.1", "3"),
    ),
    "agpl": ("affero", f"affero general public {LICENSE_PATTERN}", ("3",)),
    "gfdl": (
        "documentation",
        f"free documentation {LICENSE_PATTERN}",
        ("1.1", "1.2", "1.3"),
    ),
}

# Patterns for the spelled-out Creative Commons conditions, their valid combinations, and the license versions.
CC_CONDITIONS = {
    "by": "attribution",
    "nc": "non ?commercial",
    "sa": "share ?alike",
    "nd": "no ?deriv(?:s|atives|ative works)",
}
CC_VARIANTS = ("by", "by sa", "by nd", "by nc", "by nc sa", "by nc nd")
CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

_SPDX_PREFIX = "spdx license identifier"


def _identifier_to_phrase(identifier: str) -> str:
    return identifier.replace("-", " ").replace(".", " ")


def _build_gnu_rules() -> list[Rule]:
    rules = []
    for family, (keyword, name_pattern, versions) in GNU_FAMILIES.items():
        for version in versions:
            version_pattern = _identifier_to_phrase(version) + (
                "" if "." in version else "(?: 0)?"
            )
            for label_suffix, pattern_suffix in ("", ""), (
                "-or-later",
                f"(?: of the {LICENSE_PATTERN})? {OR_LATER_PATTERN}",
            ):
                label = f"{family}-{version}{label_suffix}"
                rules += [
                    Rule(
                        label,
                        [keyword],
                        f"{name_pattern} (?:{family} )?(?:{FSF_PATTERN})?{VERSION_PREFIX_PATTERN}{version_pattern}{pattern_suffix}",
                        NAME,
                    ),
                    Rule(
                        label,
                        [family],
                        f"{family} {VERSION_PREFIX_PATTERN}{version_pattern}{pattern_suffix}",
                        NAME,
                    ),
                    Rule(
                        label,
                        [f"{family}v{version[0]}"],
                        f"{family}v{version_pattern}{pattern_suffix}",
                        NAME,
                    ),
                    Rule(
                        label,
                        ["spdx", family],
                        f"{_SPDX_PREFIX} {family} {version_pattern}{pattern_suffix}",
                        DECLARATION,
                    ),
                ]
    return rules


def _build_creative_commons_rules() -> list[Rule]:
    rules = []
    for variant in CC_VARIANTS:
        conditions_pattern = " ".join(
            CC_CONDITIONS[condition] for condition in variant.split()
        )
        for version in ("", *CC_VERSIONS):
            label = "-".join(
                ["cc", *variant.split(), version.removesuffix(".0")]
            ).rstrip("-")
            pattern_suffix = (
                f" (?:{LICENSE_PATTERN} )?{VERSION_PREFIX_PATTERN}{_identifier_to_phrase(version)}"
                if version
                else ""
            )
            rules += [
                Rule(label, ["cc"], f"cc {variant}{pattern_suffix}", NAME),
                Rule(
                    label,
                    ["attribution", "commons"],
                    f"creative commons {conditions_pattern}{pattern_suffix}",
                    NAME,
                ),
                Rule(
                    label,
                    ["creativecommons"],
                    f"creativecommons org licenses {variant}{pattern_suffix}",
                    WORDING,
                ),
            ]
    return rules


def _build_all_rules() -> list[Rule]:
    entries_by_priority = {
        MENTION: MENTIONS,
        NAME: NAMES,
        WORDING: WORDINGS,
        DECLARATION: DECLARATIONS,
    }
    static_rules = [
        Rule(label, keywords.split(), pattern, priority)
        for priority, entries in entries_by_priority.items()
        for label, keywords, pattern in entries
    ]
    spdx_rules = [
        Rule(
            spdx_id.removesuffix(".0"),
            ["spdx"],
            f"{_SPDX_PREFIX} {_identifier_to_phrase(spdx_id)}",
            DECLARATION,
        )
        for spdx_id in SPDX_IDENTIFIERS
    ]
    return (
        static_rules + spdx_rules + _build_gnu_rules() + _build_creative_commons_rules()
    )


RULES = _build_all_rules()
