"""Signature rules for license detection, defined as ``(label, keyword, pattern)``.

Patterns are Java regular expressions that match whole words in lowercased, single-space-separated text,
so "Apache-2.0" is matched as ``apache 2 0``. The keyword is a prefilter and must appear in every match; the
rarer it is in ordinary text, the less often the pattern runs. Labels are lowercase SPDX identifiers where possible.
"""

from __future__ import annotations

from typing import NamedTuple

# Rule priorities, lowest to highest. A denial has no label; it only suppresses detections within its span.
HINT, NAME, VERSIONED, WORDING, DENIAL = range(1, 6)
CONFIDENCE = {HINT: 0.4, NAME: 0.7, VERSIONED: 0.9, WORDING: 1.0}


class LicenseRule(NamedTuple):
    """A license signature rule. Detections from a base rule are reported even when suppressed."""

    label: str | None
    keyword: str
    pattern: str
    priority: int
    is_base: bool = False


_LICENSE = "licen[cs]e"
_LICENSED = "licen[cs]ed?"
_VERSION = "(?:version |ver |v |v)?"
_LICENSED_UNDER = "(?:licen[cs]ed|released|distributed|published|available|provided) under (?:the terms of )?(?:the |an? )?"
_BY_THE_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GENERAL_PUBLIC_LICENSE = f"general public {_LICENSE}"
_SPDX = "spdx license identifier"
_CREATIVE_COMMONS = "creative commons (?:licen[cs]e )?"
_NON_COMMERCIAL = "non ?commercial"
_NO_DERIVATIVES = "no ?deriv(?:s|atives|ative works)"
_SHARE_ALIKE = "share ?alike"
_CC_VERSION = "(?: [1-4] [05])?"

_BASE_SIGNATURES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

_DENIAL_SIGNATURES = (
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER}(?:gnu )?[al]?gpl(?:v[23]| {_VERSION}[23](?: [01])?)?",
    ),
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER}(?:gnu )?(?:lesser |affero )?{_GENERAL_PUBLIC_LICENSE}(?: {_VERSION}[23])?",
    ),
    (
        None,
        "under",
        f"(?:not|never|no longer) {_LICENSED_UNDER}(?:mit|bsd|isc|apache)(?: {_LICENSE})?(?: {_VERSION}2(?: 0)?)?",
    ),
    (
        None,
        "commons",
        f"(?:not|never|no longer) {_LICENSED_UNDER}creative commons(?: {_LICENSE})?",
    ),
    (
        None,
        "domain",
        "(?:not|never|no longer) (?:(?:placed |released )?in|released into|part of) the public domain",
    ),
    (None, "gpl", "(?:non|anti) gpl|gpl (?:in)?compatib(?:le|ility)"),
    (None, "compatible", "compatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?"),
    (None, "incompatible", "incompatible with (?:the )?(?:gnu )?[al]?gpl(?:v[23])?"),
)

# SPDX tags and phrases from license texts and their standard notices.
_WORDING_SIGNATURES = (
    ("mit", "spdx", f"{_SPDX} mit(?! 0 )"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("x11", "spdx", f"{_SPDX} x11"),
    ("ncsa", "spdx", f"{_SPDX} ncsa"),
    ("curl", "spdx", f"{_SPDX} curl"),
    ("postgresql", "spdx", f"{_SPDX} postgresql"),
    ("python-2.0", "spdx", f"{_SPDX} python 2 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only| or later)?"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only| or later)?"),
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization obtaining",
    ),
    (
        "ofl-1.1",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of the font",
    ),
    (
        "unicode",
        "obtaining",
        "free of charge to any person obtaining a copy of (?:the unicode )?data files",
    ),
    (
        "isc",
        "fee",
        "with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "0bsd",
        "fee",
        "with or without fee is hereby granted the software is provided as is",
    ),
    (
        "hpnd",
        "fee",
        "and its documentation for any purpose (?:and )?without fee is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd",
        "redistributions",
        "redistributions of source code must retain the above copyright notice",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of(?: [^ ]+){1,12} may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    ("beerware", "beer", "this stuff is worth it you can buy me a beer in return"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    (
        "apache-2.0",
        "compliance",
        "you may not use this file except in compliance with the license you may obtain",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more contributor license",
    ),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache group",
    ),
    (
        "mpl-2.0",
        "mozilla",
        "this source code form is subject to the terms of the mozilla public license(?: v 2 0)?",
    ),
    ("mpl-2.0", "mozilla", "mozilla org mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    (
        "openssl",
        "openssl",
        "this product includes software developed by the openssl project",
    ),
    ("php-3.01", "php", "this product includes php software freely available from"),
    ("artistic", "perl", "under the same terms as perl itself"),
    ("ruby", "ruby", "under the same terms as ruby(?: itself)?"),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "cc0-1.0",
        "waived",
        "has waived all copyright and related or neighbou?ring rights",
    ),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("cc-by", "creativecommons", f"creativecommons org licenses by{_CC_VERSION}"),
    ("cc-by-sa", "creativecommons", f"creativecommons org licenses by sa{_CC_VERSION}"),
    ("cc-by-nd", "creativecommons", f"creativecommons org licenses by nd{_CC_VERSION}"),
    ("cc-by-nc", "creativecommons", f"creativecommons org licenses by nc{_CC_VERSION}"),
    (
        "cc-by-nc-sa",
        "creativecommons",
        f"creativecommons org licenses by nc sa{_CC_VERSION}",
    ),
    (
        "cc-by-nc-nd",
        "creativecommons",
        f"creativecommons org licenses by nc nd{_CC_VERSION}",
    ),
    (
        "cc-by",
        "unrestricted",
        "permits unrestricted use distribution and reproduction in any medium provided",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:publication|book|document|work) may be reproduced",
    ),
    (
        "proprietary",
        "copying",
        "unauthori[sz]ed copying of this (?:file|software)(?: [^ ]+){1,5} prohibited",
    ),
)

# License names with a version or variant.
_VERSIONED_SIGNATURES = (
    (
        "gpl-1.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}1(?: 0)?",
    ),
    (
        "gpl-2.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}2(?: 0)?",
    ),
    (
        "gpl-3.0",
        "general",
        f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}3(?: 0)?",
    ),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GENERAL_PUBLIC_LICENSE}"),
    ("gpl-2.0", "gpl", f"(?:gnu )?gpl {_VERSION}2(?: 0)?"),
    ("gpl-3.0", "gpl", f"(?:gnu )?gpl {_VERSION}3(?: 0)?"),
    ("gpl-2.0", "gplv2", "(?:gnu )?gplv2"),
    ("gpl-3.0", "gplv3", "(?:gnu )?gplv3"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}2(?: [01])?",
    ),
    (
        "lgpl-3.0",
        "lesser",
        f"(?:gnu )?lesser {_GENERAL_PUBLIC_LICENSE} {_BY_THE_FSF}{_VERSION}3(?: 0)?",
    ),
    ("lgpl-2.0", "lgpl", f"(?:gnu )?lgpl {_VERSION}2(?: 0)?"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {_VERSION}2 1"),
    ("lgpl-3.0", "lgpl", f"(?:gnu )?lgpl {_VERSION}3(?: 0)?"),
    ("lgpl-2.1", "lgplv2", "(?:gnu )?lgplv2(?: 1)?"),
    ("lgpl-3.0", "lgplv3", "(?:gnu )?lgplv3"),
    ("agpl-1.0", "affero", f"affero {_GENERAL_PUBLIC_LICENSE} {_VERSION}1(?: 0)?"),
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl) {_BY_THE_FSF}{_VERSION}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl", f"(?:gnu )?agpl {_VERSION}3(?: 0)?"),
    ("agpl-3.0", "agplv3", "(?:gnu )?agplv3"),
    (
        "gfdl-1.1",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 1",
    ),
    (
        "gfdl-1.2",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 2",
    ),
    (
        "gfdl-1.3",
        "documentation",
        f"(?:gnu )?free documentation {_LICENSE} {_VERSION}1 3",
    ),
    ("gfdl-1.2", "gfdl", f"gfdl {_VERSION}1 2"),
    ("gfdl-1.3", "gfdl", f"gfdl {_VERSION}1 3"),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software |public )?{_LICENSE} {_VERSION}2(?: 0)?",
    ),
    ("apache-2.0", "apache", f"apache {_VERSION}2(?: 0)? {_LICENSED}"),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER}apache {_VERSION}2(?: 0)?"),
    (
        "bsd-1-clause",
        "bsd",
        f"(?:bsd (?:1|one) clause|(?:1|one) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd)(?: {_LICENSE})?",
    ),
    ("0bsd", "bsd", f"(?:bsd (?:0|zero) clause|(?:0|zero) clause bsd)(?: {_LICENSE})?"),
    ("bsd-2-clause", "bsd", f"simplified bsd {_LICENSE}"),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"(?:original|old) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"bsd 3 clause clear|clear bsd {_LICENSE}"),
    ("bsd-2-clause-patent", "bsd", "bsd 2 clause (?:plus )?patent"),
    ("mit-0", "attribution", "mit no attribution"),
    ("mpl-1.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 0"),
    ("mpl-1.1", "mozilla", f"mozilla public {_LICENSE} {_VERSION}1 1"),
    ("mpl-2.0", "mozilla", f"mozilla public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("mpl-1.1", "mpl", f"mpl {_VERSION}1 1"),
    ("mpl-2.0", "mpl", f"mpl {_VERSION}2(?: 0)?"),
    ("epl-1.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}1(?: 0)?"),
    ("epl-2.0", "eclipse", f"eclipse public {_LICENSE} {_VERSION}2(?: 0)?"),
    ("epl-1.0", "epl", f"epl {_VERSION}1 0"),
    ("epl-2.0", "epl", f"epl {_VERSION}2 0"),
    (
        "cddl-1.0",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION}1 0",
    ),
    (
        "cddl-1.1",
        "distribution",
        f"common development and distribution {_LICENSE} (?:cddl )?{_VERSION}1 1",
    ),
    ("cddl-1.0", "cddl", f"cddl {_VERSION}1 0"),
    ("cddl-1.1", "cddl", f"cddl {_VERSION}1 1"),
    ("eupl-1.1", "eupl", f"eupl {_VERSION}1 1"),
    ("eupl-1.2", "eupl", f"eupl {_VERSION}1 2"),
    ("eupl-1.1", "european", f"european union public {_LICENSE} {_VERSION}1 1"),
    ("eupl-1.2", "european", f"european union public {_LICENSE} {_VERSION}1 2"),
    ("artistic-1.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}1 0"),
    ("artistic-2.0", "artistic", f"artistic (?:{_LICENSE} )?{_VERSION}2 0"),
    ("afl-2.1", "academic", f"academic free {_LICENSE} {_VERSION}2 1"),
    ("afl-3.0", "academic", f"academic free {_LICENSE} {_VERSION}3(?: 0)?"),
    ("osl-2.1", "software", f"open software {_LICENSE} {_VERSION}2 1"),
    ("osl-3.0", "software", f"open software {_LICENSE} {_VERSION}3(?: 0)?"),
    ("afl-3.0", "afl", f"afl {_VERSION}3 0"),
    ("osl-3.0", "osl", f"osl {_VERSION}3 0"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE} {_VERSION}2(?: 0)?"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?: {_VERSION}1 0)?"),
    ("bsl-1.0", "bsl", "bsl 1 0"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?: {_VERSION}1 1)?"),
    ("busl-1.1", "busl", "busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION}2(?: 0)?"),
    ("ofl-1.1", "font", f"(?:sil )?open font {_LICENSE} {_VERSION}1 1"),
    ("ofl-1.1", "ofl", f"(?:sil )?ofl {_VERSION}1 1"),
    (
        "lppl-1.3",
        "latex",
        f"latex project public {_LICENSE} (?:either )?{_VERSION}1 3[abc]?",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("zpl-2.1", "zope", f"zope public {_LICENSE} (?:zpl )?{_VERSION}2 1"),
    ("apsl-2.0", "apple", f"apple public source {_LICENSE} {_VERSION}2(?: 0)?"),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}) {_VERSION}2",
    ),
    ("ogl-uk-3.0", "government", f"open government {_LICENSE} {_VERSION}3(?: 0)?"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland namensnennung(?: {_VERSION}2 0)?",
    ),
    (
        "dl-de-zero-2.0",
        "datenlizenz",
        f"datenlizenz deutschland zero(?: {_VERSION}2 0)?",
    ),
    (
        "cdla-permissive",
        "permissive",
        f"(?:cdla|community data {_LICENSE} agreement) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:cdla|community data {_LICENSE} agreement) sharing",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NON_COMMERCIAL}"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("cc-by", "cc", "cc by [1-4] [05]"),
    ("cc-by-sa", "cc", f"cc by sa{_CC_VERSION}"),
    ("cc-by-nd", "cc", f"cc by nd{_CC_VERSION}"),
    ("cc-by-nc", "cc", f"cc by nc{_CC_VERSION}"),
    ("cc-by-nc-sa", "cc", f"cc by nc sa{_CC_VERSION}"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd{_CC_VERSION}"),
    ("cc0-1.0", "cc0", "cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?"),
    ("cc0-1.0", "zero", f"(?:cc |{_CREATIVE_COMMONS})zero"),
    ("cc-by", "attribution", f"{_CREATIVE_COMMONS}attribution"),
    ("cc-by-sa", "attribution", f"(?:{_CREATIVE_COMMONS})?attribution {_SHARE_ALIKE}"),
    (
        "cc-by-nd",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution {_NO_DERIVATIVES}",
    ),
    (
        "cc-by-nc",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution {_NON_COMMERCIAL}",
    ),
    (
        "cc-by-nc-sa",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution {_NON_COMMERCIAL} {_SHARE_ALIKE}",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution {_NON_COMMERCIAL} {_NO_DERIVATIVES}",
    ),
    (
        "cc-by-sa",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution partage dans les m.mes conditions",
    ),
    (
        "cc-by-nc",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution pas d.utilisation commerciale",
    ),
    (
        "cc-by-nd",
        "attribution",
        f"(?:{_CREATIVE_COMMONS})?attribution pas de modification",
    ),
    ("cc-by", "namensnennung", f"{_CREATIVE_COMMONS}namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        f"(?:{_CREATIVE_COMMONS})?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        f"(?:{_CREATIVE_COMMONS})?namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        f"(?:{_CREATIVE_COMMONS})?namensnennung keine ?bearbeitung(?:en)?",
    ),
    ("cc-by", "commons", f"{_CREATIVE_COMMONS}(?:atribuci.n|reconocimiento)"),
    (
        "cc-by-sa",
        "commons",
        f"{_CREATIVE_COMMONS}(?:atribuci.n|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by-nc",
        "commons",
        f"{_CREATIVE_COMMONS}(?:atribuci.n|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-nd",
        "commons",
        f"{_CREATIVE_COMMONS}(?:atribuci.n|reconocimiento) sin ?(?:obra ?)?derivadas?",
    ),
)

# Unversioned license names and generic rights-reserved notices.
_NAME_SIGNATURES = (
    ("gpl", "general", f"(?:gnu )?{_GENERAL_PUBLIC_LICENSE}"),
    ("gpl", "gpl", f"gnu gpl|gpl {_LICENSED}"),
    ("lgpl", "general", f"(?:gnu )?(?:lesser|library) {_GENERAL_PUBLIC_LICENSE}"),
    ("lgpl", "lgpl", "(?:gnu )?lgpl"),
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GENERAL_PUBLIC_LICENSE}|gpl)"),
    ("agpl", "agpl", "(?:gnu )?agpl"),
    ("gfdl", "documentation", f"(?:gnu )?free documentation {_LICENSE}"),
    ("gfdl", "fdl", "gnu fdl"),
    ("apache", "apache", f"apache (?:software |public )?{_LICENSED}"),
    ("mit", "licence", "mit (?:style )?licence"),
    ("mit", "licensed", "mit licensed"),
    ("mit", "style", "mit style license"),
    ("mit", "under", f"{_LICENSED_UNDER}mit(?! 0 | no attribution )"),
    ("mit", "expat", f"expat {_LICENSE}"),
    ("mit", "opensource", "opensource org licenses? mit"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("bsd", "bsd", f"bsd (?:style |like )?{_LICENSED}"),
    ("0bsd", "0bsd", "0bsd"),
    ("isc", "isc", f"isc {_LICENSED}|{_LICENSED_UNDER}isc"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSED}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("edl", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl", "common", f"common public {_LICENSE}"),
    ("cpal", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl", "ibm", f"ibm public {_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("eupl", "european", f"european union public {_LICENSE}"),
    (
        "artistic",
        "artistic",
        f"perl artistic {_LICENSE}|{_LICENSED_UNDER}artistic {_LICENSE}(?! {_VERSION}[12] )",
    ),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl", "educational", f"educational community {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("python-2.0", "python", f"python software foundation {_LICENSE}"),
    ("python-2.0", "psf", f"psf {_LICENSE}"),
    ("php", "php", f"php {_LICENSE}"),
    ("ruby", "ruby", f"ruby {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("openssl", "openssl", f"openssl {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("ftl", "freetype", f"freetype (?:project )?{_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("qpl", "q", f"q public {_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal public {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("erlpl", "erlang", f"erlang public {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software |document )(?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    ("ofl", "font", f"(?:sil )?open font {_LICENSE}"),
    ("ufl", "ubuntu", f"ubuntu font {_LICENSE}"),
    ("sspl-1.0", "server", f"server side public {_LICENSE}"),
    ("commons-clause", "commons", "commons clause"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("openrail", "openrail", "(?:creativeml |bigscience )?openrail(?: m)?"),
    ("odbl", "database", f"open database {_LICENSE}"),
    ("odc-by", "commons", f"open data commons attribution(?: {_LICENSE})?"),
    ("pddl", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    ("ogl", "government", f"open government {_LICENSE}"),
    ("etalab", "ouverte", "licence ouverte"),
    ("lal", "art", f"licence art libre|free art {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense|unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("beerware", "ware", f"beer ware {_LICENSE}"),
    (
        "public-domain",
        "domain",
        "(?:dedicated to|placed in(?:to)?|released in(?:to)?|is in) the public domain",
    ),
    ("public-domain", "domain", "public domain (?:mark|dedication)"),
    ("proprietary", "reserved", "all rights reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous droits r.serv.s"),
    (
        "proprietary",
        "reservados",
        "todos los derechos reservados|todos os direitos reservados",
    ),
    ("proprietary", "riservati", "tutti i diritti (?:sono )?riservati"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "agreement", f"end user {_LICENSE} agreement"),
)

# Weak signals that suggest terms of use without declaring a license.
_HINT_SIGNATURES = (
    ("gpl", "gpl", "gpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("odbl", "odbl", "odbl"),
    ("lppl", "lppl", "lppl"),
    ("sspl-1.0", "sspl", "sspl"),
    ("proprietary", "eula", "eula"),
    ("creative-commons", "commons", "creative commons"),
    ("creative-commons", "reserved", "some rights reserved"),
    ("public-domain", "domain", "public domain"),
    (
        "non-commercial",
        "only",
        f"for (?:personal (?:and |or )?)?{_NON_COMMERCIAL} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not (?:for|be used for) commercial (?:use|purposes)",
    ),
    ("no-redistribution", "redistributed", "may not be (?:[^ ]+ ){0,6}redistributed"),
    ("copyright-notice", "copyright", "copyright (?:c |© )?(?:19|20)[0-9][0-9]"),
)

RULES = (
    *(LicenseRule(*signature, NAME, is_base=True) for signature in _BASE_SIGNATURES),
    *(LicenseRule(*signature, DENIAL) for signature in _DENIAL_SIGNATURES),
    *(LicenseRule(*signature, WORDING) for signature in _WORDING_SIGNATURES),
    *(LicenseRule(*signature, VERSIONED) for signature in _VERSIONED_SIGNATURES),
    *(LicenseRule(*signature, NAME) for signature in _NAME_SIGNATURES),
    *(LicenseRule(*signature, HINT) for signature in _HINT_SIGNATURES),
)
