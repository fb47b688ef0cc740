"""License signatures, defined as ``(label, keywords, pattern)`` tuples and grouped by descending priority.

Patterns match whole words in normalized text: lowercase words separated by single spaces, so "GPL-2.0+" becomes
``gpl 2 0``. Keywords act as a prefilter. A pattern only runs on texts that contain all of its keywords, so every
possible match must contain them. List the rarest keyword first.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A license detection rule. Rules without a label are exclusions that match known false positives."""

    label: str | None
    keywords: str
    pattern: str
    priority: int
    confidence: float


# Negations, compatibility statements and unrelated uses of a name. These suppress any detections they contain.
_EXCLUSION_SIGNATURES = [
    (
        None,
        "not under",
        r"not (?:licen[cs]ed|released|distributed|available) under (?:\S+ ){0,6}?licen[cs]e(?: (?:version |v)?\d+){0,2}",
    ),
    (
        None,
        "not under",
        r"not (?:licen[cs]ed|released|distributed|available) under (?:the )?(?:gnu )?[al]?gpl(?: ?v?\d+){0,2}",
    ),
    (
        None,
        "cc not under",
        r"not (?:licen[cs]ed|released|distributed|available) under cc by(?: nc| nd| sa){0,2}(?: \d \d)?",
    ),
    (
        None,
        "longer under",
        r"no longer (?:licen[cs]ed|released|distributed|available) under (?:\S+ ){0,6}?licen[cs]e",
    ),
    (
        None,
        "compatible with",
        r"compatible with (?:the )?(?:gnu )?[al]?gpl(?: ?v?\d+){0,2}",
    ),
    (
        None,
        "incompatible with",
        r"incompatible with (?:the )?(?:gnu )?[al]?gpl(?: ?v?\d+){0,2}",
    ),
    (None, "compatible", r"[al]?gpl(?: ?v?\d+){0,2} compatible"),
    (None, "domain public not", r"not (?:yet )?in the public domain"),
    (None, "domain public", r"public domain (?:names?|registry|registrar|controller)"),
]

# SPDX identifiers and license URLs.
_SPDX_TAG_SIGNATURES = [
    ("mit", "spdx mit", r"spdx license identifier mit"),
    ("mit-0", "spdx mit", r"spdx license identifier mit 0"),
    ("apache-2", "spdx apache", r"spdx license identifier apache 2 0"),
    ("apache-1.1", "spdx apache", r"spdx license identifier apache 1 1"),
    ("0bsd", "spdx 0bsd", r"spdx license identifier 0bsd"),
    ("bsd-2-clause", "spdx bsd", r"spdx license identifier bsd 2 clause"),
    ("bsd-3-clause", "spdx bsd", r"spdx license identifier bsd 3 clause"),
    ("bsd-4-clause", "spdx bsd", r"spdx license identifier bsd 4 clause"),
    ("isc", "spdx isc", r"spdx license identifier isc"),
    ("zlib", "spdx zlib", r"spdx license identifier zlib"),
    ("boost-1", "spdx bsl", r"spdx license identifier bsl 1 0"),
    ("unlicense", "spdx unlicense", r"spdx license identifier unlicense"),
    ("gpl-2", "spdx gpl", r"spdx license identifier gpl 2 0(?: only| or later)?"),
    ("gpl-3", "spdx gpl", r"spdx license identifier gpl 3 0(?: only| or later)?"),
    ("lgpl-2", "spdx lgpl", r"spdx license identifier lgpl 2 0(?: only| or later)?"),
    ("lgpl-2.1", "spdx lgpl", r"spdx license identifier lgpl 2 1(?: only| or later)?"),
    ("lgpl-3", "spdx lgpl", r"spdx license identifier lgpl 3 0(?: only| or later)?"),
    ("agpl-3", "spdx agpl", r"spdx license identifier agpl 3 0(?: only| or later)?"),
    ("gfdl", "spdx gfdl", r"spdx license identifier gfdl 1 [123](?: only| or later)?"),
    ("mpl-1.1", "spdx mpl", r"spdx license identifier mpl 1 1"),
    ("mpl-2", "spdx mpl", r"spdx license identifier mpl 2 0"),
    ("epl-1", "spdx epl", r"spdx license identifier epl 1 0"),
    ("epl-2", "spdx epl", r"spdx license identifier epl 2 0"),
    ("cddl", "spdx cddl", r"spdx license identifier cddl 1 [01]"),
    ("eupl", "spdx eupl", r"spdx license identifier eupl 1 [012]"),
    ("artistic-2", "spdx artistic", r"spdx license identifier artistic 2 0"),
    ("python", "spdx", r"spdx license identifier (?:python|psf) 2 0"),
    ("postgresql", "spdx postgresql", r"spdx license identifier postgresql"),
    ("ofl", "spdx ofl", r"spdx license identifier ofl 1 [01]"),
    ("busl", "spdx busl", r"spdx license identifier busl 1 1"),
    ("sspl", "spdx sspl", r"spdx license identifier sspl 1 0"),
    ("cc0", "spdx cc0", r"spdx license identifier cc0 1 0"),
    ("cc-by", "spdx cc", r"spdx license identifier cc by \d \d"),
    ("cc-by-sa", "spdx sa", r"spdx license identifier cc by sa \d \d"),
    ("cc-by-nc", "spdx nc", r"spdx license identifier cc by nc \d \d"),
    ("cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    (
        "cc-by-sa",
        "creativecommons sa",
        r"creativecommons org licenses by sa(?: \d \d)?",
    ),
    (
        "cc-by-nd",
        "creativecommons nd",
        r"creativecommons org licenses by nd(?: \d \d)?",
    ),
    (
        "cc-by-nc",
        "creativecommons nc",
        r"creativecommons org licenses by nc(?: \d \d)?",
    ),
    (
        "cc-by-nc-sa",
        "creativecommons nc sa",
        r"creativecommons org licenses by nc sa(?: \d \d)?",
    ),
    (
        "cc-by-nc-nd",
        "creativecommons nc nd",
        r"creativecommons org licenses by (?:nc nd|nd nc)(?: \d \d)?",
    ),
    ("cc0", "creativecommons zero", r"creativecommons org publicdomain zero(?: 1 0)?"),
    (
        "public-domain",
        "creativecommons mark",
        r"creativecommons org publicdomain mark(?: 1 0)?",
    ),
    ("apache-2", "apache org", r"apache org licenses license 2 0"),
    ("mit", "opensource mit", r"opensource org licenses? mit(?: license)?"),
    ("bsd-2-clause", "opensource bsd", r"opensource org licenses? bsd 2 clause"),
    ("bsd-3-clause", "opensource bsd", r"opensource org licenses? bsd 3 clause"),
    ("isc", "opensource isc", r"opensource org licenses? isc"),
    ("gpl-2", "gpl gnu org", r"gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3", "gpl gnu org", r"gnu org licenses gpl 3 0"),
    ("lgpl-2.1", "lgpl gnu org", r"gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3", "lgpl gnu org", r"gnu org licenses lgpl 3 0"),
    ("agpl-3", "agpl gnu org", r"gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "fdl gnu org", r"gnu org (?:licenses|copyleft) fdl(?: 1 [123])?"),
    ("mpl-2", "mpl mozilla org", r"mozilla org (?:en us )?mpl 2 0"),
    ("epl-1", "epl eclipse org", r"eclipse org legal epl v10"),
    ("epl-2", "epl eclipse org", r"eclipse org legal epl (?:v20|2 0)"),
    ("boost-1", "boost org", r"boost org license 1 0"),
    ("unlicense", "unlicense org", r"unlicense org"),
    ("odbl", "opendatacommons odbl", r"opendatacommons org licenses odbl"),
    ("odc-by", "opendatacommons by", r"opendatacommons org licenses by"),
    ("pddl", "opendatacommons pddl", r"opendatacommons org licenses pddl"),
    ("ofl", "ofl sil", r"scripts sil org ofl"),
]

# Excerpts from the full license texts.
_LICENSE_TEXT_SIGNATURES = [
    (
        "mit",
        "hereby charge",
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial portions",
        r"this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "apache-2",
        "apache compliance",
        r"licensed under the apache license version 2 0 the license you may not use this file except in compliance",
    ),
    (
        "apache-2",
        "apache contributor",
        r"licensed to the apache software foundation asf under one or more contributor license agreements",
    ),
    (
        "apache-2",
        "reproduction distribution",
        r"terms and conditions for use reproduction and distribution",
    ),
    (
        "bsd",
        "redistribution binary",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "bsd-2-clause",
        "redistribution binary",
        r"redistribution and use in source and binary forms (?:\S+ ){1,90}?provided with the distribution this software is provided",
    ),
    (
        "bsd-3-clause",
        "endorse binary",
        r"redistribution and use in source and binary forms (?:\S+ ){1,110}?to endorse or promote",
    ),
    (
        "bsd-4-clause",
        "advertising endorse",
        r"redistribution and use in source and binary forms (?:\S+ ){1,90}?all advertising materials (?:\S+ ){1,70}?to endorse or promote",
    ),
    (
        "isc",
        "hereby fee",
        r"distribute this software for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby fee",
        r"distribute this software for any purpose with or without fee is hereby granted the software is provided",
    ),
    (
        "hpnd",
        "hereby documentation",
        r"this software and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby agreement",
        r"for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "zlib",
        "misrepresented origin",
        r"the origin of this software must not be misrepresented",
    ),
    (
        "zlib",
        "plainly altered",
        r"altered source versions must be plainly marked as such",
    ),
    (
        "boost-1",
        "hereby organization",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    (
        "ofl",
        "hereby font",
        r"permission is hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "unicode",
        "unicode obtaining",
        r"to any person obtaining a copy of the unicode data files",
    ),
    (
        "unlicense",
        "unencumbered",
        r"free and unencumbered software released into the public domain",
    ),
    (
        "beerware",
        "beer retain",
        r"as long as you retain this notice (?:\S+ ){1,40}?buy me a beer in return",
    ),
    ("json", "evil good", r"the software shall be used for good not evil"),
    (
        "fsf-all-permissive",
        "royalty medium",
        r"are permitted in any medium without royalty provided the copyright notice and this notice are preserved",
    ),
    (
        "gpl-2",
        "gnu foundation",
        r"gnu general public license as published by the free software foundation (?:either )?version 2",
    ),
    (
        "gpl-3",
        "gnu foundation",
        r"gnu general public license as published by the free software foundation (?:either )?version 3",
    ),
    ("gpl-2", "gnu 1991", r"gnu general public license version 2 june 1991"),
    ("gpl-3", "gnu 2007", r"gnu general public license version 3 29 june 2007"),
    (
        "gpl-3",
        "copyleft gnu",
        r"the gnu general public license is a free copyleft license for software",
    ),
    (
        "lgpl-2",
        "gnu library",
        r"gnu library general public license as published by the free software foundation (?:either )?version 2",
    ),
    (
        "lgpl-2.1",
        "gnu lesser",
        r"gnu lesser general public license as published by the free software foundation (?:either )?version 2 1",
    ),
    (
        "lgpl-3",
        "gnu lesser",
        r"gnu lesser general public license as published by the free software foundation (?:either )?version 3",
    ),
    (
        "agpl-3",
        "affero",
        r"gnu affero general public license as published by the free software foundation (?:either )?version 3",
    ),
    (
        "gfdl",
        "gnu document",
        r"modify this document under the terms of the gnu free documentation license(?: version 1 [123])?",
    ),
    (
        "gfdl",
        "invariant cover",
        r"with no invariant sections (?:with )?no front cover texts",
    ),
    (
        "mpl-2",
        "mozilla form",
        r"this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "mpl-1.1",
        "mozilla contents",
        r"the contents of this file are subject to the mozilla public license version 1 1",
    ),
    (
        "cddl",
        "contents common development",
        r"the contents of this file are subject to the terms of the common development and distribution license",
    ),
    (
        "epl",
        "eclipse accompanying",
        r"the accompanying program is provided under the terms of this eclipse public license",
    ),
    (
        "artistic-1",
        "semblance",
        r"the copyright holder maintains some semblance of artistic control",
    ),
    (
        "ms-pl",
        "governs accompanying",
        r"this license governs use of the accompanying software if you use the software you accept this license",
    ),
    (
        "cc0",
        "waived copyright",
        r"waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cc0",
        "dedicated copyright",
        r"dedicated all copyright and related and neighbou?ring rights to this \S+ to the public domain",
    ),
    (
        "public-domain",
        "disclaims copyright",
        r"the author disclaims copyright to this source code",
    ),
    (
        "ogl",
        "sector government",
        r"contains public sector information licensed under the open government licence",
    ),
    (
        "proprietary",
        "publication reproduced",
        r"no part of this publication may be reproduced",
    ),
    (
        "proprietary",
        "strictly prohibited",
        r"unauthori[sz]ed (?:copying|reproduction|distribution|use) (?:\S+ ){0,10}?is strictly prohibited",
    ),
    (
        "proprietary",
        "rewritten redistributed",
        r"may not be published broadcast rewritten or redistributed",
    ),
]

# License grant notices, and names that unambiguously identify a license variant.
_NOTICE_SIGNATURES = [
    ("mit", "license mit under", r"under the mit license"),
    ("apache-2", "apache version", r"apache license version 2"),
    ("cc-by-nc", "nc cc", r"cc by nc"),
    (
        "mit",
        "under mit",
        r"(?:licen[cs]ed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?mit(?: licen[cs]e)?",
    ),
    ("mit", "licensed mit", r"mit licensed"),
    ("mit", "lizenz mit", r"unter der mit lizenz"),
    ("mit", "licence mit sous", r"sous (?:la )?licence mit"),
    ("mit", "licencia mit", r"bajo (?:la )?licencia mit"),
    ("mit-0", "attribution mit", r"mit no attribution(?: licen[cs]e)?"),
    (
        "apache-2",
        "apache",
        r"apache (?:software )?licen[cs]e (?:version |v ?)?2(?: 0)?",
    ),
    ("apache-2", "apache", r"apache v?2(?: 0)? licen[cs]ed?"),
    (
        "apache-2",
        "apache under",
        r"(?:licen[cs]ed|released|distributed) under (?:the )?apache v?2(?: 0)?",
    ),
    ("apache-2", "apache lizenz", r"apache lizenz (?:version )?2(?: 0)?"),
    (
        "apache-2",
        "apache",
        r"(?:licence|licencia) apache (?:version |versión )?2(?: 0)?",
    ),
    ("apache-1.1", "apache", r"apache (?:software )?licen[cs]e (?:version |v ?)?1 1"),
    (
        "bsd-2-clause",
        "bsd clause",
        r"(?:bsd (?:2|two) clause|(?:2|two) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-2-clause", "bsd simplified", r"simplified bsd licen[cs]e"),
    ("bsd-2-clause", "freebsd", r"freebsd licen[cs]e"),
    (
        "bsd-3-clause",
        "bsd clause",
        r"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: licen[cs]e)?",
    ),
    ("bsd-3-clause", "bsd", r"(?:new|modified|revised) bsd licen[cs]e"),
    (
        "bsd-4-clause",
        "bsd",
        r"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd) licen[cs]e",
    ),
    ("0bsd", "bsd zero", r"(?:bsd zero clause|zero clause bsd)(?: licen[cs]e)?"),
    (
        "gpl-1",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)1",
    ),
    (
        "gpl-2",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)2",
    ),
    (
        "gpl-3",
        "general public",
        r"(?:gnu )?general public licen[cs]e (?:gpl )?(?:version |v ?)3",
    ),
    ("gpl-2", "gpl", r"(?:gnu )?gpl (?:version |v ?)?2"),
    ("gpl-3", "gpl", r"(?:gnu )?gpl (?:version |v ?)?3"),
    ("gpl-2", "gplv2", r"gplv2"),
    ("gpl-3", "gplv3", r"gplv3"),
    (
        "lgpl-2",
        "library general",
        r"(?:gnu )?library general public licen[cs]e (?:version |v ?)2",
    ),
    (
        "lgpl-2.1",
        "lesser general",
        r"(?:gnu )?lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)2(?: 1)?",
    ),
    (
        "lgpl-3",
        "lesser general",
        r"(?:gnu )?lesser general public licen[cs]e (?:lgpl )?(?:version |v ?)3",
    ),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?2 1"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl (?:version |v ?)?3"),
    ("lgpl-2.1", "lgplv2", r"lgplv2 1"),
    ("lgpl-3", "lgplv3", r"lgplv3"),
    ("agpl-1", "affero", r"affero general public licen[cs]e (?:version |v ?)1"),
    (
        "agpl-3",
        "affero",
        r"(?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?(?:version |v ?)3",
    ),
    ("agpl-3", "agpl", r"(?:gnu )?agpl (?:version |v ?)?3"),
    ("agpl-3", "agplv3", r"agplv3"),
    ("gfdl", "gnu documentation", r"gnu free documentation licen[cs]e"),
    ("gfdl", "gnu dokumentation", r"gnu lizenz für freie dokumentation"),
    ("mpl-1.1", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?1 1"),
    ("mpl-2", "mozilla", r"mozilla public licen[cs]e (?:version |v ?)?2"),
    ("mpl-2", "mpl", r"mpl (?:version |v ?)?2 0"),
    ("epl-1", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?1 0"),
    ("epl-2", "eclipse", r"eclipse public licen[cs]e (?:version |v ?)?2 0"),
    ("edl", "eclipse", r"eclipse distribution licen[cs]e"),
    ("cddl", "common development", r"common development and distribution licen[cs]e"),
    ("cpl", "common public", r"common public licen[cs]e"),
    ("cpal", "attribution common", r"common public attribution licen[cs]e"),
    ("eupl", "european union", r"european union public licen[cs]e"),
    ("artistic-1", "artistic", r"artistic licen[cs]e (?:version |v ?)?1"),
    ("artistic-2", "artistic", r"artistic licen[cs]e (?:version |v ?)?2"),
    (
        "perl",
        "perl itself",
        r"under the same terms as (?:the )?perl (?:5 )?(?:programming language system )?itself",
    ),
    ("boost-1", "boost software", r"boost software licen[cs]e"),
    ("python", "python foundation", r"python software foundation licen[cs]e"),
    ("afl", "academic free", r"academic free licen[cs]e"),
    ("osl", "software open", r"open software licen[cs]e (?:version |v ?)?[123]"),
    ("ecl", "educational community", r"educational community licen[cs]e"),
    ("ms-pl", "microsoft public", r"microsoft public licen[cs]e"),
    ("ms-rl", "microsoft reciprocal", r"microsoft reciprocal licen[cs]e"),
    ("ncsa", "ncsa", r"(?:university of illinois )?ncsa open source licen[cs]e"),
    ("lppl", "latex", r"latex project public licen[cs]e"),
    ("zpl", "zope", r"zope public licen[cs]e"),
    ("apsl", "apple source", r"apple public source licen[cs]e"),
    ("upl", "permissive universal", r"universal permissive licen[cs]e"),
    ("mulan", "mulan", r"mulan (?:psl|permissive software licen[cs]e)"),
    ("blue-oak", "oak model", r"blue oak model licen[cs]e"),
    ("ofl", "font open", r"(?:sil )?open font licen[cs]e"),
    ("busl", "business source", r"business source licen[cs]e"),
    ("sspl", "server side", r"server side public licen[cs]e"),
    ("elastic-2", "elastic", r"elastic licen[cs]e (?:version |v ?)?2"),
    ("polyform-noncommercial", "polyform", r"polyform noncommercial licen[cs]e"),
    ("commons-clause", "commons clause", r"commons clause licen[cs]e condition"),
    ("openrail", "rail open", r"(?:creativeml|bigscience) open rail(?: m)?"),
    ("cc-by", "cc by", r"cc by [1-4] [05]"),
    ("cc-by", "cc under", r"under (?:an? |the )?cc by"),
    ("cc-by-sa", "cc sa", r"(?:under (?:an? |the )?)?cc by sa"),
    ("cc-by-nd", "cc nd", r"(?:under (?:an? |the )?)?cc by nd"),
    ("cc-by-nc", "nc cc under", r"under (?:an? |the )?cc by nc"),
    ("cc-by-nc-sa", "nc cc sa", r"(?:under (?:an? |the )?)?cc by nc sa"),
    ("cc-by-nc-nd", "nc cc nd", r"(?:under (?:an? |the )?)?cc by nc nd"),
    ("cc0", "cc0", r"cc0 (?:1 0|universal|licen[cs]ed?|public domain(?: dedication)?)"),
    ("cc0", "commons zero", r"creative commons zero"),
    ("cc-by", "commons attribution", r"creative commons attribution"),
    ("cc-by-sa", "attribution", r"(?:creative commons )?attribution share ?alike"),
    (
        "cc-by-nd",
        "attribution",
        r"(?:creative commons )?attribution no ?deriv(?:s|atives|ative works)",
    ),
    ("cc-by-nc", "attribution", r"(?:creative commons )?attribution non ?commercial"),
    (
        "cc-by-nc-sa",
        "attribution",
        r"(?:creative commons )?attribution non ?commercial share ?alike",
    ),
    (
        "cc-by-nc-nd",
        "attribution",
        r"(?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)",
    ),
    ("cc-by", "namensnennung", r"creative commons namensnennung"),
    (
        "cc-by-sa",
        "namensnennung",
        r"(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nd",
        "namensnennung",
        r"(?:creative commons )?namensnennung keine bearbeitung(?:en)?",
    ),
    (
        "cc-by-nc",
        "namensnennung",
        r"(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-sa",
        "partage attribution",
        r"(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-nd",
        "attribution pas",
        r"(?:creative commons )?attribution pas de modification",
    ),
    (
        "cc-by-nc",
        "commerciale attribution",
        r"(?:creative commons )?attribution pas (?:d utilisation|d’utilisation) commerciale",
    ),
    ("cc-by", "commons creative", r"creative commons (?:atribución|reconocimiento)"),
    (
        "cc-by-sa",
        "compartirigual",
        r"(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        r"(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("odbl", "database open", r"open database licen[cs]e"),
    ("odc-by", "commons data", r"open data commons attribution licen[cs]e"),
    ("pddl", "dedication domain", r"public domain dedication and licen[cs]e"),
    (
        "cdla-permissive",
        "permissive community",
        r"community data licen[cs]e agreement permissive",
    ),
    (
        "cdla-sharing",
        "sharing community",
        r"community data licen[cs]e agreement sharing",
    ),
    ("ogl", "government open", r"open government licen[cs]e"),
    (
        "etalab",
        "ouverte licence",
        r"licence ouverte (?:open licence|etalab|version [12])",
    ),
    ("dl-de", "datenlizenz", r"datenlizenz deutschland"),
    ("free-art", "art free", r"free art licen[cs]e"),
    ("free-art", "libre art", r"licence art libre"),
    (
        "public-domain",
        "domain public",
        r"(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    (
        "public-domain",
        "domain public",
        r"this (?:work|file|text|image|code|software|book) is in the public domain",
    ),
    (
        "proprietary",
        "proprietary confidential",
        r"proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "reproduced permission",
        r"may not be (?:\S+ ){0,4}?reproduced (?:\S+ ){0,12}?without (?:\S+ ){0,4}?permission",
    ),
]

# License names without a grant statement or version.
_NAME_SIGNATURES = [
    ("mit", "license mit", r"mit license|license mit"),
    ("mit", "licence mit", r"mit licence|licence mit"),
    ("mit", "expat", r"expat licen[cs]e"),
    ("x11", "x11", r"x11 licen[cs]e"),
    ("apache", "apache", r"apache (?:software )?licen[cs]e"),
    ("bsd", "bsd", r"bsd (?:style )?licen[cs]ed?"),
    ("isc", "isc", r"isc licen[cs]ed?"),
    ("zlib", "zlib", r"zlib (?:libpng )?licen[cs]e"),
    ("openssl", "openssl", r"openssl licen[cs]e"),
    ("php", "php", r"php licen[cs]e"),
    ("ruby", "ruby", r"ruby licen[cs]e"),
    ("vim", "vim", r"vim licen[cs]e"),
    (
        "w3c",
        "w3c",
        r"w3c (?:software|document) (?:and document )?(?:notice and )?licen[cs]e",
    ),
    ("postgresql", "postgresql", r"postgresql licen[cs]e"),
    ("python", "psf", r"psf licen[cs]e"),
    ("artistic", "artistic", r"(?:perl|clarified) artistic licen[cs]e"),
    ("unlicense", "unlicense", r"the unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("cecill", "cecill", r"cecill(?: [bc])?"),
    ("gpl", "gnu public", r"gnu (?:general )?public licen[cs]e"),
    ("gpl", "gpl", r"gnu gpl|gpl licen[cs]ed?"),
    ("gpl", "gnu publique", r"licence publique générale gnu"),
    ("gpl", "gnu pública", r"licencia pública general (?:de )?gnu"),
    (
        "lgpl",
        "general public",
        r"(?:gnu )?(?:lesser|library) general public licen[cs]e",
    ),
    ("agpl", "affero", r"(?:gnu )?affero (?:general public licen[cs]e|gpl)"),
    ("mpl", "mozilla", r"mozilla public licen[cs]e"),
    ("epl", "eclipse", r"eclipse public licen[cs]e"),
    ("creative-commons", "commons creative", r"creative commons licen[cs]ed?"),
    ("all-rights-reserved", "reserved rights", r"all rights reserved"),
    ("all-rights-reserved", "vorbehalten", r"alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", r"tous droits réservés"),
    ("all-rights-reserved", "reservados derechos", r"todos los derechos reservados"),
    ("all-rights-reserved", "reservados direitos", r"todos os direitos reservados"),
    ("all-rights-reserved", "riservati", r"tutti i diritti (?:sono )?riservati"),
    ("all-rights-reserved", "voorbehouden", r"alle rechten voorbehouden"),
    (
        "non-commercial",
        "only for",
        r"for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only",
    ),
    (
        "research-only",
        "only for",
        r"for (?:academic|research|educational) (?:use|purposes) only",
    ),
    (
        "no-model-training",
        "used not",
        r"(?:may|must|shall) not be used (?:to train|for training) (?:\S+ ){0,3}?(?:ai|artificial intelligence|machine learning|language models?)",
    ),
    (
        "no-model-training",
        "mining reserved",
        r"rights (?:are )?reserved including (?:those |rights )?for text and data mining",
    ),
]

# Ambiguous abbreviations and phrases that are prone to false positives.
_HINT_SIGNATURES = [
    ("gpl", "gpl", r"gpl"),
    ("lgpl", "lgpl", r"lgpl"),
    ("agpl", "agpl", r"agpl"),
    ("gfdl", "gfdl", r"gfdl"),
    ("cddl", "cddl", r"cddl"),
    ("eupl", "eupl", r"eupl"),
    ("odbl", "odbl", r"odbl"),
    ("sspl", "sspl", r"sspl"),
    ("cc0", "cc0", r"cc0"),
    ("creative-commons", "commons creative", r"creative commons"),
    ("creative-commons", "reserved some", r"some rights reserved"),
    ("public-domain", "domain public", r"public domain"),
    ("public-domain", "gemeinfrei", r"gemeinfrei"),
    ("proprietary", "agreement user", r"end user licen[cs]e agreement"),
]

# (signatures, priority, match confidence) for each group.
_SIGNATURE_GROUPS = [
    (_EXCLUSION_SIGNATURES, 6, 0.0),
    (_SPDX_TAG_SIGNATURES, 5, 1.0),
    (_LICENSE_TEXT_SIGNATURES, 4, 0.95),
    (_NOTICE_SIGNATURES, 3, 0.9),
    (_NAME_SIGNATURES, 2, 0.7),
    (_HINT_SIGNATURES, 1, 0.4),
]

RULES = tuple(
    Rule(*signature, priority, confidence)
    for group, priority, confidence in _SIGNATURE_GROUPS
    for signature in group
)
