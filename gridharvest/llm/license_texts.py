"""Reference phrases, templates and patterns for licence detection."""

NO_NOTICE = "none"
UNKNOWN = "unknown"
PROPRIETARY = "proprietary"
# A bare "all rights reserved" notice. Treated as proprietary unless the same document also grants a licence.
RESERVED = "reserved"

# Licence families, from most permissive to most restrictive.
STRICTNESS_TIERS = [
    [RESERVED],
    ["public-domain"],
    [UNKNOWN],
    ["Apache", "BSD", "CC-BY", "ISC", "MIT"],
    ["AGPL", "CC-BY-SA", "EPL", "GFDL", "GPL", "LGPL", "MPL"],
    ["CC-BY-ND"],
    ["non-commercial"],
    ["CC-BY-NC"],
    ["CC-BY-NC-SA"],
    ["CC-BY-NC-ND"],
    [PROPRIETARY],
]

# Names and aliases of public licences, by family.
LICENSE_NAMES = {
    "AGPL": [
        "AGPL",
        "AGPL-3.0",
        "GNU Affero General Public License",
        "GNU AGPL version 3",
    ],
    "Apache": [
        "Apache License",
        "Apache License, Version 2.0",
        "Apache-2.0",
        "Apache Software License",
    ],
    "BSD": [
        "BSD",
        "BSD License",
        "BSD-3-Clause",
        "2-Clause BSD License",
        "BSD-style license",
        "new BSD license",
    ],
    "CC-BY": [
        "CC BY",
        "CC-BY-4.0",
        "Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-NC": [
        "CC BY-NC",
        "CC BY-NC 4.0 International License",
        "Attribution-NonCommercial license",
    ],
    "CC-BY-NC-ND": [
        "CC BY-NC-ND",
        "CC BY-NC-ND 4.0 International License",
        "Attribution-NonCommercial-NoDerivs",
    ],
    "CC-BY-NC-SA": [
        "CC BY-NC-SA",
        "CC BY-NC-SA 4.0 International License",
        "Attribution-NonCommercial-ShareAlike",
    ],
    "CC-BY-ND": [
        "CC BY-ND",
        "CC BY-ND 4.0 International License",
        "Attribution-NoDerivatives license",
    ],
    "CC-BY-SA": [
        "CC BY-SA",
        "CC BY-SA 4.0 International License",
        "Attribution-ShareAlike license",
    ],
    "EPL": ["EPL", "EPL-2.0", "Eclipse Public License"],
    "GFDL": ["GFDL", "GFDL-1.3", "GNU Free Documentation License"],
    "GPL": [
        "GPL",
        "GPL-2.0-or-later",
        "GNU General Public License",
        "GNU GPL version 3",
    ],
    "ISC": ["ISC", "ISC License", "ISC-style license"],
    "LGPL": [
        "LGPL",
        "LGPL-2.1-only",
        "GNU Lesser General Public License",
        "GNU LGPL version 3",
    ],
    "MIT": [
        "MIT",
        "MIT License",
        "MIT-style license",
        "Expat license",
        "MIT/X11 license",
    ],
    "MPL": ["MPL", "MPL-2.0", "Mozilla Public License, v. 2.0"],
    "public-domain": ["CC0", "CC0 1.0 Universal", "Unlicense", "public domain"],
}
# Licences that belong to no known family. "?" is a wildcard for any word.
OTHER_LICENSE_NAMES = [
    "? License",
    "? ? license",
    "? Public License, version 1",
    "? Software License 1.0",
    "Open ? License",
    "Creative Commons license",
    "? license agreement",
]

# Clauses that identify a licence without naming it.
CLAUSES = {
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms are permitted provided that the following conditions",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted"
    ],
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ],
    "non-commercial": [
        "for non-commercial use only",
        "for non-commercial purposes",
        "for personal use only",
    ],
    PROPRIETARY: [
        "No part of this ? may be reproduced",
        "may not be reproduced",
        "may not be copied",
        "may not be redistributed",
        "Unauthorized copying ? is strictly prohibited",
        "Unauthorized reproduction ? is prohibited",
        "Proprietary and confidential",
        "confidential and proprietary",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This ? is dedicated to the public domain",
        "This ? is in the public domain",
        "has been placed in the public domain",
    ],
    RESERVED: ["All rights reserved"],
}

# Templates that grant a licence. "{}" is the placeholder for the licence name.
GRANT_TEMPLATES = [
    "Licensed under {}",
    "Licensed under the {}",
    "Released under the {}",
    "Distributed under the {}, see the accompanying file for details",
    "Published under a {}",
    "Text is available under the {}; other terms may apply",
    "This work is licensed under a {}",
    "This project is licensed under the terms of the {}",
    "This file is part of ? and is provided under the {}",
    "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version",
    "This program and the accompanying materials are made available under the terms of the {}",
    "This is an open access article distributed under the {}, which permits use in any medium",
    "This Source Code Form is subject to the terms of the {}",
    'Licensed under the {} (the "License"); you may not use this file except in compliance with the License',
    "The ? licenses this file to you under the {}",
    "Use of this source code is governed by a {} that can be found in the LICENSE file",
    "You should have received a copy of the {} along with this program",
    "You may use, copy and share it according to the {}",
    "Except where otherwise noted, content on this site is under {}",
    "The code is covered by the {}",
    "All content is offered under the conditions of the {}",
    "Dual licensed under the ? or the {}",
    "Licensed under either the {} or the ? at your choice",
    "This package uses the {}",
    "This library is {} licensed",
    "Copyright (c) 2020 ?, {}",
    "Photo by ? ({})",
    "License: {}",
    "SPDX-License-Identifier: {}",
]
# Templates that mention a licence without granting it.
MENTION_TEMPLATES = [
    "This software is not licensed under the {}",
    "The images are not covered by the {}",
    "It is no longer available under {}",
    "What is the difference between the {} and other licenses",
    "Can I sell a program that has the {}",
    "The {} is one of the most popular licenses",
    "The {} was written in 1990 by a lawyer",
    "It is compatible with the {}",
    "This article explains how the {} works",
    "A court ruled that the company had violated the {}",
    "Many people prefer the {} because it is short",
    "We discussed whether to switch to the {}",
]
# Hard negatives: ordinary sentences that share vocabulary with licence notices.
NON_LICENSE_TEXTS = [
    "She renewed her driving license and was released from work early",
    "The ? has a license to sell ?, and a licensed doctor is available",
    "A license is required to hunt or drive",
    "The Apache web server is widely used, and version 2 of the software is free",
    "Apache ? 2.0 was released under a new name",
    "Researchers at MIT published the source code of the program",
    "The library is open to the general public, subject to the following conditions",
    "All seats are reserved, and human rights are part of the program",
    "The creative work of the foundation is available in this form only",
    "Permission was granted to copy the files under the old terms",
    "You may convey the work under this License, and must keep a copy of the License",
    "The domain of a non-commercial radio station is public",
    "Wir kommen mit dem Zug und gehen mit der Zeit",
    "It runs on Linux and BSD systems",
    "Please cc me on your personal mail by noon",
]
# Common words that do not indicate a licence on their own.
AMBIGUOUS_WORDS = ["mit", "apache", "cc", "expat", "isc", "license", "attribution"]

# Prefilter: a paragraph is processed only if a word in it starts with one of these. Case-insensitive unless marked.
CUE_PATTERN = (
    r"(?:un)?licen|permi[st]|prohibit|rights|propriet|(?:non)?commerci|personal|domain|creative|redistrib|reproduc"
    r"|copied|attribution|apache|[al]?gpl|(?:(?-i:MIT)|bsd|isc|mpl|epl|gfdl|cc0?)\b"
)

_IN_CC_NAME = r"(?<=\b(?:cc|by|attribution|noncommercial|noderivatives|sa|nd|0) )"
# Canonical spelling -> variant regex. Applied in order to lowercase, single-spaced text. Versions normalise to "0".
SPELLING_VARIANTS = {
    "licens": r"licenc",
    "unauthorized": r"unauthorised",
    "cc": r"creative ?commons(?: org licenses| licenses?(?= attribution| by))?",
    "cczero": r"\bcc (?:0|zero|org publicdomain zero)\b",
    "gpl": r"gplv\b|general public(?= licens)",
    "0": r"\b(?:(?:v|version) )?\d+\b(?: \d+\b)*+",
    "lgpl": r"\b(?:lesser|library) (?:gnu )?gpl\b",
    "agpl": r"\baffero (?:gnu )?gpl\b",
    "gfdl": r"\bfree documentation(?= licens)",
    "mpl": r"\bmozilla public\b",
    "epl": r"\beclipse public\b",
    "noncommercial": (
        r"\b(?:(?:non?|nicht) ?|(?:not|pas|keine|except|excluding) (?:\w+ ){0,4})[ck]omm?er[cz]i\w+"
        rf"|{_IN_CC_NAME}nc\b"
    ),
    "noderivatives": rf"\b(?:non? ?deriv\w*(?: works)?|pas de modification|keine bearbeitung\w*)|{_IN_CC_NAME}nd\b",
    "sharealike": rf"\b(?:share ?alike|partage dans|weitergabe unter)\b|{_IN_CC_NAME}sa\b",
    "attribution": r"(?<=\bcc )by\b|\bby(?= (?:noncommercial|noderivatives|sharealike))",
    "ungranted": (
        r"(?:\b(?:not|never|neither|no longer|formerly|previously)|n t)(?: \w+){0,3}? "
        r"(?:under|licensed(?: under)?|covered by|governed by|subject to|in the(?= public))\b"
    ),
}
# Normalised n-grams that restrict or negate a grant. A statement containing one can only be confirmed by a template
# that also contains it.
RESTRICTIONS = [
    "noncommercial",
    "noderivatives",
    "sharealike",
    "ungranted",
    "personal use",
    "use only",
    "purposes only",
    "only for",
    "commons clause",
    "additional restrictions",
]
