"""Signature rules for licenses, as regular expressions over lower-case words joined by one blank.

``NAMES`` lists how each license is called and ``CLAUSES`` sentences that only its own text has. Every name
becomes one rule for each way of stating a license in ``STATEMENTS``. A rule runs only on texts that hold
all of its keywords.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

#: label | keywords | name
NAMES = r"""
mit | mit license | (?:the )?mit license
mit | expat license | expat license
mit-0 | mit attribution | mit no attribution(?: license)?
x11 | x11 license | x11 license
isc | isc license | isc license
bsd | bsd | bsd(?: style)? licen[cs]e
bsd-0 | 0bsd | 0bsd
bsd-0 | bsd zero | (?:bsd )?zero clause bsd(?: license)?
bsd-2 | bsd clause | (?:bsd 2 clause|2 clause bsd)(?: licen[cs]e)?
bsd-2 | simplified bsd | simplified bsd(?: licen[cs]e)?
bsd-2 | freebsd license | freebsd license
bsd-3 | bsd clause | (?:bsd 3 clause|3 clause bsd)(?: licen[cs]e)?
bsd-3 | revised bsd | (?:new or )?revised bsd(?: licen[cs]e)?
bsd-3 | new bsd | new bsd licen[cs]e
bsd-4 | bsd clause | (?:bsd 4 clause|4 clause bsd)(?: licen[cs]e)?
bsd-4 | original bsd | original bsd licen[cs]e
apache | apache license | apache(?: software)? license
apache-1 | apache license | apache(?: software)? license(?: version)? 1 [01]
apache-2 | apache license | apache(?: software)? license(?: version)? (?:2 0|2|v2|v2 0)
apache-2 | apache | apache 2 0(?: license)?
gpl | gpl | (?:gnu )?gpl
gpl | general public | (?:gnu )?general public licen[cs]e
gpl-1 | gpl | (?:gnu )?gpl(?: version)? v?1(?: 0)?
gpl-1 | general public | (?:gnu )?general public licen[cs]e(?: version)? v?1(?: 0)?
gpl-2 | gplv2 | (?:gnu )?gplv2
gpl-2 | gpl | (?:gnu )?gpl(?: version)? v?2(?: 0)?
gpl-2 | general public | (?:gnu )?general public licen[cs]e(?: version)? v?2(?: 0)?
gpl-2-or-later | gpl later | (?:gnu )?gpl(?: version)? v?2(?: 0)? or(?: any)? later(?: version)?
gpl-2-or-later | general public later | (?:gnu )?general public licen[cs]e(?: version)? v?2(?: 0)? or(?: at your option)?(?: any)? later(?: version)?
gpl-3 | gplv3 | (?:gnu )?gplv3
gpl-3 | gpl | (?:gnu )?gpl(?: version)? v?3(?: 0)?
gpl-3 | general public | (?:gnu )?general public licen[cs]e(?: version)? v?3(?: 0)?
gpl-3-or-later | gpl later | (?:gnu )?gpl(?: version)? v?3(?: 0)? or(?: any)? later(?: version)?
gpl-3-or-later | general public later | (?:gnu )?general public licen[cs]e(?: version)? v?3(?: 0)? or(?: at your option)?(?: any)? later(?: version)?
lgpl | lgpl | (?:gnu )?lgpl
lgpl | lesser general public | (?:gnu )?lesser general public licen[cs]e
lgpl-2 | library general public | (?:gnu )?library general public licen[cs]e(?: version 2)?
lgpl-2.1 | lgpl | (?:gnu )?lgpl(?: version)? v?2 1
lgpl-2.1 | lesser general public | (?:gnu )?lesser general public licen[cs]e(?: version)? v?2 1
lgpl-3 | lgpl | (?:gnu )?lgpl(?: version)? v?3(?: 0)?
lgpl-3 | lesser general public | (?:gnu )?lesser general public licen[cs]e(?: version)? v?3(?: 0)?
agpl-3 | agpl | (?:gnu )?agpl(?:v3| v?3| version 3)?(?: 0)?
agpl-3 | affero general public | (?:gnu )?affero general public licen[cs]e(?:(?: version)? v?3(?: 0)?)?
gfdl | gfdl | (?:gnu )?gfdl
gfdl | free documentation license | (?:gnu )?free documentation license(?: version 1 [123])?
mpl-1.1 | mozilla public | mozilla public licen[cs]e(?: version)? 1 [01]
mpl-2 | mozilla public | mozilla public licen[cs]e(?:(?: version)? (?:v2|2)(?: 0)?)?
mpl-2 | mpl | mpl 2 0
epl-1 | eclipse public | eclipse public licen[cs]e(?: version| v)? ?1 0
epl-2 | eclipse public | eclipse public licen[cs]e(?:(?: version| v)? ?2 0)?
cddl | cddl | cddl(?: 1 [01])?
cddl | common development distribution | common development and distribution licen[cs]e(?: version)?(?: 1 [01])?
cpl-1 | common public license | common public license(?:(?: version)? 1 0)?
eupl | eupl | eupl(?: v?1 [12])?
eupl | european union public | european union public licen[cs]e(?:(?: version| v)? ?1 [12])?
artistic-1 | artistic license | artistic license 1 0
artistic-2 | artistic license | artistic license(?: 2 0)?
boost-1 | boost license | boost software license(?:(?: version)? 1 0)?
zlib | zlib license | zlib(?: libpng)? license
unlicense | unlicense | (?:the )?unlicense
wtfpl | wtfpl | wtfpl
postgresql | postgresql license | postgresql license
python-2 | python software foundation | python software foundation license(?:(?: version)? 2)?
ruby | ruby license | ruby license
php-3 | php license | php license(?:(?: version)? 3 0?1?)?
openssl | openssl license | openssl license
ncsa | ncsa | (?:university of illinois )?ncsa open source license
ms-pl | microsoft public license | microsoft public license
ms-rl | microsoft reciprocal license | microsoft reciprocal license
osl-3 | open software license | open software license(?: version)?(?: v?3 0)?
afl-3 | academic free license | academic free license(?: version)?(?: v?3 0)?
ofl-1.1 | sil open font | sil open font license(?:(?: version)? 1 1)?
odbl-1 | odbl | odbl(?: 1 0)?
odbl-1 | open database license | open database license(?: v?1 0)?
odc-by | odc attribution | odc attribution license
pddl | public domain dedication | public domain dedication and license
cecill | cecill | cecill(?: [bc])?(?: v?2 [01])?
bsl-1.1 | business source license | business source license(?: 1 1)?
sspl-1 | sspl | sspl(?: v?1)?
sspl-1 | server side public | server side public licen[cs]e(?: v?1)?
elastic-2 | elastic license | elastic license(?: v?2(?: 0)?)?
cc0 | cc0 | cc0(?: 1 0)?(?: universal)?
cc-by | cc by | cc by(?: [1234] [05])?
cc-by | commons attribution | creative commons attribution(?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-sa | cc by sa | cc by sa(?: [1234] [05])?
cc-by-sa | commons sharealike | creative commons attribution sharealike(?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-sa | commons share alike | creative commons attribution share alike(?: [1234] [05])?(?: international| unported| generic)?(?: license)?
cc-by-nd | cc by nd | cc by nd(?: [1234] [05])?
cc-by-nd | commons noderivatives | creative commons attribution noderivatives(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc | cc by nc | cc by nc(?: [1234] [05])?
cc-by-nc | commons noncommercial | creative commons attribution noncommercial(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc | commons non commercial | creative commons attribution non commercial(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc-sa | cc by nc sa | cc by nc sa(?: [1234] [05])?
cc-by-nc-sa | commons noncommercial sharealike | creative commons attribution noncommercial sharealike(?: [1234] [05])?(?: international| unported)?(?: license)?
cc-by-nc-nd | cc by nc nd | cc by nc nd(?: [1234] [05])?
cc-by-nc-nd | commons noncommercial noderivatives | creative commons attribution noncommercial noderivatives(?: [1234] [05])?(?: international| unported)?(?: license)?
"""

#: priority | certainty | text around the name
STATEMENTS = r"""
0 | 1.0 | spdx license identifier {name}
1 | 0.95 | (?:licen[cs]ed|released|distributed|redistributed|published|provided|available|offered|covered|shared) under(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? {name}
1 | 0.95 | (?:subject to|governed by|in accordance with)(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)? {name}
1 | 0.9 | licen[cs]e {name}
2 | 0.7 | {name}
"""

#: label | keywords | sentence of the license's own text
CLAUSES = r"""
mit | hereby granted charge copy | permission is hereby granted free of charge to any person obtaining a copy of this software
isc | permission copy modify distribute fee | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
bsd | redistribution source binary forms | redistribution and use in source and binary forms with or without modification are permitted
bsd-3 | neither endorse promote | neither the name of (?:\S+ ){1,12}nor the names of its contributors may be used to endorse or promote products
bsd-4 | advertising materials acknowledgement | all advertising materials mentioning features or use of this software must display the following acknowledgement
apache-2 | compliance license file | you may not use this file except in compliance with the license
gpl | redistribute general public foundation | redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation
lgpl | redistribute lesser public foundation | redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation
agpl-3 | redistribute affero public foundation | redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation
mpl-2 | source subject mozilla | this source code form is subject to the terms of the mozilla public license v 2 0
boost-1 | permission organization obtaining | permission is hereby granted free of charge to any person or organization obtaining a copy of the software
zlib | warranty authors damages arising | provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising
unlicense | unencumbered public domain | this is free and unencumbered software released into the public domain
public-domain | dedicated public domain | dedicated to the public domain
public-domain | public domain | (?:placed in|released into|in) the public domain
all-rights-reserved | rights reserved | all rights reserved
"""


@dataclass
class Rule:
    """A license's signature; of overlapping finds the one with the least ``priority`` wins."""
    label: str
    keywords: frozenset[bytes]
    text: str
    priority: int = 2
    certainty: float = 1.0

    @cached_property
    def pattern(self) -> re.Pattern:
        return re.compile(f"(?<= ){self.text}".encode())


def _rows(table: str) -> list[list[str]]:
    return [[cell.strip() for cell in line.split(" | ")] for line in table.strip().splitlines()]


def _rule(label: str, keywords: str, text: str, priority: int, certainty: float) -> Rule:
    return Rule(label, frozenset(keywords.encode().split()), f"(?:{text})(?= )", priority, certainty)


def license_rules() -> list[Rule]:
    """All rules: each name in each statement, then the clauses."""
    stated = [_rule(label, keywords, around.replace("{name}", f"(?:{name})"), int(priority), float(certainty))
              for priority, certainty, around in _rows(STATEMENTS) for label, keywords, name in _rows(NAMES)]
    return stated + [_rule(label, keywords, text, 0, 1.0) for label, keywords, text in _rows(CLAUSES)]
