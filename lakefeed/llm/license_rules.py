"""Signature rules for licence texts, in order of priority.

One rule a line: label, confidence in percent, keyword, pattern. A document is searched for a rule's
pattern only if it holds the keyword, so every match must hold it. Patterns are regular expressions over lower-case words, where a
space stands for whatever separates two words: ``apache license`` also finds "Apache-License". A
space before an optional word belongs inside its group.
"""

RULES = r"""
agpl-3.0-or-later      | 100 | agpl       | spdx license identifier agpl 3 0 or later
agpl-3.0-only          | 100 | agpl       | spdx license identifier agpl 3 0( only)?
agpl-3.0               | 95  | affero     | gnu affero general public license( as published by the free software foundation)?( either)?( version| v)? ?3
agpl-1.0               | 90  | affero     | affero general public license( version| v)? 1
agpl                   | 80  | affero     | (gnu )?affero general public licen[cs]e
agpl-3.0               | 85  | agpl       | (gnu )?agpl ?v?3( 0)?
agpl                   | 60  | agpl       | licensed under( the)?( gnu)? agpl
lgpl-3.0-or-later      | 100 | lgpl       | spdx license identifier lgpl 3 0 or later
lgpl-3.0-only          | 100 | lgpl       | spdx license identifier lgpl 3 0( only)?
lgpl-2.1-or-later      | 100 | lgpl       | spdx license identifier lgpl 2 1 or later
lgpl-2.1-only          | 100 | lgpl       | spdx license identifier lgpl 2 1( only)?
lgpl-2.0-or-later      | 100 | lgpl       | spdx license identifier lgpl 2 0 or later
lgpl-3.0               | 95  | lesser     | gnu lesser general public license( as published by the free software foundation)?( either)?( version| v)? ?3
lgpl-2.1               | 95  | lesser     | gnu lesser general public license( as published by the free software foundation)?( either)?( version| v)? ?2 1
lgpl-2.0               | 90  | library    | gnu library general public license( version| v)? 2
lgpl                   | 80  | lesser     | (gnu )?lesser general public licen[cs]e
lgpl                   | 75  | library    | gnu library general public licen[cs]e
lgpl-3.0               | 85  | lgpl       | (gnu )?lgpl ?v?3( 0)?
lgpl-2.1               | 85  | lgpl       | (gnu )?lgpl ?v?2 1
lgpl                   | 60  | lgpl       | licensed under( the)?( gnu)? lgpl
gpl-3.0-or-later       | 100 | gpl        | spdx license identifier gpl 3 0( or later)
gpl-3.0-only           | 100 | gpl        | spdx license identifier gpl 3 0( only)?
gpl-2.0-or-later       | 100 | gpl        | spdx license identifier gpl 2 0( or later)
gpl-2.0-only           | 100 | gpl        | spdx license identifier gpl 2 0( only)?
gpl-1.0-or-later       | 100 | gpl        | spdx license identifier gpl 1 0 or later
gpl-3.0-or-later       | 95  | general    | gnu general public license as published by the free software foundation either version 3 of the license or( at your option)? any later version
gpl-2.0-or-later       | 95  | general    | gnu general public license as published by the free software foundation either version 2 of the license or( at your option)? any later version
gpl-3.0                | 90  | general    | gnu general public license( as published by the free software foundation)?( version| v)? ?3( 0)?
gpl-2.0                | 90  | general    | gnu general public license( as published by the free software foundation)?( version| v)? ?2( 0)?
gpl-1.0                | 90  | general    | gnu general public license( version| v)? ?1( 0)?
gpl-2.0-classpath      | 95  | classpath  | gnu general public license( version 2)? with( the)? classpath exception
gpl-gcc-exception      | 95  | gcc runtime| gcc runtime library exception( version 3 1)?
gpl-3.0                | 85  | gpl        | (gnu )?gpl ?v?3( 0)?
gpl-2.0                | 85  | gpl        | (gnu )?gpl ?v?2( 0)?
gpl                    | 60  | gpl        | (licensed|released|distributed) under( the( terms of( the)?)?)?( gnu)? gpl
gfdl-1.3               | 95  | free doc   | gnu free documentation license( version)? 1 3
gfdl-1.2               | 95  | free doc   | gnu free documentation license( version)? 1 2
gfdl-1.1               | 95  | free doc   | gnu free documentation license( version)? 1 1
gfdl                   | 80  | free doc   | gnu free documentation licen[cs]e
apache-2.0             | 100 | apache     | spdx license identifier apache 2 0
apache-1.1             | 100 | apache     | spdx license identifier apache 1 1
apache-2.0             | 95  | apache     | licensed under the apache license version 2 0( the license)? you may not use this file except in compliance with the license
apache-2.0             | 90  | apache     | apache( software)? license( version| v)? ?2( 0)?
apache-1.1             | 90  | apache     | apache software license version 1 1
apache-1.0             | 90  | apache     | apache software license version 1 0
apache-2.0             | 90  | apache     | www apache org licenses license 2 0
apache-2.0             | 70  | apache     | apache 2 0 licen[cs]e
apache                 | 60  | apache     | apache( software| public)? licen[cs]e
mit-0                  | 100 | mit        | spdx license identifier mit 0
mit                    | 100 | mit        | spdx license identifier mit
mit-0                  | 90  | mit        | mit no attribution( license)?
mit                    | 95  | permission | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction
mit                    | 80  | mit        | (licensed|released|distributed|available) under( the( terms of( the)?)?)? mit licen[cs]e
mit                    | 80  | mit        | opensource org licenses mit( license)?
mit                    | 70  | mit        | mit( x11)? licen[cs]e
x11                    | 85  | x11        | x11 licen[cs]e
x11                    | 90  | x consort  | except as contained in this notice the name of the x consortium shall not be used in advertising
bsd-2-clause           | 100 | bsd        | spdx license identifier bsd 2 clause
bsd-3-clause           | 100 | bsd        | spdx license identifier bsd 3 clause
bsd-4-clause           | 100 | bsd        | spdx license identifier bsd 4 clause
bsd-1-clause           | 100 | bsd        | spdx license identifier bsd 1 clause
0bsd                   | 100 | 0bsd       | spdx license identifier 0bsd
bsd-3-clause-clear     | 90  | bsd        | clear bsd licen[cs]e
bsd-2-clause           | 90  | bsd        | (simplified|freebsd) bsd licen[cs]e
bsd-2-clause           | 90  | clause     | (bsd )?(2|two) clause( bsd)? licen[cs]e
bsd-3-clause           | 90  | bsd        | (new|modified|revised) bsd licen[cs]e
bsd-3-clause           | 90  | clause     | (bsd )?(3|three) clause( bsd)? licen[cs]e
bsd-4-clause           | 90  | bsd        | (original|old) bsd licen[cs]e
bsd-4-clause           | 95  | advertising| all advertising materials mentioning features or use of this software must display the following acknowledg(e)?ment
bsd-3-clause           | 90  | endorse    | neither the name of .{1,80} nor the names of its contributors may be used to endorse or promote products derived from this software
bsd                    | 80  | redistrib  | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
0bsd                   | 85  | zero clause| zero clause bsd
bsd                    | 60  | bsd        | bsd( style)? licen[cs]e
isc                    | 100 | isc        | spdx license identifier isc
isc                    | 90  | permission | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
isc                    | 70  | isc        | isc licen[cs]e
mpl-2.0                | 100 | mpl        | spdx license identifier mpl 2 0
mpl-1.1                | 100 | mpl        | spdx license identifier mpl 1 1
mpl-2.0                | 95  | mozilla    | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-2.0                | 90  | mozilla    | mozilla public license( version| v)? 2( 0)?
mpl-1.1                | 90  | mozilla    | mozilla public license( version| v)? 1 1
mpl-1.0                | 90  | mozilla    | mozilla public license( version| v)? 1 0
mpl                    | 70  | mozilla    | mozilla public licen[cs]e
mpl-2.0                | 80  | mpl        | mpl ?v?2 0
epl-2.0                | 100 | epl        | spdx license identifier epl 2 0
epl-1.0                | 100 | epl        | spdx license identifier epl 1 0
epl-2.0                | 90  | eclipse    | eclipse public license( version| v)?( 2)( 0)?
epl-1.0                | 90  | eclipse    | eclipse public license( version| v)?( 1)( 0)?
epl                    | 70  | eclipse    | eclipse public licen[cs]e
edl-1.0                | 90  | eclipse    | eclipse distribution license( version| v)? 1 0
cddl-1.1               | 90  | common dev | common development and distribution license( version| v)? 1 1
cddl-1.0               | 90  | common dev | common development and distribution license( version| v)? 1 0
cddl                   | 75  | common dev | common development and distribution licen[cs]e
cddl                   | 60  | cddl       | cddl( licen[cs]e)?
cpl-1.0                | 85  | common pub | common public license( version| v)? 1 0
ibmpl-1.0              | 85  | ibm        | ibm public license( version| v)? 1 0
artistic-2.0           | 90  | artistic   | artistic license( version| v)? ?2( 0)?
artistic-1.0-perl      | 80  | perl       | same terms as perl( 5)? itself
artistic               | 60  | artistic   | artistic licen[cs]e
zlib                   | 90  | provided as| this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages arising from the use of this software
zlib                   | 70  | zlib       | zlib( libpng)? licen[cs]e
libpng-2.0             | 80  | png version| (png reference library|libpng) license version 2
bsl-1.0                | 90  | boost      | boost software license( version| v)? 1 0
bsl-1.0                | 70  | boost      | boost( software)? licen[cs]e
busl-1.1               | 90  | business s | business source license( version| v)? ?1 1
busl                   | 70  | business s | business source licen[cs]e
sspl-1.0               | 90  | server side| server side public license( version| v)?( 1)?
elastic-2.0            | 90  | elastic    | elastic license( version| v)? ?2( 0)?
elastic                | 70  | elastic    | elastic licen[cs]e
polyform-nc-1.0.0      | 90  | polyform   | polyform noncommercial license( 1 0 0)?
polyform-sb-1.0.0      | 90  | polyform   | polyform small business license( 1 0 0)?
polyform               | 60  | polyform   | polyform [a-z]+( [a-z]+)? licen[cs]e
commons-clause         | 90  | commons cl | commons clause( licen[cs]e condition)?
unlicense              | 95  | unencumber | this is free and unencumbered software released into the public domain
unlicense              | 80  | unlicense  | (the|spdx license identifier) unlicense
wtfpl                  | 90  | do what    | do what the fuck you want to public licen[cs]e
wtfpl                  | 70  | wtfpl      | wtfpl
beerware               | 80  | beer       | (the )?beer ware licen[cs]e
jsonlicense            | 90  | good not   | the software shall be used for good not evil
postgresql             | 80  | postgresql | postgresql licen[cs]e
python-2.0             | 80  | licen      | (python software foundation|psf) license( version| v)?( 2)?
php-3.01               | 85  | php        | php license( version| v)? 3 01
php                    | 60  | php        | php licen[cs]e
ruby                   | 70  | ruby       | (same terms as ruby|ruby licen[cs]e)
openssl                | 80  | openssl    | openssl( and ssleay)? licen[cs]e
ncsa                   | 80  | ncsa       | (university of illinois )?ncsa( open source)? licen[cs]e
ms-pl                  | 80  | microsoft  | microsoft public licen[cs]e
ms-rl                  | 80  | microsoft  | microsoft reciprocal licen[cs]e
eupl-1.2               | 90  | european   | european union public licen[cs]e( version| v)? ?1 2
eupl-1.1               | 90  | european   | european union public licen[cs]e( version| v)? ?1 1
eupl                   | 70  | european   | european union public licen[cs]e
eupl-1.2               | 80  | eupl       | eupl ?v?( 1 2)
cecill-2.1             | 85  | cecill     | cecill( free software)?( license)?( agreement)?( version| v)? ?2 1
cecill-b               | 80  | cecill     | cecill b
cecill-c               | 80  | cecill     | cecill c
cecill                 | 60  | cecill     | cecill
osl-3.0                | 85  | open soft  | open software license( version| v)? ?3 0
afl-3.0                | 85  | academic   | academic free license( version| v)? ?3 0
afl-2.1                | 85  | academic   | academic free license( version| v)? ?2 1
ecl-2.0                | 85  | educational| educational community license( version| v)? ?2 0
upl-1.0                | 85  | universal  | universal permissive license( version| v)?( 1 0)?
ofl-1.1                | 90  | open font  | (sil )?open font license( version| v)?( 1 1)?
vim                    | 70  | vim        | vim licen[cs]e
icu                    | 80  | icu        | icu licen[cs]e
unicode-dfs            | 85  | unicode    | unicode( inc)?( data files and software)? license agreement
curl                   | 70  | curl       | curl licen[cs]e
w3c                    | 85  | w3c        | w3c software( notice and)? licen[cs]e
hpnd                   | 80  | historical | historical permission notice and disclaimer
mulan-psl-2.0          | 90  | mulan      | mulan permissive software license( version| v)? ?2
odbl-1.0               | 90  | open data  | open (data commons open )?database license( version| v)?( 1 0)?
odc-by-1.0             | 90  | open data  | open data commons attribution licen[cs]e( version| v)?( 1 0)?
pddl-1.0               | 90  | open data  | open data commons public domain dedication( and licen[cs]e)?
cdla-permissive-2.0    | 90  | community d| community data license agreement permissive( version)? 2 0
cdla-permissive-1.0    | 85  | community d| community data license agreement permissive( version 1 0)?
cdla-sharing-1.0       | 85  | community d| community data license agreement sharing( version 1 0)?
ogl-uk-3.0             | 90  | open gov   | open government licen[cs]e( version| v)? ?3( 0)?
ogl-uk                 | 70  | open gov   | open government licen[cs]e
cc0-1.0                | 95  | cc0        | (cc0 1 0( universal)?|spdx license identifier cc0 1 0)
cc0                    | 80  | cc0        | cc0
cc0                    | 80  | creativeco | creativecommons org publicdomain zero( 1 0)?
cc-by-nc-nd-4.0        | 95  | cc by      | cc by nc nd ?v?4 0
cc-by-nc-nd-3.0        | 95  | cc by      | cc by nc nd ?v?3 0
cc-by-nc-nd            | 85  | cc by      | cc by nc nd( [12] [05])?
cc-by-nc-sa-4.0        | 95  | cc by      | cc by nc sa ?v?4 0
cc-by-nc-sa-3.0        | 95  | cc by      | cc by nc sa ?v?3 0
cc-by-nc-sa            | 85  | cc by      | cc by nc sa( [12] [05])?
cc-by-nc-4.0           | 95  | cc by      | cc by nc ?v?4 0
cc-by-nc-3.0           | 95  | cc by      | cc by nc ?v?3 0
cc-by-nc               | 85  | cc by      | cc by nc( [12] [05])?
cc-by-nd-4.0           | 95  | cc by      | cc by nd ?v?4 0
cc-by-nd-3.0           | 95  | cc by      | cc by nd ?v?3 0
cc-by-nd               | 85  | cc by      | cc by nd( [12] [05])?
cc-by-sa-4.0           | 95  | cc by      | cc by sa ?v?4 0
cc-by-sa-3.0           | 95  | cc by      | cc by sa ?v?3 0
cc-by-sa               | 85  | cc by      | cc by sa( [12] [05])?
cc-by-4.0              | 95  | cc by      | cc by ?v?4 0
cc-by-3.0              | 95  | cc by      | cc by ?v?3 0
cc-by-2.5              | 95  | cc by      | cc by ?v?2 5
cc-by-2.0              | 95  | cc by      | cc by ?v?2 0
cc-by-nc-nd-4.0        | 95  | creative c | creative commons attribution non ?commercial no ?deriv(ative)?s 4 0( international)?
cc-by-nc-nd            | 85  | creative c | creative commons attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa-4.0        | 95  | creative c | creative commons attribution non ?commercial share ?alike 4 0( international)?
cc-by-nc-sa            | 85  | creative c | creative commons attribution non ?commercial share ?alike
cc-by-nc-4.0           | 95  | creative c | creative commons attribution non ?commercial 4 0( international)?
cc-by-nc               | 85  | creative c | creative commons attribution non ?commercial
cc-by-nd-4.0           | 95  | creative c | creative commons attribution no ?deriv(ative)?s 4 0( international)?
cc-by-nd               | 85  | creative c | creative commons attribution no ?deriv(ative)?s
cc-by-sa-4.0           | 95  | creative c | creative commons attribution share ?alike 4 0( international)?
cc-by-sa-3.0           | 95  | creative c | creative commons attribution share ?alike 3 0( unported)?
cc-by-sa               | 85  | creative c | creative commons attribution share ?alike
cc-by-4.0              | 95  | creative c | creative commons attribution 4 0( international)?
cc-by-3.0              | 95  | creative c | creative commons attribution 3 0( unported)?
cc-by                  | 80  | creative c | creative commons attribution( licen[cs]e)?
cc-by-nc-nd            | 85  | creativeco | creativecommons org licenses by nc nd( [1-4] [05])?
cc-by-nc-sa            | 85  | creativeco | creativecommons org licenses by nc sa( [1-4] [05])?
cc-by-nc               | 85  | creativeco | creativecommons org licenses by nc( [1-4] [05])?
cc-by-nd               | 85  | creativeco | creativecommons org licenses by nd( [1-4] [05])?
cc-by-sa               | 85  | creativeco | creativecommons org licenses by sa( [1-4] [05])?
cc-by                  | 85  | creativeco | creativecommons org licenses by( [1-4] [05])?
creative-commons       | 50  | creative c | creative commons( licen[cs]e)?
public-domain          | 70  | public dom | (released|dedicated|placed|is) (in|into|to) the public domain
proprietary            | 70  | proprietary| (proprietary and confidential|confidential and proprietary)
proprietary            | 60  | all rights | all rights reserved
proprietary            | 70  | unauthori  | unauthori[sz]ed (copying|use|distribution|reproduction)( [a-z]+){0,6} is strictly prohibited
eula                   | 70  | end user   | end user licen[cs]e agreement
"""
