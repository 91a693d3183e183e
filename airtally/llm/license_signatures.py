r"""Hand-written licence signatures, grouped by evidence type from strongest to weakest.

Each line has a label, usually an SPDX identifier, and a regex. The regex is matched against whole
words of normalised text: A-Z are lowercased and runs of ASCII punctuation and whitespace are
collapsed to one space, so "CC BY-NC 4.0" becomes "cc by nc 4 0". Within a regex:

- uppercase words are keywords, and the regex runs only on texts that contain at least one;
- ``license`` also matches "licence", except in ``PHRASES``, which are literal;
- `` ~ `` matches up to five arbitrary words;
- ``#`` matches an optional version prefix, such as " version " or " v".
"""

TAGS = r"""
0bsd                SPDX license identifier 0bsd
afl-3.0             SPDX license identifier afl 3 0
agpl-3.0            SPDX license identifier agpl 3 0( only| or later)?
apache-1.1          SPDX license identifier apache 1 1
apache-2.0          SPDX license identifier apache 2 0
artistic-2.0        SPDX license identifier artistic 2 0
bsd-2-clause        SPDX license identifier bsd 2 clause
bsd-3-clause        SPDX license identifier bsd 3 clause
bsd-4-clause        SPDX license identifier bsd 4 clause
bsl-1.0             SPDX license identifier bsl 1 0
busl-1.1            SPDX license identifier busl 1 1
cc-by-4.0           SPDX license identifier cc by 4 0
cc-by-sa-4.0        SPDX license identifier cc by sa 4 0
cc0-1.0             SPDX license identifier cc0 1 0
cddl-1.0            SPDX license identifier cddl 1 0
epl-1.0             SPDX license identifier epl 1 0
epl-2.0             SPDX license identifier epl 2 0
eupl-1.2            SPDX license identifier eupl 1 2
gpl-2.0             SPDX license identifier gpl 2 0( only| or later)?
gpl-3.0             SPDX license identifier gpl 3 0( only| or later)?
isc                 SPDX license identifier isc
lgpl-2.1            SPDX license identifier lgpl 2 1( only| or later)?
lgpl-3.0            SPDX license identifier lgpl 3 0( only| or later)?
mit-0               SPDX license identifier mit 0
mit                 SPDX license identifier mit
mpl-2.0             SPDX license identifier mpl 2 0
ms-pl               SPDX license identifier ms pl
ofl-1.1             SPDX license identifier ofl 1 1
unlicense           SPDX license identifier unlicense
zlib                SPDX license identifier zlib
"""

PASSAGES = r"""
0bsd                for any purpose with or without FEE is hereby granted the software is provided
agpl-3.0            ensure COOPERATION with the community in the case of network server software
apache-1.1          this product includes software developed by the APACHE software foundation
apache-2.0          APACHE license version 2 0 the license you may not use this file except
apache-2.0          terms and conditions for use REPRODUCTION and distribution 1 definitions
artistic-1.0        copyright holder maintains some SEMBLANCE of artistic control
artistic-2.0        copyright holder maintains some ARTISTIC control over the development
beerware            this stuff is worth it you can buy me a BEER in return
bsd                 REDISTRIBUTION and use in source and binary forms with or without modification
bsd                 REDISTRIBUTIONS of source code must retain the above copyright notice
bsd-3-clause        may be used to ENDORSE or promote products derived from this software
bsd-4-clause        all ADVERTISING materials mentioning features or use of this software
bsl-1.0             obtaining a copy of the software and ACCOMPANYING documentation covered by
busl-1.1            effective on the change date or the fourth ANNIVERSARY of
cc0-1.0             has WAIVED all copyright and related or neighbou?ring rights
cc0-1.0             DEDICATED all copyright and related and neighbou?ring rights
elastic-2.0         may not provide the software to third parties as a HOSTED or managed service
epl                 the ACCOMPANYING program is provided under the terms of this eclipse public
fsfap               permitted in any medium without ROYALTY provided the copyright notice
gfdl                with no INVARIANT sections no front cover texts and no back cover texts
gpl-2.0             free software FOUNDATION either version 2 of the license
gpl-3.0             gnu general public license is a free COPYLEFT license for software
hpnd                distribute ~ this software and its DOCUMENTATION for any purpose ~ without fee
isc                 for any purpose with or without FEE is hereby granted provided that
json                the software shall be used for good not EVIL
lgpl-2.1            free software FOUNDATION either version 2 1 of the license
lgpl-3.0            lesser general public license INCORPORATES the terms and conditions of version 3
mit                 permission is HEREBY granted free of charge to any person obtaining a copy
mit                 shall be included in all copies or SUBSTANTIAL portions of the software
mpl-1.1             contents of this file are subject to the MOZILLA public license version 1 1
mpl-2.0             source code form is subject to the terms of the MOZILLA public license v 2 0
mpl-2.0             if a copy of the MPL was not distributed with this file
ms-pl               this license GOVERNS use of the accompanying software if you use the software
ncsa                to deal with the software without RESTRICTION including without limitation
ofl-1.1             neither the FONT software nor any of its individual components
postgresql          without fee and without a written agreement is HEREBY granted
proprietary         (UNAUTHORIZED|UNAUTHORISED) (copying|reproduction|use) ~ (strictly )?prohibited
proprietary         no part of this ~ may be (REPRODUCED|COPIED|TRANSMITTED)
python-2.0          this license agreement is between the PYTHON software foundation
sspl-1.0            you must make the SERVICE source code available via network download
unicode             obtaining a copy of the UNICODE data files and any associated documentation
unlicense           this is free and UNENCUMBERED software released into the public domain
w3c                 by OBTAINING ~ copying this work you the licensee agree
zlib                the origin of this software must not be MISREPRESENTED
"""

VERSIONS = r"""
afl-2.1             (ACADEMIC free license|AFL)#2 1
afl-3.0             (ACADEMIC free license|AFL)#3 0
agpl-1.0            AFFERO general public license#1( 0)?
agpl-3.0            (gnu )?AFFERO (general public license|gpl)#3( 0)?
agpl-3.0            AGPL#3( 0)?|AGPL3|AGPLV3
agpl-3.0            AFFERO general public license as published by ~ (either )?version 3
apache-1.0          APACHE (software )?license#1 0
apache-1.1          APACHE (software )?license#1 1
apache-2.0          APACHE (software )?license#2( 0)?
apache-2.0          APACHE#2( 0)? license|under (the )?APACHE#2 0
apache-2.0          APACHE org licenses license 2 0
apsl-2.0            (APPLE public source license|APSL)#2 0
artistic-1.0        ARTISTIC license#1( 0)?
artistic-2.0        ARTISTIC license#2( 0)?
blueoak-1.0.0       blue OAK model license#1 0 0
bsd-2-clause        BSD (2|two) clause( license)?|(2|two) clause BSD( license)?
bsd-2-clause        (simplified BSD|FREEBSD) license
bsd-3-clause        BSD (3|three) clause( license)?|(3|three) clause BSD( license)?
bsd-3-clause        (new|revised|modified) BSD license
bsd-4-clause        BSD (4|four) clause( license)?|(original|(4|four) clause) BSD license
bsl-1.0             BOOST software license#1 0
busl-1.1            (BUSINESS source license|BUSL)#1 1
cc-by-2.0           (CC by|CREATIVECOMMONS org licenses by|creative COMMONS attribution)#2 0
cc-by-2.5           (CC by|CREATIVECOMMONS org licenses by|creative COMMONS attribution)#2 5
cc-by-3.0           (CC by|CREATIVECOMMONS org licenses by|creative COMMONS attribution)#3 0
cc-by-4.0           (CC by|CREATIVECOMMONS org licenses by|creative COMMONS attribution)#4 0
cc-by-nc-3.0        ((CC|LICENSES) by nc|ATTRIBUTION non ?commercial)#3 0
cc-by-nc-4.0        ((CC|LICENSES) by nc|ATTRIBUTION non ?commercial)#4 0
cc-by-nc-nd-3.0     ((CC|LICENSES) by nc nd|ATTRIBUTION non ?commercial no ?derivs)#3 0
cc-by-nc-nd-4.0     ((CC|LICENSES) by nc nd|ATTRIBUTION non ?commercial no ?derivatives)#4 0
cc-by-nc-sa-3.0     ((CC|LICENSES) by nc sa|ATTRIBUTION non ?commercial share ?alike)#3 0
cc-by-nc-sa-4.0     ((CC|LICENSES) by nc sa|ATTRIBUTION non ?commercial share ?alike)#4 0
cc-by-nd-3.0        ((CC|LICENSES) by nd|ATTRIBUTION no ?derivs)#3 0
cc-by-nd-4.0        ((CC|LICENSES) by nd|ATTRIBUTION no ?derivatives)#4 0
cc-by-sa-2.0        ((CC|LICENSES) by sa|ATTRIBUTION share ?alike)#2 0
cc-by-sa-2.5        ((CC|LICENSES) by sa|ATTRIBUTION share ?alike)#2 5
cc-by-sa-3.0        ((CC|LICENSES) by sa|ATTRIBUTION share ?alike)#3 0
cc-by-sa-4.0        ((CC|LICENSES) by sa|ATTRIBUTION share ?alike)#4 0
cc0-1.0             (CC0|PUBLICDOMAIN zero|creative COMMONS zero)#1 0
cddl-1.0            (common development and DISTRIBUTION license|CDDL)#1 0
cddl-1.1            (common development and DISTRIBUTION license|CDDL)#1 1
cdla-permissive-2.0 (community data license agreement|cdla) PERMISSIVE#2 0
cdla-sharing-1.0    (community data license agreement|cdla) SHARING#1 0
cecill-2.1          CECILL( license)?#2 1
cpl-1.0             (COMMON public license|CPL)#1 0
ecl-2.0             EDUCATIONAL community license#2 0
elastic-2.0         ELASTIC license#2( 0)?|ELV2
epl-1.0             (ECLIPSE public license|EPL)#1 0
epl-2.0             (ECLIPSE public license|EPL)#2 0
etalab-2.0          (licence OUVERTE|ETALAB( open license)?)#2 0
eupl-1.1            (EUROPEAN union public license|EUPL)#1 1
eupl-1.2            (EUROPEAN union public license|EUPL)#1 2
gfdl-1.1            (gnu free DOCUMENTATION license|GFDL)#1 1
gfdl-1.2            (gnu free DOCUMENTATION license|GFDL)#1 2
gfdl-1.3            (gnu free DOCUMENTATION license|GFDL)#1 3
gpl-1.0             (gnu )?(GENERAL public license|GPL)#1( 0)?|GPLV1
gpl-2.0             (gnu )?(GENERAL public license|GPL)#2( 0)?|GPL2|GPLV2
gpl-2.0             version 2 of the GNU general public license
gpl-3.0             (gnu )?(GENERAL public license|GPL)#3( 0)?|GPL3|GPLV3
gpl-3.0             version 3 of the GNU general public license
gpl-3.0             GNU general public license as published by ~ (either )?version 3
lgpl-2.0            (gnu )?LIBRARY general public license#2( 0)?|LGPL#2 0
lgpl-2.1            (gnu )?(LESSER general public license|LGPL)#2 1|LGPLV2 1
lgpl-3.0            (gnu )?(LESSER general public license|LGPL)#3( 0)?|LGPL3|LGPLV3
lgpl-3.0            LESSER general public license as published by ~ (either )?version 3
lppl-1.3c           (LATEX project public license|LPPL)#1 3c?
mpl-1.0             (MOZILLA public license|MPL)#1 0
mpl-1.1             (MOZILLA public license|MPL)#1 1
mpl-2.0             (MOZILLA public license|MPL)#2( 0)?|MPL2|MPLV2
mulanpsl-2.0        MULAN (psl|permissive software license)#2|MULANPSL 2 0
odbl-1.0            (open DATABASE license|ODBL)#1 0
odc-by-1.0          (open data COMMONS attribution license|ODC by)#1 0
ofl-1.1             ((sil )?open FONT license|OFL)#1 1
ogl-uk-3.0          (open GOVERNMENT license|OGL)#3( 0)?
osl-3.0             (open SOFTWARE license|OSL)#3 0
php-3.01            PHP license#3 01
python-2.0          (PYTHON software foundation|PSF) license#2( 0)?
sspl-1.0            (SERVER side public license|SSPL)#1( 0)?
upl-1.0             (universal PERMISSIVE license|UPL)#1 0
zpl-2.1             (ZOPE public license|ZPL)#2 1
"""

NAMES = r"""
0bsd                0BSD|zero clause BSD( license)?|BSD zero clause
afl                 ACADEMIC free license
agpl                (gnu )?AFFERO (general public license|gpl)|AGPL
apache              APACHE (software )?license
artistic            (perl )?ARTISTIC license|same terms as PERL( 5)? itself
beerware            (BEERWARE|BEER ware) license
bsd                 BSD (style |like )?licensed?
bsl                 BOOST software license
busl                BUSINESS source license
cc                  creative COMMONS (license|lizenz)|(license|licencia) creative COMMONS
cc-by               creative COMMONS attribution
cc-by-nc            CC by nc|creative COMMONS attribution non ?commercial
cc-by-nc-nd         CC by nc nd|creative COMMONS attribution non ?commercial no ?deriv(ative)?s
cc-by-nc-sa         CC by nc sa|creative COMMONS attribution non ?commercial share ?alike
cc-by-nd            CC by nd|creative COMMONS attribution no ?deriv(ative)?s
cc-by-sa            CC by sa|creative COMMONS attribution share ?alike
cc0                 CC0|CC zero|creative COMMONS zero
cddl                common development and DISTRIBUTION license|CDDL
cecill              CECILL( [bc])? license|license CECILL
commons-clause      COMMONS clause license condition
epl                 ECLIPSE public license
eula                end user license AGREEMENT
eupl                EUROPEAN union public license|EUPL
gfdl                gnu free DOCUMENTATION license|GFDL|gnu FDL
gpl                 GNU general public license|GPL
isc                 ISC license
lgpl                (gnu )?(LESSER|LIBRARY) (gnu )?general public license|LGPL
lppl                LATEX project public license
mit                 MIT (style |x11 )?(licensed?|lizenz)|(licencia|under license) MIT
mit                 OPENSOURCE org licenses mit|EXPAT license
mit-0               MIT no attribution
mpl                 MOZILLA public license
ms-pl               MICROSOFT public license
ms-rl               MICROSOFT reciprocal license
ncsa                (university of illinois )?NCSA open source license
odbl                open DATABASE license|ODBL
ofl                 (sil )?open FONT license
ogl                 open GOVERNMENT license
openrail            (creativeml |bigscience )?(OPENRAIL|open RAIL m)
openssl             OPENSSL license
pddl                public domain DEDICATION and license|odc PDDL
polyform            POLYFORM (noncommercial|shield|strict|small business|perimeter) license
postgresql          POSTGRESQL license
proprietary         PROPRIETARY and confidential|confidential and PROPRIETARY
public-domain       (released|placed|dedicated|is) (in|into|to) the public DOMAIN
public-domain       public DOMAIN mark|GEMEINFREI|dans le DOMAINE public|de DOMINIO público
reserved            alle rechte VORBEHALTEN|alle rechten VOORBEHOUDEN
reserved            tous DROITS réservés|tutti i diritti RISERVATI
reserved            todos (los derechos|os direitos) RESERVADOS
ruby                RUBY license|same terms as RUBY
sleepycat           SLEEPYCAT (public )?license
sspl                SERVER side public license
unlicense           the UNLICENSE|UNLICENSE org
vim                 VIM license
w3c                 W3C software (and document )?(notice and )?license
wtfpl               WTFPL
x11                 X11 license
zlib                ZLIB( libpng)? license
"""

PHRASES = r"""
cc-by               CC by
gpl                 GENERAL public license
reserved            all rights RESERVED
"""
