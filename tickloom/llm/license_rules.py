"""License detection rules, in ascending order of priority.

Each line contains a label, the keywords that must all be present for the rule to run, and a regular expression. The
expression matches whole words in normalized text: lowercased, with each run of punctuation and whitespace collapsed
to a single space. A placeholder such as ``<2 0|2>`` captures one of the listed versions, which is appended to the
label. Rules labeled ``-`` emit no detection and only suppress overlapping matches. Labels follow SPDX identifiers
where available.
"""

from enum import IntEnum


class Priority(IntEnum):
    """Rule categories, ordered by strength of evidence."""

    MENTION = 1
    NAME = 2
    VARIANT = 3
    WORDING = 4
    IDENTIFIER = 5
    DENIAL = 6


CONFIDENCE = {
    Priority.MENTION: 0.4,
    Priority.NAME: 0.7,
    Priority.VARIANT: 0.9,
    Priority.WORDING: 0.95,
    Priority.IDENTIFIER: 0.99,
    Priority.DENIAL: 0.0,
}

# Every occurrence of these four literal phrases is counted, regardless of overlapping matches.
BASE_RULES = """
gpl     gnu+license     gnu general public license
apache  apache+license  apache license
cc-by   cc+by           cc by
mit     mit+license     mit license
"""

RULES = {
    Priority.MENTION: r"""
all-rights-reserved  rights+reserved     all rights (?:are )?reserved
all-rights-reserved  rechte+vorbehalten  alle rechte (?:sind |bleiben )?vorbehalten
all-rights-reserved  tous+droits         tous droits (?:réservés|reserves)
all-rights-reserved  derechos+reservados todos los derechos (?:están )?reservados|reservados todos los derechos
all-rights-reserved  diritti+riservati   tutti i diritti (?:sono )?riservati
all-rights-reserved  direitos+reservados todos os direitos (?:são )?reservados
all-rights-reserved  voorbehouden        alle rechten (?:zijn )?voorbehouden
all-rights-reserved  wszelkie+prawa      wszelkie prawa (?:zastrzeżone|zastrzezone)
copyright            copyright           copyright (?:c |© )?(?:19|20)\d\d
copyright            ©                   © (?:19|20)\d\d
creative-commons     creative+commons    creative commons(?: licen[cs]e)?
creative-commons     some+reserved       some rights reserved
public-domain        public+domain       (?:released|placed|dedicated|is) (?:into|in|to) the public domain
public-domain        gemeinfrei          (?:ist|sind) gemeinfrei
public-domain        domaine+public      (?:dans le|relève du) domaine public
public-domain        dominio             (?:de|en el|al) dominio (?:público|publico)
gpl                  gpl                 (?:gnu|the|under) gpl|gpl licen[cs]ed?
lgpl                 lgpl                (?:gnu|the|under) lgpl|lgpl licen[cs]ed?
agpl                 agpl                (?:gnu|the|under) agpl|agpl licen[cs]ed?
gfdl                 gfdl                (?:gnu|the|under) gfdl
bsd                  bsd                 bsd (?:style |like |type )?licen[cs]ed?
mit                  mit+licensed        mit licensed|licensed under mit
apache               apache+licensed     apache licensed|licensed under apache
dual-license         dual                dual licen[cs]ed (?:under|as)
non-commercial       only                for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
research-only        only+research       for (?:academic )?research (?:use|purposes) only
personal-use         only+personal       for (?:your )?personal use only
eula                 user+agreement      end user licen[cs]e agreement
freeware             freeware            (?:is|released as|distributed as) freeware
shareware            shareware           (?:is|released as|distributed as) shareware
""",
    Priority.NAME: r"""
gpl           general+public     (?:gnu )?general public licen[cs]e
lgpl          general+public     (?:gnu )?(?:lesser|library) general public licen[cs]e
agpl          affero             (?:gnu )?affero (?:general public licen[cs]e|gpl)
gfdl          gnu+documentation  gnu free documentation licen[cs]e
apache        apache             apache (?:software licen[cs]e|licence)
mit           mit+licence        mit licence
mit           expat              (?:mit )?expat licen[cs]e
mit           mit+lizenz         (?:der|die) mit lizenz
mit           mit+licencia       licencia mit
x11           x11                (?:mit )?x11 licen[cs]e
isc           isc                isc licen[cs]ed?
mpl           mozilla            mozilla public licen[cs]e
npl           netscape           netscape public licen[cs]e
epl           eclipse            eclipse public licen[cs]e
edl           eclipse            eclipse distribution licen[cs]e
cpl           common+public      common public licen[cs]e
cpal          common+attribution common public attribution licen[cs]e
cddl          common+development common development and distribution licen[cs]e
eupl          european+union     european union public licen[cs]e
artistic      artistic           (?:perl |clarified )?artistic licen[cs]e
bsl           boost              boost software licen[cs]e
busl          business+source    business source licen[cs]e
sspl          server+side        server side public licen[cs]e
elastic       elastic            elastic licen[cs]e
zlib          zlib               zlib (?:libpng )?licen[cs]e
unlicense     unlicense          the unlicense
wtfpl         wtfpl              wtfpl(?: licen[cs]e)?
psf           python             python (?:software foundation )?licen[cs]e
php           php                php licen[cs]e
ruby          ruby               ruby (?:s )?licen[cs]e
postgresql    postgresql         postgresql licen[cs]e
openssl       openssl            openssl licen[cs]e
oldap         openldap           openldap public licen[cs]e
ncsa          ncsa               (?:university of illinois )?ncsa open source licen[cs]e
ofl           open+font          (?:sil )?open font licen[cs]e
lppl          latex              latex project public licen[cs]e
afl           academic+free      academic free licen[cs]e
osl           open+software      open software licen[cs]e
ecl           educational        educational community licen[cs]e
ms-pl         microsoft          microsoft public licen[cs]e
ms-rl         microsoft          microsoft reciprocal licen[cs]e
apsl          apple+source       apple public source licen[cs]e
ipl           ibm                ibm public licen[cs]e
spl           sun+public         sun public licen[cs]e
qpl           q+public           q public licen[cs]e
zpl           zope               zope public licen[cs]e
upl           permissive         universal permissive licen[cs]e
blueoak       blue+oak           blue oak model licen[cs]e
mulanpsl      mulan              mulan (?:permissive software licen[cs]e|psl)
cecill        cecill             licen[cs]e cecill|cecill (?:free software )?licen[cs]e
nasa          nasa               nasa open source agreement
w3c           w3c                w3c (?:software |document )(?:and document |notice and )?licen[cs]e
unicode       unicode            unicode (?:inc )?licen[cs]e(?: agreement)?
vim           vim                vim licen[cs]e
beerware      beer+ware          beer ware licen[cs]e
odbl          open+database      (?:open data commons )?open database licen[cs]e
odc-by        data+commons       open data commons attribution licen[cs]e
pddl          dedication         public domain dedication (?:and )?licen[cs]e
cdla          community+data     community data licen[cs]e agreement
ogl           open+government    open government licen[cs]e
etalab        ouverte            licence ouverte
dl-de         datenlizenz        datenlizenz deutschland
opubl         open+publication   open publication licen[cs]e
open-game     open+game          open game licen[cs]e
lal           art                free art licen[cs]e|licence art libre
openrail      openrail           (?:creativeml |bigscience )?openrail(?: m)?
cc0           cc0                cc0(?: 1 0)?(?: universal)?
cc0           zero               (?:creative commons|cc) zero
cc-pdm        domain+mark        public domain mark(?: 1 0)?
cc-by         attribution        creative commons attribution
cc-by         namensnennung      creative commons (?:lizenz )?namensnennung
cc-by         commons            creative commons (?:atribución|reconocimiento|paternité|attribuzione)
commons-clause commons+clause    commons clause(?: licen[cs]e condition)?
""",
    Priority.VARIANT: r"""
gpl           general+public     (?:gnu )?general public licen[cs]e (?:gpl )?<[123](?: 0)?>
gpl           gnu+general        <[123](?: 0)?> of the gnu general public licen[cs]e
gpl           gpl                (?:gnu )?gpl <[123](?: 0)?>
gpl-2.0       gplv2              (?:gnu )?gplv2
gpl-3.0       gplv3              (?:gnu )?gplv3
lgpl          general+public     (?:gnu )?(?:lesser|library) general public licen[cs]e (?:lgpl )?<2 [01]|3 0|[23]>
lgpl          lgpl               (?:gnu )?lgpl <2 [01]|3 0|[23]>
lgpl-2.1      lgplv2             (?:gnu )?lgplv2 1
lgpl-3.0      lgplv3             (?:gnu )?lgplv3
agpl          affero             (?:gnu )?affero (?:general public licen[cs]e|gpl) (?:agpl )?<[13](?: 0)?>
agpl          agpl               (?:gnu )?agpl <[13](?: 0)?>
agpl-3.0      agplv3             (?:gnu )?agplv3
gfdl          gnu+documentation  gnu free documentation licen[cs]e <1 [123]>
gfdl          gfdl               gfdl <1 [123]>
apache        apache             apache (?:software )?licen[cs]e <2 0|1 [01]|2>
apache        apache             apache <2 0|2> licen[cs]ed?
apache        apache+under       under (?:the )?apache <2 0|2>
mpl           mozilla            mozilla public licen[cs]e <2 0|1 [01]>
mpl           mpl                mpl <2 0|1 [01]>
epl           eclipse            eclipse public licen[cs]e <[12] 0>
epl           epl                epl <[12] 0>
cddl          cddl               (?:common development and distribution licen[cs]e )?cddl <1 [01]>
eupl          european+union     european union public licen[cs]e (?:eupl )?<1 [012]>
eupl          eupl               eupl <1 [012]>
artistic      artistic           artistic licen[cs]e <[12] 0>
bsl           boost              boost software licen[cs]e <1 0>
busl          business+source    business source licen[cs]e <1 1>
elastic       elastic            elastic licen[cs]e <2 0>
ofl           open+font          (?:sil )?open font licen[cs]e <1 [01]>
afl           academic+free      academic free licen[cs]e <1 [12]|2 [01]|3 0>
osl           open+software      open software licen[cs]e <[12] [01]|3 0>
odbl          odbl               (?:open database licen[cs]e )?odbl <1 0>
mit-0         mit+attribution    mit no attribution(?: licen[cs]e)?
0bsd          bsd+clause         (?:(?:zero|0) clause bsd|bsd (?:zero|0) clause)(?: licen[cs]e)?
bsd-2-clause  bsd+clause         (?:(?:two|2) clause bsd|bsd (?:two|2) clause)(?: licen[cs]e)?
bsd-2-clause  bsd+simplified     simplified bsd licen[cs]e
bsd-2-clause  freebsd            freebsd licen[cs]e
bsd-3-clause  bsd+clause         (?:(?:three|3) clause bsd|bsd (?:three|3) clause)(?: licen[cs]e)?
bsd-3-clause  bsd                (?:new|modified|revised) bsd licen[cs]e
bsd-4-clause  bsd+clause         (?:(?:four|4) clause bsd|bsd (?:four|4) clause)(?: licen[cs]e)?
bsd-4-clause  bsd                (?:original|old) bsd licen[cs]e
cecill-b      cecill+b           (?:licen[cs]e )?cecill b
cecill-c      cecill+c           (?:licen[cs]e )?cecill c
cdla-permissive  permissive      (?:cdla|community data licen[cs]e agreement) permissive(?: <[12] 0>)?
cdla-sharing  sharing            (?:cdla|community data licen[cs]e agreement) sharing(?: <1 0>)?
polyform-noncommercial polyform  polyform non ?commercial(?: licen[cs]e)?
polyform-small-business polyform polyform small business(?: licen[cs]e)?
cc-by         cc+by              cc by <[1-4] 0|2 5>
cc-by-sa      cc+sa              cc by sa(?: <[1-4] 0|2 5>)?
cc-by-nd      cc+nd              cc by nd(?: <[1-4] 0|2 5>)?
cc-by-nc      cc+nc              cc by nc(?: <[1-4] 0|2 5>)?
cc-by-nc-sa   cc+nc+sa           cc by nc sa(?: <[1-4] 0|2 5>)?
cc-by-nc-nd   cc+nc+nd           cc by nc nd(?: <[1-4] 0|2 5>)?
cc-by         attribution        creative commons attribution (?:licen[cs]e )?<[1-4] 0|2 5>
cc-by-sa      attribution        (?:creative commons )?attribution share ?alike(?: <[1-4] 0|2 5>)?
cc-by-nd      attribution        (?:creative commons )?attribution no ?deriv(?:s|atives)(?: <[1-4] 0|2 5>)?
cc-by-nc      attribution        (?:creative commons )?attribution non ?commercial(?: <[1-4] 0|2 5>)?
cc-by-nc-sa   attribution        (?:creative commons )?attribution non ?commercial share ?alike(?: <[1-4] 0|2 5>)?
cc-by-nc-nd   attribution        (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives)(?: <[1-4] 0>)?
classpath-exception  classpath   (?:gnu )?classpath exception
llvm-exception       llvm        with llvm exceptions?
gcc-exception        gcc         gcc runtime library exception
""",
    Priority.WORDING: r"""
mit           hereby+charge      permission is hereby granted free of charge to any person obtaining a copy
mit           permission+notice  this permission notice shall be included in all copies or substantial portions
isc           permission+fee     permission to use copy modify and (?:or )?distribute (?:[a-z]+ ){5}with or without fee
hpnd          documentation+fee  and its documentation for any purpose and without fee is hereby granted
bsd           redistribution     redistribution and use in source and binary forms with or without modification
bsd-3-clause  neither+endorse    neither the name of (?:[^ ]+ ){1,16}may be used to endorse or promote products
bsd-4-clause  advertising        all advertising materials mentioning features or use of this software must display
apache-2.0    compliance         you may not use this file except in compliance with the license
apache-2.0    apache+asf         licensed to the apache software foundation asf under one or more contributor
gpl           gnu+foundation     gnu general public license as published by the free software foundation either <[123]>
lgpl          lesser+published   lesser general public license as published by (?:[a-z]+ ){4}either <2 1|[23]>
agpl          affero+published   affero general public license as published by (?:[a-z]+ ){4}either <3>
gfdl          invariant          with no invariant sections (?:with )?no front cover texts
fsfap         royalty            are permitted in any medium without royalty provided the copyright notice
mpl-2.0       mpl+distributed    if a copy of the mpl was not distributed with this file
zlib          misrepresented     the origin of this software must not be misrepresented
bsl-1.0       organization       free of charge to any person or organization obtaining a copy of the software
unlicense     unencumbered       this is free and unencumbered software released into the public domain
cc0           waived             has waived all copyright and related or neighbou?ring rights
beerware      beer               you can buy me a beer in return
json          good+evil          the software shall be used for good not evil
blessing      blessing           in place of a legal notice here is a blessing
artistic      perl+itself        under the same terms as perl (?:5 )?itself
postgresql    written+agreement  for any purpose without fee and without a written agreement is hereby granted
ofl           font+sold          neither the font software nor any of its individual components (?:[a-z]+ ){0,8}sold
cc-by         unrestricted       permits unrestricted use distribution and reproduction in any medium
us-government government         (?:is )?a work of the (?:united states|u s|us) (?:federal )?government
proprietary   confidential       proprietary and confidential|confidential and proprietary
proprietary   prohibited         unauthori[sz]ed (?:copying|reproduction|distribution) (?:[a-z]+ ){0,12}prohibited
proprietary   part+reproduced    no part of this (?:[a-z]+ ){1,3}may be reproduced
proprietary   rewritten          may not be published broadcast rewritten or redistributed
no-ai-training  may+not+used     may not be used (?:to train|for training) (?:any )?(?:ai|machine learning|language)
no-ai-training  mining           including (?:those )?for text and data mining(?: and)? (?:ai )?training
""",
    Priority.IDENTIFIER: r"""
mit           spdx+mit           spdx license identifier mit
mit-0         spdx+mit           spdx license identifier mit 0
isc           spdx+isc           spdx license identifier isc
apache        spdx+apache        spdx license identifier apache <2 0|1 [01]>
gpl           spdx+gpl           spdx license identifier gpl <[123] 0>
lgpl          spdx+lgpl          spdx license identifier lgpl <2 [01]|3 0>
agpl          spdx+agpl          spdx license identifier agpl <[13] 0>
mpl           spdx+mpl           spdx license identifier mpl <2 0|1 [01]>
epl           spdx+epl           spdx license identifier epl <[12] 0>
bsl           spdx+bsl           spdx license identifier bsl <1 0>
bsd-2-clause  spdx+bsd           spdx license identifier bsd 2 clause
bsd-3-clause  spdx+bsd           spdx license identifier bsd 3 clause
0bsd          spdx+0bsd          spdx license identifier 0bsd
zlib          spdx+zlib          spdx license identifier zlib
unlicense     spdx+unlicense     spdx license identifier unlicense
apache        apache+org         apache org licenses license <2 0|1 [01]>
gpl           gnu+org            gnu org (?:licenses (?:old licenses )?|copyleft )gpl(?: <[123] 0>)?
lgpl          gnu+org            gnu org licenses (?:old licenses )?lgpl(?: <2 [01]|3 0>)?
agpl          gnu+org            gnu org licenses agpl(?: <3 0>)?
gfdl          gnu+org            gnu org (?:licenses|copyleft) fdl(?: <1 [123]>)?
mit           opensource+mit     opensource org licenses? mit(?: license)?
isc           opensource+isc     opensource org licenses? isc
bsd-2-clause  opensource+bsd     opensource org licenses? bsd 2 clause
bsd-3-clause  opensource+bsd     opensource org licenses? bsd 3 clause
mpl           mozilla+org        mozilla org (?:en us )?mpl(?: <2 0|1 1>)?
epl           eclipse+org        eclipse org legal epl(?: <2 0>)?
bsl           boost+org          boost org license <1 0>
ofl           sil+org            scripts sil org ofl
unlicense     unlicense+org      unlicense org
odbl          opendatacommons    opendatacommons org licenses odbl(?: <1 0>)?
odc-by        opendatacommons    opendatacommons org licenses by(?: <1 0>)?
pddl          opendatacommons    opendatacommons org licenses pddl(?: <1 0>)?
cc0           creativecommons    creativecommons org publicdomain zero
cc-pdm        creativecommons    creativecommons org publicdomain mark
cc-by         creativecommons    creativecommons org licenses by <[1-4] 0|2 5>
cc-by-sa      creativecommons    creativecommons org licenses by sa <[1-4] 0|2 5>
cc-by-nd      creativecommons    creativecommons org licenses by nd <[1-4] 0|2 5>
cc-by-nc      creativecommons    creativecommons org licenses by nc <[1-4] 0|2 5>
cc-by-nc-sa   creativecommons    creativecommons org licenses by nc sa <[1-4] 0|2 5>
cc-by-nc-nd   creativecommons    creativecommons org licenses by nc nd <[1-4] 0|2 5>
""",
    Priority.DENIAL: r"""
-  not+under          not (?:licen[cs]ed|released|available|distributed) under (?:the terms of )?(?:the |an? )?[a-z0-9]+
-  longer+under       no longer (?:licen[cs]ed|released|available|distributed) under (?:the |an? )?[a-z0-9]+
-  not+covered        not covered by (?:the |an? )?[a-z0-9]+
-  incompatible       incompatible with (?:the )?[a-z0-9]+
-  not+public+domain  not (?:been )?(?:released|placed|dedicated) (?:into|in|to) the public domain
-  cc+by              cc by (?:mistake|accident|e ?mail|fax|default)
""",
}
