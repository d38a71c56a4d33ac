"""Hand-written license signatures, ordered from strongest to weakest evidence.

Each line has a label, keywords (at least one must occur in the text), and a regular expression over lower-cased words
joined by single spaces. In a pattern, ``<2 1>`` matches "version 2.1" in its usual spellings, and ``~9`` matches
up to nine arbitrary words. "license" also matches "licence". The label ``-`` marks a false positive and suppresses
any matches inside it.
"""

# Phrases that resemble license wording but are not license grants.
FALSE_POSITIVE_PATTERNS = """
-  domain  (?:not|never|no longer) (?:yet )?(?:in|part of) the public domain
-  domain  public domain (?:name|names|registrar|suffix)
-  license  (?:driver s|drivers|driving|fishing|hunting|liquor|marriage|pilot s|poetic) license
-  artistic  (?:take|takes|taken|taking|took|with some|a bit of) artistic license
-  license  license plates?
-  licensed,released,available  not (?:licensed|released|available) under (?:the |an? )?(?:gnu )?[^ ]+(?: license)?
-  licensed  licensed under (?:the terms of )?(?:this|that|such|the same|another) license
-  governing  see the license for the specific language governing
-  cc  [0-9]{2,4} cc by
-  gpl  (?:carburant|bombola|impianto|voiture) (?:au |a )?gpl
"""

# Excerpts from license texts and their required notices.
LICENSE_TEXTS = """
mit  hereby  permission is hereby granted free of charge to any person obtaining a copy of this software
mit  substantial  this permission notice ~6 shall be included in all copies or substantial portions of the software
mit-0  attribution  mit no attribution ~30 permission is hereby granted free of charge ~6 copy of this software
x11  consortium  the name of the x consortium shall not be used in advertising
ncsa  hereby  permission is hereby granted free of charge ~16 to deal with the software without restriction
bsl-1  organization  permission is hereby granted free of charge to any person or organization obtaining a copy
bsl-1  processor  solely in the form of machine executable object code generated by a source language processor
isc  distribute  distribute this software for any purpose with or without fee is hereby granted provided that
0bsd  distribute  distribute this software for any purpose with or without fee is hereby granted the software is
bsd-2-clause  redistribution  (?:all rights reserved )?redistribution and use in source and binary forms
bsd-4-clause  advertising  (?:all rights reserved )?redistribution and use in ~90 all advertising ~70 or promote
bsd-3-clause  endorse  (?:all rights reserved )?redistribution and use in source ~120 to endorse or promote
apache-2  apache  licensed under the apache license <2>
apache-2  asf  licensed to the apache software foundation asf under one or more contributor license agreements
apache-2  january  apache license <2> january 2004
apache-2  reproduction  terms and conditions for use reproduction and distribution 1 definitions
apache-1.1  apache  the names ~6 apache software foundation must not be used to endorse
gpl-2  june  gnu general public license <2> june 1991
gpl-3  june  gnu general public license <3> 29 june 2007
gpl-1  foundation  gnu general public license as published by the free software foundation (?:either )?<1>
gpl-2  foundation  gnu general public license as published by the free software foundation (?:either )?<2>
gpl-3  foundation  gnu general public license as published by the free software foundation (?:either )?<3>
gpl-3  copyleft  the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2  foundation  gnu library general public license as published by the free software foundation (?:either )?<2>
lgpl-2  foundation  gnu lesser general public license as published by the free software foundation (?:either )?<2>
lgpl-2.1  foundation  gnu lesser general public license as published by the free software foundation (?:either )?<2 1>
lgpl-3  foundation  gnu lesser general public license as published by the free software foundation (?:either )?<3>
lgpl-3  incorporates  gnu lesser general public license incorporates the terms ~7 gnu general public license
agpl-3  affero  gnu affero general public license as published by the free software foundation (?:either )?<3>
agpl-3  affero  gnu affero general public license is a free copyleft license
gfdl  invariant  with no invariant sections no front cover texts and no back cover texts
classpath-exception  independent  give you permission to link this library with independent modules
gcc-exception  gcc  permissions described in the gcc runtime library exception
autoconf-exception  autoconf  as part of a program that contains a configuration script generated by autoconf
bison-exception  bison  you may create a larger work that contains part or all of the bison parser skeleton
fsfap  royalty  this file with or without modification are permitted in any medium without royalty
fsful  unlimited  the free software foundation gives unlimited permission to copy
fsfullr  unlimited  unlimited permission to copy and or distribute it with or without modifications as long as
latex2e  verbatim  permission is granted to make and distribute verbatim copies of this manual
mit-modern-variant  royalty  permission is hereby granted without written agreement and without license or royalty fees
dtoa  entire  without fee is hereby granted provided that this entire notice is included in all copies
tcl  authors  the authors hereby grant permission to use copy modify distribute and license this software
bitstream-vera  fonts  to any person obtaining a copy of the fonts accompanying this license
ijg  promise  in plain english 1 we don t promise that this software works
mpl-2  mozilla  this source code form is subject to the terms of the mozilla public license <2>
mpl-2  mpl  if a copy of the mpl was not distributed with this file
mpl-1.1  mozilla  the contents of this file are subject to the mozilla public license <1 1>
cddl  cddl  include this cddl header (?:notice )?in each file
epl-1  eclipse  made available under the terms of the eclipse public license <1>
epl-2  eclipse  made available under the terms of the eclipse public license <2>
unlicense  unencumbered  this is free and unencumbered software released into the public domain
unlicense  compile  anyone is free to copy modify publish use compile sell or distribute this software
zlib  misrepresented  the origin of this software must not be misrepresented
zlib  altered  altered source versions must be plainly marked as such
wtfpl  verbatim  copy and distribute verbatim or modified copies of this license document
beerware  beer  you think this stuff is worth it you can buy me a beer in return
json  evil  the software shall be used for good not evil
sqlite-blessing  blessing  in place of a legal notice here is a blessing
postgresql  fee  for any purpose without fee and without a written agreement is hereby granted
hpnd  supporting  that both that copyright notice and this permission notice appear in supporting documentation
openssl  openssl  this product includes software developed by the openssl project
openssl  cryptographic  this product includes cryptographic software written by
php  php  this product includes php software freely available from
psf-2  psf  this license agreement is between the python software foundation psf
perl  perl  under the same terms as (?:the )?perl (?:5 programming language system )?itself
ruby  ruby  under the same terms as ruby(?: itself)?
artistic-1  semblance  maintains some semblance of artistic control over the development of the package
artistic-2  establishes  this license establishes the terms under which a given free software package may be copied
public-domain  dedicate  dedicate any and all copyright interest in this [^ ]+ to the public domain
ofl  font  this font software is licensed under the sil open font license
ofl  font  with reserved font names?
ms-pl  governs  this license governs use of the accompanying software if you use the software you accept this license
lppl  lppl  this work has the lppl maintenance status
unicode  unicode  to any person obtaining a copy of the unicode data files
eupl  eupl  approved by the european commission subsequent versions of the eupl
cecill  cecill  governed by the cecill (?:[bc] )?license under french law
commons-clause  sell  the license does not grant to you the right to sell the software
elastic-2  hosted  you may not provide the software to third parties as a hosted or managed service
busl-1.1  anniversary  effective on the change date or the fourth anniversary of the first publicly available
cc0  neighboring  (?:waived|dedicated) all copyright and related ~1 neighboring rights(?: ~6 to the public domain)?
cc0  deed  the person who associated a work with this deed has dedicated the work to the public domain
cc-by  unrestricted  permits unrestricted use distribution and reproduction in any medium provided the original
cc-by-nc  reproduction  permits (?:unrestricted )?non ?commercial use distribution and reproduction in any medium
ogl  sector  contains public sector information licensed under the open government license
us-government-work  government  work of the (?:u s|us|united states) (?:federal )?government ~6 not subject to copyright
all-rights-reserved  reproduced  no part of this (?:book|publication|work|document|site) ~2 may be reproduced
all-rights-reserved  rewritten  may not be published broadcast rewritten or redistributed
proprietary  prohibited  unauthori[sz]ed (?:copying|use|reproduction|distribution) ~12 is strictly prohibited
proprietary  confidential  (?:confidential and proprietary|proprietary and confidential) information
"""

# Names, identifiers and URLs that identify a specific license.
EXACT_NAMES = """
mit  mit  mit (?:style |open source |software )?licensed?
mit  mit  licensed? (?:identifier |under |under the )?mit
mit  mit  (?:opensource org|choosealicense com|spdx org) licenses? mit
mit  mit  mit lizenz|licencia mit|licenza mit|licença mit
mit  expat  expat license
mit-0  mit  (?:license (?:identifier )?)?mit (?:0|no attribution)(?: license)?
x11  x11  (?:mit )?x11 license
apache-2  apache  apache (?:software |public )?license <2>
apache-2  apache  apache <2> licensed?
apache-2  apache  licensed? (?:identifier |under |under the )?apache <2>
apache-2  apache  apache org licenses license 2 0
apache-2  apache  apache lizenz <2>|(?:licencia|licenza|licença) apache <2>
apache-2  asl,alv2,apache2  asl 2 0|alv2|apache2 license
apache-1.1  apache  apache (?:software )?license <1 1>|license identifier apache 1 1
apache-1  apache  apache (?:software )?license <1>
llvm-exception  llvm  with llvm exceptions?
classpath-exception  classpath  classpath exception
0bsd  0bsd,bsd  0bsd|zero clause bsd(?: license)?|bsd zero clause(?: license)?
bsd-1-clause  bsd  bsd 1 clause
bsd-2-clause  bsd  bsd (?:2|two) clause|(?:2|two) clause bsd(?: license)?
bsd-2-clause  bsd,freebsd  (?:simplified bsd|freebsd) license
bsd-2-clause-patent  bsd  bsd 2 clause (?:plus )?patent
bsd-3-clause  bsd  bsd (?:3|three) clause|(?:3|three) clause bsd(?: license)?
bsd-3-clause  bsd  (?:new|modified|revised) bsd license
bsd-3-clause  eclipse  eclipse distribution license
bsd-3-clause-clear  bsd  bsd 3 clause clear|clear bsd license
bsd-4-clause  bsd  bsd (?:4|four) clause|(?:(?:4|four) clause|original) bsd license
isc  isc  isc licensed?|license (?:identifier )?isc
gpl-1  general  (?:gnu )?general public license <1>
gpl-2  general  (?:gnu )?general public license (?:gpl )?<2>
gpl-3  general  (?:gnu )?general public license (?:gpl )?<3>
gpl-1  gpl,gplv1  (?:gnu )?(?:gpl <1>|gplv1)
gpl-2  gpl,gpl2,gplv2  (?:gnu )?(?:gpl <2>|gplv?2)
gpl-3  gpl,gpl3,gplv3  (?:gnu )?(?:gpl <3>|gplv?3)
gpl-2  gnu  version 2 (?:or later )?of the gnu (?:general public license|gpl)
gpl-3  gnu  version 3 (?:or later )?of the gnu (?:general public license|gpl)
lgpl-2  library  (?:gnu )?library general public license(?: <2>)?
lgpl-2  lgpl,lgplv2  (?:gnu )?(?:lgpl <2>|lgplv2)
lgpl-2.1  lesser  (?:gnu )?lesser general public license (?:lgpl )?<2 1>
lgpl-2.1  lgpl,lgpl2,lgplv2  (?:gnu )?(?:lgpl <2 1>|lgplv?2 1)
lgpl-3  lesser  (?:gnu )?lesser general public license (?:lgpl )?<3>
lgpl-3  lgpl,lgpl3,lgplv3  (?:gnu )?(?:lgpl <3>|lgplv?3)
agpl-1  affero,agpl  (?:affero general public license|agpl) <1>
agpl-3  affero  (?:gnu )?affero (?:general public license|gpl) (?:agpl )?<3>
agpl-3  agpl,agpl3,agplv3  (?:gnu )?(?:agpl <3>|agplv?3)
gfdl-1.1  documentation,gfdl  (?:(?:gnu )?free documentation license|gfdl) <1 1>
gfdl-1.2  documentation,gfdl  (?:(?:gnu )?free documentation license|gfdl) <1 2>
gfdl-1.3  documentation,gfdl,fdl  (?:(?:gnu )?free documentation license|g?fdl) <1 3>
mpl-1  mozilla,mpl  (?:mozilla public license|mpl) <1 0>
mpl-1.1  mozilla,mpl  (?:mozilla public license|mpl) <1 1>
mpl-2  mozilla,mpl,mplv2  (?:mozilla public license|mpl) <2>|mplv2
epl-1  eclipse,epl  eclipse public license <1>|epl (?:1 0|v10)
epl-2  eclipse,epl  eclipse public license <2>|epl (?:2 0|v20)
cddl-1  cddl,distribution  (?:common development and distribution license|cddl) <1>
cddl-1.1  cddl,distribution  (?:common development and distribution license|cddl) <1 1>
eupl-1.1  eupl,european  (?:european union public license|eupl) <1 1>
eupl-1.2  eupl,european  (?:european union public license|eupl) <1 2>
artistic-1  artistic  artistic license <1>|artistic 1 0
artistic-2  artistic  artistic license <2>|artistic 2 0
afl-3  academic,afl  academic free license <3>|afl 3 0
osl-3  osl,software  open software license <3>|osl 3 0
ecl-2  educational,ecl  educational community license <2>|ecl 2 0
cpl-1  common,cpl  common public license <1>|cpl 1 0
cpal-1  attribution,cpal  common public attribution license|cpal 1 0
ipl-1  ibm  ibm public license
apsl  apple,apsl  apple public source license|apsl [12] [012]
npl  netscape  netscape public license
qpl  license,qpl  q public license|qpl 1 0
rpl  reciprocal  reciprocal public license
upl-1  permissive,upl  universal permissive license|upl 1 0
zpl  zope,zpl  zope public license|zpl 2 [01]
erlang-pl  erlang  erlang public license
bsl-1  boost,bsl  boost software license|bsl 1 0|boost org license 1 0 txt
busl-1.1  business,busl  business source license|busl 1 1
sspl-1  server,sspl  server side public license|sspl <1>
elastic-2  elastic,elv2  elastic license <2>|license identifier elastic 2 0|elv2
fsl-1.1  functional,fsl  functional source license|fsl 1 1
commons-clause  commons  commons clause
polyform-noncommercial  polyform  polyform non ?commercial
polyform-small-business  polyform  polyform small business
polyform-shield  polyform  polyform shield
prosperity  prosperity  prosperity public license
parity  parity  parity public license
hippocratic  hippocratic  hippocratic license
blueoak-1  oak,blueoak  blue oak model license|blueoak 1 0 0
mulan-psl  mulan,mulanpsl  mulan (?:psl|permissive software license)|mulanpsl
ms-pl  microsoft,ms  microsoft public license|license (?:identifier )?ms pl
ms-rl  microsoft,ms  microsoft reciprocal license|license (?:identifier )?ms rl
ncsa  ncsa  (?:university of illinois )?ncsa open source license
nasa-1.3  nasa  nasa open source agreement
psf-2  python,psf  python software foundation license|psf (?:license|2 0)
php  php  php license
ruby  ruby  ruby license
vim  vim  vim license
zlib  zlib  zlib (?:libpng )?license|license (?:identifier )?zlib
libpng  libpng,png  libpng license|png reference library license
openssl  openssl,ssleay  (?:openssl|ssleay) license
openldap  openldap  openldap public license
postgresql  postgresql  postgresql license
sleepycat  sleepycat  sleepycat (?:public )?license
unicode  unicode  unicode (?:inc )?license(?: agreement)?|unicode dfs 201[56]
w3c  w3c  w3c (?:software|document|software and document) (?:notice and )?license
lppl  latex,lppl  latex project public license|lppl
ofl  font,ofl  (?:sil )?open font license|ofl 1 [01]
ipa-font  ipa  ipa font license
ubuntu-font  ubuntu  ubuntu font license
cecill-2  cecill  cecill (?:license )?<2>
cecill-b  cecill  cecill b
cecill-c  cecill  cecill c
unlicense  unlicense  the unlicense|unlicense org|license (?:identifier )?unlicense
wtfpl  wtfpl,want  wtfpl|do what the [^ ]+ you want to public license
beerware  beer,beerware  beer ?ware license
cc0  cc0,cc  cc0|cc zero
cc0  creative  creative commons (?:zero|public domain dedication)
cc0  creativecommons  creativecommons org publicdomain zero
public-domain  creativecommons,domain  creativecommons org publicdomain mark|public domain mark
cc-by  cc  cc by (?:[1-4] [05]|license)|(?:under|under a|under the|license) cc by(?! (?:nc|nd|sa) )
cc-by-sa  cc  cc by sa
cc-by-nd  cc  cc by nd
cc-by-nc  cc  cc by nc
cc-by-nc-sa  cc  cc by nc sa
cc-by-nc-nd  cc  cc by nc nd
cc-by  creativecommons  creativecommons org licenses by
cc-by-sa  creativecommons  creativecommons org licenses by sa
cc-by-nd  creativecommons  creativecommons org licenses by nd
cc-by-nc  creativecommons  creativecommons org licenses by nc
cc-by-nc-sa  creativecommons  creativecommons org licenses by nc sa
cc-by-nc-nd  creativecommons  creativecommons org licenses by nc nd
cc-by  attribution  creative commons attribution|attribution [1-4] [05] (?:international|unported|generic)
cc-by-sa  attribution  (?:creative commons )?attribution share ?alike
cc-by-nd  attribution  (?:creative commons )?attribution no ?deriv(?:s|atives|ative works)
cc-by-nc  attribution  (?:creative commons )?attribution non ?commercial
cc-by-nc-sa  attribution  (?:creative commons )?attribution non ?commercial share ?alike
cc-by-nc-nd  attribution  (?:creative commons )?attribution non ?commercial no ?deriv(?:s|atives|ative works)
cc-by  namensnennung  commons (?:lizenz )?namensnennung
cc-by-sa  namensnennung  (?:commons (?:lizenz )?)?namensnennung weitergabe unter gleichen bedingungen
cc-by-nd  namensnennung  (?:commons (?:lizenz )?)?namensnennung keine bearbeitung(?:en)?
cc-by-nc  namensnennung  (?:commons (?:lizenz )?)?namensnennung nicht ?kommerziell
cc-by-nc-sa  namensnennung  (?:commons (?:lizenz )?)?namensnennung nicht ?kommerziell weitergabe unter gleichen
cc-by-nc-nd  namensnennung  (?:commons (?:lizenz )?)?namensnennung nicht ?kommerziell keine bearbeitung(?:en)?
cc-by-sa  partage  (?:creative commons )?(?:attribution|paternité) partage dans les mêmes conditions
cc-by-nd  modification  (?:creative commons )?(?:attribution|paternité) pas de modification
cc-by-nc  commerciale  (?:creative commons )?(?:attribution|paternité) pas d(?: |’)utilisation commerciale
cc-by  atribución,reconocimiento  commons (?:atribución|reconocimiento)
cc-by-sa  atribución,reconocimiento  (?:commons )?(?:atribución|reconocimiento) compartir ?igual
cc-by-nd  atribución,reconocimiento  (?:commons )?(?:atribución|reconocimiento) sin ?(?:obra ?derivada|derivadas)
cc-by-nc  atribución,reconocimiento  (?:commons )?(?:atribución|reconocimiento) no ?comercial
cc-by-nc-sa  atribución,reconocimiento  (?:commons )?(?:atribución|reconocimiento) no ?comercial compartir ?igual
odbl  odbl,database  odbl|open database license
odc-by  odc,commons  odc by|open data commons attribution license
pddl  dedication,pddl  public domain dedication and license|pddl 1 0
cdla-permissive  permissive  (?:cdla|community data license agreement) permissive
cdla-sharing  sharing  (?:cdla|community data license agreement) sharing
c-uda  computational  computational use of data agreement
ogl  government,ogl  open government license|ogl (?:uk|canada) [123] 0
open-parliament  parliament  open parliament license
etalab  ouverte,etalab  license ouverte|etalab 2 0
dl-de  datenlizenz,dl  datenlizenz deutschland|dl de (?:by|zero) 2 0
nlod  norwegian,nlod  norwegian license for open government data|nlod [12] 0
iodl  italian,iodl  italian open data license|iodl [12] 0
free-art  art  free art license|license art libre
open-publication  publication  open publication license
open-game  game  open game license
openrail  openrail,rail  openrail|open rail [msd]
"""

# License family names that do not specify a version or variant.
FAMILY_NAMES = """
apache  apache  apache (?:software )?licensed?
bsd  bsd  bsd (?:style |like |type )?licensed?
bsd  bsd  licensed? (?:under (?:the |a )?)?bsd
gpl  general  (?:gnu )?general public license
gpl  gpl  gnu gpl|gpl licensed?|(?:under|under the|license) gpl
gpl  gnu  gnu public license|gnu org (?:licenses|copyleft) gpl
gpl  gnu  license publique générale gnu|licencia pública general (?:de )?gnu
lgpl  lesser  (?:gnu )?lesser (?:general public license|gpl)
lgpl  lgpl  (?:gnu )?lgpl
agpl  affero  (?:gnu )?affero (?:general public license|gpl)
agpl  agpl  (?:gnu )?agpl
gfdl  documentation,gfdl  gnu free documentation license|gfdl
gfdl  gnu  gnu lizenz für freie dokumentation|license de documentation libre gnu
mpl  mozilla  mozilla public license
epl  eclipse  eclipse public license
cpl  common  common public license
cddl  cddl,distribution  common development and distribution license|cddl license
eupl  eupl,european  european union public license|eupl
artistic  artistic  (?:under the|perl) artistic license
afl  academic  academic free license
osl  software  open software license
ecl  educational  educational community license
elastic  elastic  elastic license
cecill  cecill  cecill
creative-commons  creative,creativecommons  creative commons|creativecommons org
public-domain  domain  (?:is|are|placed|released|dedicated) (?:hereby |now )?(?:in|into|to) the public domain
public-domain  domain  (?:put|puts|place|places|placed|release|released) ~5 (?:in|into) the public domain
public-domain  claimed  no copyright is claimed
public-domain  gemeinfrei,domaine,dominio  gemeinfrei|dans le domaine public|(?:de|en el) dominio público
all-rights-reserved  reserved  all rights (?:are )?reserved
all-rights-reserved  vorbehalten  alle rechte vorbehalten
all-rights-reserved  droits  tous droits r(?:é|e)serv(?:é|e)s
all-rights-reserved  reservados  todos los derechos reservados|reservados todos los derechos
all-rights-reserved  direitos  todos os direitos reservados
all-rights-reserved  riservati  tutti i diritti (?:sono )?riservati
all-rights-reserved  voorbehouden  alle rechten voorbehouden
all-rights-reserved  prawa  wszelkie prawa zastrzeżone
all-rights-reserved  защищены  (?:В|в)се права защищены
"""

# Phrases that indicate usage terms without naming a license.
HINTS = """
non-commercial  commercial,noncommercial  for (?:personal (?:and |or )?)?non ?commercial (?:use|purposes) only
non-commercial  commercial  not (?:be used )?for commercial (?:use|purposes)
non-commercial  personal  for (?:your )?personal use only
research-only  research,academic,educational  for (?:research|academic|educational) (?:use|purposes) only
no-redistribution  redistribute,redistributed  (?:do|may|must) not (?:redistribute|be redistributed)
no-text-mining  mining  text and data mining ~8 (?:reserved|prohibited|not permitted)
no-text-mining  train,training  (?:may|must|shall) not be used (?:to train|for training) ~4 (?:models?|systems?)
proprietary  eula,agreement  end user license agreement|eula
proprietary  proprietary  proprietary (?:license|and confidential)
permission-required  written  without (?:the )?(?:prior|express|prior express) written (?:permission|consent)
some-rights-reserved  reserved  some rights reserved
freeware  freeware  (?:is|as) freeware
shareware  shareware  (?:is|as) shareware
custom-grant  granted  (?:permission|license) to (?:use|copy|modify|(?:re)?distribute) ~20 is (?:hereby )?granted
custom-grant  granted  (?:permission is|rights are) (?:hereby )?granted ~8 to (?:use|copy|modify|(?:re)?distribute)
custom-grant  grant,grants  grants? ~8 (?:right|permission|license) to (?:use|copy|reproduce) ~2 (?:modify|distribute)
custom-grant  redistribution  redistribution ~9 (?:is|are) permitted
custom-grant  distributed,redistributed  (?:may|can) be (?:freely )?(?:used|copied|modified) ~4 (?:re)?distributed
custom-grant  distribute,redistribute  (?:may|can|free to) (?:freely )?(?:use|copy|modify) ~4 (?:re)?distribute
warranty-disclaimer  warranty,warranties  provided ~6 as is ~9 warrant(?:y|ies)
warranty-disclaimer  merchantability  implied warrant(?:y|ies) of merchantability
unknown-license  spdx  spdx license identifier [^ ]+
unknown-license  licensed  licensed under (?:the terms of )?(?:the |an? )?[^ ]+
unknown-license  license,copying  see (?:the )?(?:accompanying )?(?:file )?(?:license|copying) (?:file|txt|md|for)
copyright  copyright  copyright (?:c |© )?(?:19|20)[0-9]{2}
"""

# (table, match score) pairs. Earlier tables take priority over later ones.
SIGNATURE_TABLES = (
    (FALSE_POSITIVE_PATTERNS, 0.0),
    (LICENSE_TEXTS, 0.95),
    (EXACT_NAMES, 0.75),
    (FAMILY_NAMES, 0.55),
    (HINTS, 0.3),
)
