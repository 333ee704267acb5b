"""Signatures of licences: how their texts, identifiers, notices and names read.

Each line below a label is one rule: priority, gate words and a regular expression.
Expressions match whole words in lower case without punctuation, "licence" spelt
"license". Every match of a rule contains one of its gate words. VERSION stands for an
optional version number. Priorities: 40 for sentences of the licence itself, 35 for
identifiers, 30 for notices that apply a licence, 20 for its name, 10 for mere hints.
"""

VERSION = r"(?: version| v)?(?: v?\d+(?: \d+)*)?"

SIGNATURES = r"""
[mit]
40 permission  permission is hereby granted free of charge to any person obtaining a copy
40 merchantability  the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability
40 substantial  the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
35 identifier  license identifier mit
30 under  under (?:the )?(?:terms of (?:the )?)?(?:mit|expat|x11|mit x11)(?: style)? license
20 license  (?:mit|expat|x11|mit x11)(?: style)? license
20 licensed  mit licensed
10 license  license mit
[mit-0]
35 0  mit 0(?: license)?
20 attribution  mit no attribution(?: license)?
[apache]
40 apache  licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
40 irrevocable  each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
40 basis  distributed on an as is basis without warranties or conditions of any kind either express or implied
40 apache  this product includes software developed by the apache (?:group|software foundation)
35 apache  apache (?:1 0|1 1|2 0|v2|2)
35 apache2,asl2  (?:apache2|asl2)(?: 0)?
30 apache  under (?:the )?(?:terms of (?:the )?)?apache(?: software)?(?: public)? licenseVERSION
20 apache  apache(?: software)?(?: public)? licenseVERSION
20 apache  apache licensed
[bsd-2-clause]
35 bsd  bsd 2 clause(?: license)?
20 bsd  (?:2|two) clause bsd(?: license)?
20 bsd  simplified bsd(?: license)?
20 freebsd  freebsd license
[bsd-3-clause]
40 endorse  neither the name of (?:\w+ ){1,12}?nor the names of (?:its|any|the) (?:\w+ ){0,3}?may be used to endorse or promote products
35 bsd  bsd 3 clause(?: clear)?(?: license)?
20 bsd  (?:3|three) clause bsd(?: license)?
20 bsd  (?:new|modified|revised) bsd(?: license)?
[bsd-4-clause]
40 advertising  all advertising materials mentioning features or use of this software must display the following acknowledge?ment
35 bsd  bsd 4 clause(?: uc)?(?: license)?
20 bsd  (?:(?:4|four) clause|original) bsd(?: license)?
[bsd-0-clause]
35 0bsd  0bsd
20 bsd  (?:zero clause bsd|bsd zero clause)(?: license)?
[bsd]
40 redistribution  redistribution and use in source and binary forms with or without modification are permitted
40 redistributions  redistributions (?:of source code|in binary form) must (?:retain|reproduce) the above copyright notice
30 bsd  under (?:the |a )?(?:terms of (?:the )?)?bsd(?: style)? license
20 bsd  bsd(?: style)? license
20 bsd  bsd licensed
[isc]
40 permission  permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted
35 identifier  license identifier isc
20 isc  isc license
20 isc  isc licensed
[gpl]
40 redistribute  free software you can redistribute it and or modify it under the terms of the gnu general public license
40 gnu  you should have received a copy of the gnu general public license
40 copyleft  the gnu general public license is a free copyleft license for software and other kinds of works
40 freedom  the gnu general public license is intended to guarantee your freedom to share and change
35 gpl  (?:gnu )?gpl v?[123](?: 0)?(?: (?:only|or later))?
35 gplv1,gplv2,gplv3,gpl1,gpl2,gpl3  (?:gnu )?gplv?[123](?: 0)?(?: (?:only|or later))?
30 general  under (?:the )?(?:terms of (?:the )?)?(?:gnu )?general public licenseVERSION(?: or (?:any )?later)?
30 gpl  under (?:the )?(?:terms of (?:the )?)?(?:gnu )?gpl
20 general  (?:gnu )?general public licenseVERSION(?: or (?:any )?later)?
20 gpl  (?:gnu )?gpl licensed?
10 gpl  (?:gnu )?gpl
[lgpl]
40 lesser,library  free software you can redistribute it and or modify it under the terms of the gnu (?:lesser|library) general public license
40 lesser,library  you should have received a copy of the gnu (?:lesser|library) general public license
35 lgpl  (?:gnu )?lgpl v?[23](?: [01])?(?: (?:only|or later))?
35 lgplv2,lgplv3,lgpl2,lgpl3  (?:gnu )?lgplv?[23](?: [01])?(?: (?:only|or later))?
30 lesser,library  under (?:the )?(?:terms of (?:the )?)?(?:gnu )?(?:lesser|library) general public licenseVERSION
20 lesser,library  (?:gnu )?(?:lesser|library) general public licenseVERSION
20 lesser  (?:gnu )?lesser gplVERSION
10 lgpl  (?:gnu )?lgpl
[agpl]
40 affero  free software you can redistribute it and or modify it under the terms of the gnu affero general public license
40 affero  you should have received a copy of the gnu affero general public license
40 remotely  your modified version must prominently offer all users interacting with it remotely through a computer network
35 agpl  (?:gnu )?agpl v?[13](?: 0)?(?: (?:only|or later))?
35 agplv3,agpl3  (?:gnu )?agplv?3(?: 0)?(?: (?:only|or later))?
30 affero  under (?:the )?(?:terms of (?:the )?)?(?:gnu )?affero general public licenseVERSION
20 affero  (?:gnu )?affero (?:general public license|gpl)VERSION
10 agpl  (?:gnu )?agpl
[gfdl]
40 invariant  permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license (?:\w+ ){0,20}?invariant
30 documentation  under the terms of the gnu free documentation licenseVERSION
20 documentation  (?:gnu )?free documentation licenseVERSION
10 gfdl  (?:gnu )?gfdlVERSION
[mpl]
40 mozilla  this source code form is subject to the terms of the mozilla public license v 2 0
40 mozilla  the contents of this file are subject to the mozilla public license
40 incompatible  incompatible with secondary licenses as defined by the mozilla public license
35 mpl  mpl v?(?:1 0|1 1|2 0|2)
20 mozilla  mozilla public licenseVERSION
20 mpl  mpl licensed?
[epl]
40 eclipse  this program and the accompanying materials are made available under the terms of the eclipse public license
35 epl  epl v?[12](?: 0)?
20 eclipse  eclipse public licenseVERSION
[edl]
20 eclipse  eclipse distribution licenseVERSION
[cddl]
40 cddl  the contents of this file are subject to the terms of (?:\w+ ){0,12}?cddl
35 cddl  cddl 1 [01]
20 common  common development and distribution licenseVERSION
10 cddl  cddl
[cpl]
40 agreement  the accompanying program is provided under the terms of this common public license agreement
35 cpl  cpl 1 0
20 common  common public licenseVERSION
[eupl]
40 eupl  licensed under the eupl
20 european  european union public licenseVERSION
10 eupl  euplVERSION
[osl]
40 open  licensed under the open software license version
35 osl  osl [123] [01]
20 open  open software licenseVERSION
[afl]
40 academic  licensed under the academic free license version
35 afl  afl [123] [012]
20 academic  academic free licenseVERSION
[artistic]
40 artistic  the copyright holder maintains some semblance of artistic control over the development of the package
30 perl  under the same terms as perl itself
35 artistic  artistic [12] 0(?: perl)?
20 artistic  (?:perl )?artistic licenseVERSION
[ms-pl]
35 pl  ms pl
20 microsoft  microsoft public license
[ms-rl]
35 rl  ms rl
20 microsoft  microsoft reciprocal license
[boost]
40 execute  permission is hereby granted free of charge to any person or organization obtaining a copy of the software (?:\w+ ){0,12}?to use reproduce display distribute execute
35 bsl  bsl 1 0
20 boost  boost software licenseVERSION
10 boost  boost license
[zlib]
40 misrepresented  the origin of this software must not be misrepresented you must not claim that you wrote the original software
40 altered  altered source versions must be plainly marked as such and must not be misrepresented as being the original software
20 zlib  zlib(?: libpng)?(?: style)? license
[libpng]
40 png  the png reference library is supplied as is
20 libpng  libpng license(?: version 2)?
[openssl]
40 openssl  this product includes software developed by the openssl project
20 openssl  openssl license
[psf]
40 python  psf is making python available to licensee on an as is basis
35 psf  psf 2 0
20 python  python(?: software foundation)? licenseVERSION
20 psf  psf license
[php]
40 php  this product includes php software freely available from
20 php  php licenseVERSION
[ruby]
20 ruby  ruby license
30 ruby  under the same terms as ruby(?: itself)?
[postgresql]
40 documentation  permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
20 postgresql  postgresql license
[unlicense]
40 unencumbered  this is free and unencumbered software released into the public domain
40 compile  anyone is free to copy modify publish use compile sell or distribute this software
20 unlicense  (?:the )?unlicense
[wtfpl]
40 fuck  you just do what the fuck you want to
20 fuck  do what the fuck you want to public license
10 wtfpl  wtfplVERSION
[beerware]
40 beer  if we meet some day and you think this stuff is worth it you can buy me a beer
20 beerware  beerware(?: license)?
20 beer  beer ware license
[ofl]
40 font  this font software is licensed under the sil open font license version 1 1
40 font  the font software may be sold as part of a larger software package but no copy of one or more of the font software typefaces may be sold by itself
35 ofl  ofl 1 [01](?: (?:no )?rfn)?
20 font  (?:sil )?open font licenseVERSION
[odbl]
30 database  made available under the open database license
35 odbl  odbl 1 0
20 database  (?:odc )?open database licenseVERSION
10 odbl  (?:odc )?odbl
[odc-by]
30 attribution  made available under the open data commons attribution license
35 odc  odc by(?: 1 0)?
20 commons  open data commons attribution licenseVERSION
[pddl]
30 dedication  made available under the public domain dedication and license
35 pddl  pddl(?: 1 0)?
20 dedication  public domain dedication and licenseVERSION
[lppl]
40 latex  this work may be distributed and or modified under the conditions of the latex project public license
35 lppl  lppl 1 [0123]c?
20 latex  latex project public licenseVERSION
[ncsa]
35 identifier  license identifier ncsa
20 ncsa  (?:university of illinois )?ncsa open source license
[w3c]
40 w3c  this work is being provided by the copyright holders under the following license (?:\w+ ){0,12}?w3c
20 w3c  w3c(?: software)?(?: notice)?(?: and)?(?: document)? license
[upl]
35 upl  upl 1 0
20 permissive  universal permissive licenseVERSION
[busl]
40 licensor  the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
35 busl  busl 1 1
20 business  business source licenseVERSION
[sspl]
40 service  if you make the functionality of the program or a modified version available to third parties as a service
35 sspl  sspl(?: 1 0)?
20 server  server side public licenseVERSION
[elastic]
40 hosted  you may not provide the software to third parties as a hosted or managed service
20 elastic  elastic licenseVERSION
[openrail]
40 bigscience,creativeml,bigcode  (?:bigscience|creativeml|bigcode) open ?rail(?: m)?(?: license)?
20 openrail  openrail(?: m)?(?: license)?
20 rail  open rail(?: m)?(?: license)?
[llama]
40 llama  llama(?: \d)* is licensed under the llama(?: \d)* community license
20 llama  llama(?: \d)* community license(?: agreement)?
[cecill]
40 cecill  governed by the cecill(?: [bc])? license under french law
20 cecill  cecill(?: [bc])?(?: free software)?(?: license)?VERSION
[mulan]
40 mulan  licensed under mulan (?:psl|publ) v\d
20 mulan  mulan (?:permissive software|public) licenseVERSION
[cc0]
40 waives  affirmer hereby overtly fully permanently irrevocably and unconditionally waives
35 cc0  cc0(?: 1 0)?(?: universal)?
20 zero  (?:cc|creative commons) zeroVERSION
[cc-by-nc-nd]
35 cc  cc by nc nd(?: \d 0)?
20 attribution  (?:cc |creative commons )?attribution non ?commercial no ?deriv\w*VERSION
[cc-by-nc-sa]
35 cc  cc by nc sa(?: \d 0)?
20 attribution  (?:cc |creative commons )?attribution non ?commercial share ?alikeVERSION
[cc-by-nc]
35 cc  cc by nc(?: \d 0)?
20 attribution  (?:cc |creative commons )?attribution non ?commercialVERSION
[cc-by-nd]
35 cc  cc by nd(?: \d 0)?
20 attribution  (?:cc |creative commons )attribution no ?deriv\w*VERSION
[cc-by-sa]
35 cc  cc by sa(?: \d 0)?
20 attribution  (?:cc |creative commons )?attribution share ?alikeVERSION
[cc-by]
35 cc  cc by(?: \d 0)?
20 attribution  (?:cc|creative commons) attributionVERSION(?: international| unported| generic)?(?: license)?
[creative-commons]
30 creative  under a creative commons license
10 creative  creative commons license
[public-domain]
30 dedicated,released,placed  (?:dedicated|released|placed) (?:in|into|to) the public domain
20 domain  (?:is|are|now|work) in the public domain
10 domain  public domain
[no-redistribution]
30 reproduced,copied,distributed,republished  (?:may|must) not be (?:reproduced|copied|distributed|republished)(?: \w+){0,12}? without(?: \w+){0,4}? (?:permission|consent)
30 part  no part of this \w+ may be (?:reproduced|copied|distributed|stored)
20 redistribution  redistribution is (?:prohibited|not permitted|forbidden)
[proprietary]
30 confidential  (?:proprietary and confidential|confidential and proprietary)
20 unauthorized,unauthorised  unauthori[sz]ed (?:copying|use|reproduction)(?: \w+){0,8}? is strictly prohibited
[reserved]
20 rights  all rights reserved
[copyright]
10 copyright  copyright (?:c )?(?:\d{4}(?: \d{4})?|by)
10 copyrighted  copyrighted (?:material|work)s?
"""
