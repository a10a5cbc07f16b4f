"""Patterns for data, model, font and publisher licenses, and for non-English notices.

Each entry is a ``(label, required keywords, regex)`` tuple, in the format described in
:mod:`closebook.llm.license_rules`.
"""

# Excerpts unique to one license's text, which identify it even when the title is missing.
LICENSE_EXCERPTS = (
    (
        "apache-2",
        "sections distribution",
        "and distribution as defined by sections 1 through 9",
    ),
    (
        "apache-2",
        "appendix apache",
        "appendix how to apply the apache license to your work",
    ),
    (
        "gpl",
        "contrast guarantee",
        "by contrast the gnu general public licenses? (?:is|are) "
        "intended to guarantee",
    ),
    (
        "gpl-3",
        "copyleft kinds",
        "gnu general public license is a free copyleft license for "
        "software and other kinds",
    ),
    (
        "agpl-3",
        "cooperation network",
        "cooperation with the community in the case of network",
    ),
    (
        "lgpl-2.1",
        "designated specially",
        "applies to some specially designated software packages",
    ),
    (
        "lgpl-3",
        "supplemented",
        "supplemented by the additional permissions listed below",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "epl",
        "accompanying eclipse",
        "accompanying program is provided under the terms of this " "eclipse",
    ),
    ("artistic", "semblance", "maintains some semblance of artistic control"),
    ("ofl", "font bundled", "versions of the font software may be bundled"),
    ("openssl", "openssl", "includes software developed by the openssl project"),
    (
        "php",
        "php freely",
        "this product includes php (?:software )?freely available from",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    ("ncsa", "deal restriction", "to deal with the software without restriction"),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("fsful", "unlimited foundation", "foundation gives unlimited permission to copy"),
    (
        "hpnd",
        "suitability",
        "no representations about the suitability of this software for any",
    ),
    (
        "fair",
        "instrument",
        "usage of the works is permitted provided that this instrument",
    ),
    (
        "bsd-3-clause-clear",
        "patent",
        "no express or implied licenses to any party s patent",
    ),
    ("busl-1.1", "anniversary", "on the change date or the fourth anniversary"),
    ("elastic-2", "hosted managed", "to third parties as a hosted or managed service"),
    ("ogl", "sector licensed", "contains public sector information licensed"),
    ("lppl", "lppl", "this work has the lppl maintenance status"),
    (
        "cc-by",
        "unrestricted cited|credited",
        "permits unrestricted (?:re ?)?use distribution and "
        "reproduction in any medium provided (?:[^ ]+ ){1,9}(?:cited|credited)",
    ),
)

_SOFTWARE = (
    ("ms-pl", "microsoft", "microsoft public licen[sc]e"),
    ("ms-rl", "reciprocal", "microsoft reciprocal licen[sc]e"),
    ("apsl", "apple", "apple public source licen[sc]e"),
    ("ipl", "ibm", "ibm public licen[sc]e"),
    ("npl", "netscape", "netscape public licen[sc]e"),
    ("lpl", "lucent", "lucent public licen[sc]e"),
    ("rpl", "reciprocal", "reciprocal public licen[sc]e"),
    ("erlpl", "erlang", "erlang public licen[sc]e"),
    ("oldap", "openldap", "openldap public licen[sc]e"),
    ("cpal", "attribution common", "common public attribution licen[sc]e"),
    ("cpol", "project code", "code project open licen[sc]e"),
    ("ecl", "educational", "educational community licen[sc]e"),
    ("efl", "eiffel", "eiffel forum licen[sc]e"),
    ("nasa", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", "sleepycat (?:public )?licen[sc]e"),
    ("blueoak", "oak", "blue oak model licen[sc]e"),
    ("mulanpsl", "mulan", "mulan (?:psl|permissive software licen[sc]e)"),
    ("cal", "autonomy", "cryptographic autonomy licen[sc]e"),
    ("ftl", "freetype", "freetype (?:project )?licen[sc]e"),
    ("imagemagick", "imagemagick", "imagemagick licen[sc]e"),
    (
        "w3c",
        "w3c",
        "w3c (?:software (?:and document )?(?:notice and )?|document )licen[sc]e",
    ),
    ("wxwindows", "wxwindows", "wxwindows (?:library )?licen[sc]e"),
    ("tcl", "tcl", "tcl (?:tk )?licen[sc]e"),
    ("perl", "perl", "under the same terms as (?:the )?perl"),
    ("cern-ohl", "cern", "cern (?:ohl|open hardware licen[sc]e)"),
    ("shl", "solderpad", "solderpad hardware licen[sc]e"),
    ("tapr-ohl", "tapr", "tapr open hardware licen[sc]e"),
)

_SOURCE_AVAILABLE = (
    (
        "commons-clause",
        "clause",
        "commons clause (?:licen[sc]e )?(?:condition|restriction)",
    ),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-strict", "polyform", "polyform strict"),
    ("fsl", "functional", "functional source licen[sc]e"),
    ("fair-source", "fair source", "fair source licen[sc]e"),
    ("rsal", "redis", "redis source available licen[sc]e"),
    ("confluent-community", "confluent", "confluent community licen[sc]e"),
    ("prosperity", "prosperity", "prosperity public licen[sc]e"),
    ("parity", "parity", "parity public licen[sc]e"),
    ("sustainable-use", "sustainable", "sustainable use licen[sc]e"),
    ("hippocratic", "hippocratic", "hippocratic licen[sc]e"),
    ("anti-996", "996", "anti 996 licen[sc]e"),
)

_EXCEPTIONS = (
    ("classpath-exception", "classpath", "classpath exception"),
    ("llvm-exception", "llvm", "with llvm exceptions?"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("linux-syscall-note", "syscall", "linux syscall note"),
    ("foss-exception", "foss", "(?:universal foss|foss licen[sc]e) exception"),
    (
        "font-exception",
        "embed font",
        "embed this font or unaltered portions of this font",
    ),
)

_DATA_AND_FONTS = (
    ("odc-by", "attribution data", "open data commons attribution"),
    ("odc-by", "odc", "odc by"),
    ("dbcl", "database contents", "database contents licen[sc]e"),
    (
        "cdla-permissive",
        "permissive",
        "(?:cdla|community data license agreement) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:cdla|community data license agreement) sharing"),
    ("c-uda", "computational", "computational use of data agreement"),
    ("o-uda", "agreement data", "open use of data agreement"),
    ("ogl-canada", "canada", "open government licen[sc]e canada"),
    ("ogl-canada", "ouvert", "licence du gouvernement ouvert canada"),
    ("opl-uk", "parliament", "open parliament licen[sc]e"),
    (
        "etalab",
        "ouverte",
        "licence ouverte (?:open licen[sc]e|etalab|(?:version |v)?[12] 0)",
    ),
    ("dl-de-by", "datenlizenz", "datenlizenz deutschland (?:– )?namensnennung"),
    ("dl-de-zero", "datenlizenz", "datenlizenz deutschland (?:– )?zero"),
    ("nlod", "norwegian", "norwegian licen[sc]e for open government data"),
    ("iodl", "italian", "italian open data licen[sc]e"),
    ("kogl", "korea", "korea open government licen[sc]e"),
    ("godl-india", "india", "government open data licen[sc]e india"),
    (
        "physionet",
        "physionet",
        "physionet (?:credentialed|restricted) health data licen[sc]e",
    ),
    ("opl", "publication", "open publication licen[sc]e"),
    ("open-game", "game|gaming", "open gam(?:e|ing) licen[sc]e"),
    ("lal", "art free", "free art licen[sc]e"),
    ("lal", "libre art", "licence art libre"),
    ("ubuntu-font", "ubuntu", "ubuntu font licen[sc]e"),
    ("ipa", "ipa font", "ipa font licen[sc]e"),
    ("gust-font", "gust", "gust font licen[sc]e"),
    (
        "bitstream-vera",
        "bitstream",
        "bitstream vera (?:fonts? )?(?:licen[sc]e|copyright)",
    ),
    ("arphic", "arphic", "arphic public licen[sc]e"),
)

_MODELS = (
    ("openrail", "openrail|rail", "open ?rail (?:[mds] )?licen[sc]e"),
    ("rail", "responsible ai", "responsible ai licen[sc]e"),
    ("creativeml-openrail-m", "creativeml", "creativeml open ?rail m(?: licen[sc]e)?"),
    ("bigcode-openrail-m", "bigcode", "bigcode open ?rail m(?: licen[sc]e)?"),
    ("bigscience-rail", "bigscience", "bigscience (?:bloom )?rail"),
    ("llama", "llama", "llama (?:[0-9] ){0,2}community licen[sc]e"),
    ("gemma", "gemma", "gemma terms of use"),
    ("falcon", "falcon", "tii falcon (?:llm )?licen[sc]e"),
    ("tongyi-qianwen", "qianwen", "tongyi qianwen (?:research )?licen[sc]e"),
    ("nvidia-open-model", "nvidia", "nvidia open model licen[sc]e"),
    ("ai2-impact", "ai2", "ai2 impact licen[sc]e"),
)

_RIGHTS_RESERVATIONS = (
    ("no-data-mining", "mining", "including (?:those|rights) for text and data mining"),
    (
        "no-data-mining",
        "mining",
        "data mining (?:is|are) (?:prohibited|not permitted|reserved)",
    ),
    ("no-data-mining", "44b", "data mining (?:[^ ]+ ){1,5}44b urhg"),
    (
        "no-ai-training",
        "train|training used",
        "(?:may|must|shall) not be used (?:to train|for "
        "training) (?:any )?(?:generative )?(?:ai|artificial intelligence|machine learning)",
    ),
    (
        "no-ai-training",
        "training ai",
        "ai training is (?:strictly |expressly )?prohibited",
    ),
    (
        "no-scraping",
        "scraping",
        "scraping (?:[^ ]+ ){0,6}is (?:strictly |expressly )?prohibited",
    ),
    (
        "proprietary",
        "rewritten",
        "may not be published broadcast rewritten or redistributed",
    ),
    (
        "proprietary",
        "reproduction whole",
        "reproduction in whole or in part (?:[^ ]+ ){1,12}" "prohibited",
    ),
    ("proprietary", "sold licensed", "is licensed not sold"),
    (
        "proprietary",
        "nachdruck",
        "nachdruck (?:auch auszugsweise )?(?:verboten|nur mit)",
    ),
    ("proprietary", "interdite", "reproduction (?:[^ ]+ ){0,8}interdite"),
    ("proprietary", "prohibida", "prohibida (?:la|su) reproducci[oóÓ]n"),
    ("proprietary", "riproduzione", "riproduzione (?:riservata|vietata)"),
    ("by-permission", "reprinted", "reprinted (?:by|with) (?:kind )?permission"),
    ("crown-copyright", "crown", "crown copyright"),
    (
        "non-commercial",
        "personal",
        "for (?:your )?personal (?:and )?non ?commercial use",
    ),
    ("editorial-only", "editorial", "editorial use only"),
    ("evaluation-only", "evaluation", "for evaluation (?:purposes|use) only"),
    (
        "us-government-work",
        "copyright subject",
        "not subject to copyright (?:protection )?in the " "united states",
    ),
    (
        "no-known-copyright",
        "known restrictions",
        "no known (?:copyright restrictions|restrictions " "on publication)",
    ),
)

_TRANSLATIONS = (
    ("all-rights-reserved", "wszelkie", "wszelkie prawa zastrze[zżŻ]one"),
    ("all-rights-reserved", "vyhrazena", "v[sšŠ]echna pr[aáÁ]va vyhrazena"),
    ("all-rights-reserved", "fenntartva", "minden jog fenntartva"),
    ("all-rights-reserved", "drepturile", "toate drepturile (?:sunt )?rezervate"),
    ("all-rights-reserved", "rettigheder", "alle rettigheder forbehold(?:es|t)"),
    ("all-rights-reserved", "rettigheter", "alle rettigheter (?:forbeholdt|reservert)"),
    (
        "all-rights-reserved",
        "rättigheter",
        "alla rättigheter (?:förbehållna|reserverade)",
    ),
    ("all-rights-reserved", "oikeudet", "kaikki oikeudet pid[aäÄ]tet[aäÄ]{2}n"),
    ("all-rights-reserved", "saklıdır", "(?:tüm hakları|her hakkı) saklıdır"),
    ("all-rights-reserved", "dilindungi", "hak cipta dilindungi"),
    ("all-rights-reserved", "защищены", "[Вв]се права защищены"),
    ("all-rights-reserved", "захищені|захищено", "[ВвУу]сі права захищен[іо]"),
    ("public-domain", "pubblico", "(?:nel|di) pubblico dominio"),
    ("public-domain", "domein", "in het publieke? domein"),
    ("public-domain", "publicznej", "(?:w domenie|do domeny) publicznej"),
    ("gpl", "publique gnu", "licence publique g[eéÉ]n[eéÉ]rale (?:de )?gnu"),
    ("gpl", "licencia gnu", "licencia p[uúÚ]blica general (?:de )?gnu"),
    ("eupl", "publique", "licence publique de l[ ’]union europ[eéÉ]enne"),
    ("apache", "lizenz|licencia apache", "apache lizenz|licencia apache"),
    ("bsd", "lizenz|licencia bsd", "bsd lizenz|licencia bsd"),
)

LICENSE_NAMES = (
    *_SOFTWARE,
    *_SOURCE_AVAILABLE,
    *_EXCEPTIONS,
    *_DATA_AND_FONTS,
    *_MODELS,
    *_RIGHTS_RESERVATIONS,
    *_TRANSLATIONS,
)
