"""Names and published wordings of common licences."""

from __future__ import annotations

import re

_VERSION = r"(?:[ -](?:version|ver|v))?[ -]?v?(\d+(?:\.\d+)*)"
_GPL_VERSION = rf"(?:(?: licen[sc]e)?(?: as published by the free software foundation)?(?: either)?{_VERSION})?"
_CC_PARTS = r"((?:[ -](?:non-?commercial|share-?alike|no-?deriv(?:ative)?s|non commercial|share alike|no derivatives))*)"

#: Identifiers and the names they stand for, as words with single spaces. Groups hold the version or the variant.
NAMES = tuple((name, re.compile(pattern)) for name, pattern in (
    ("MIT", r"\bMIT\b(?i:[ -]li[cz]en[csz]\w*)?|\b(?i:(?:mit|expat)[ -]licen[sc]ed?)\b"),
    ("Apache", rf"(?i:\bapache(?: software)?(?:[ -]li[cz]en[csz]\w*)?(?:{_VERSION})?)"),
    ("AGPL", rf"(?i:\b(?:version (?P<v>\d[\d.]*) of the )?(?:gnu )?(?:affero general public licen[sc]e|agpl){_GPL_VERSION})"),
    ("LGPL", rf"(?i:\b(?:version (?P<v>\d[\d.]*) of the )?(?:gnu )?(?:(?:lesser|library) general public licen[sc]e|lgpl){_GPL_VERSION})"),
    ("GPL", rf"(?i:\b(?:version (?P<v>\d[\d.]*) of the )?(?:gnu )?(?:(?<!affero )(?<!lesser )(?<!library )general public licen[sc]e|\bgpl){_GPL_VERSION})"),
    ("GFDL", rf"(?i:\b(?:gnu free documentation licen[sc]e|gfdl)(?:{_VERSION})?)"),
    ("MPL", rf"(?i:\b(?:mozilla public licen[sc]e|mpl)(?:{_VERSION})?)"),
    ("EPL", rf"(?i:\b(?:eclipse public licen[sc]e|epl)(?:{_VERSION})?)"),
    ("BSD", r"(?i:\b(?:(\d|two|three|four)[ -]clause )?bsd\b(?:[ -](\d|two|three|four)[ -]clause)?(?:[ -]style)?(?:[ -]li[cz]en[csz]\w*)?)"),
    ("ISC", r"(?i:\bisc[ -]li[cz]en[csz]\w*)|\bISC\b"),
    ("CC0-1.0", r"(?i:\bcc0(?:[ -]1\.0)?|\bcreative commons(?: cc0| zero)\b)"),
    ("CC-BY", rf"(?i:\bcc[ -]by((?:[ -](?:nc|sa|nd))*){_VERSION}|\bcreative commons attribution{_CC_PARTS}{_VERSION}"
              r"|\bcreativecommons\.org licenses by((?:-(?:nc|sa|nd))*) (\d\.\d))"),
    ("Unlicense", r"(?i:\bunlicense\b)"),
    ("BSL-1.0", r"(?i:\bboost software licen[sc]e\b)"),
    ("Zlib", r"(?i:\bzlib licen[sc]e\b)"),
    ("OFL-1.1", r"(?i:\bsil open font licen[sc]e\b)"),
    ("ODbL-1.0", r"(?i:\bopen (?:data commons open )?database licen[sc]e\b|\bodbl\b)"),
    ("public-domain", r"(?i:\b(?:released|placed|dedicated|donated)(?: \S+)? (?:into|in|to) the public domain\b)"),
    ("proprietary", r"(?i:\ball rights reserved\b)"),
))
_COUNTS = {"two": "2", "three": "3", "four": "4"}


def identifier(name: str, found: re.Match) -> str:
    """The identifier of a named licence, with its variant and version as far as they are given."""
    given = [group for group in found.groups() if group]
    if name == "BSD":
        return f"BSD-{_COUNTS.get(given[0].lower(), given[0])}-Clause" if given else name
    if name == "CC-BY":
        text = " ".join(given[:-1]).lower()
        parts = [short for short, mark in (("NC", "nc|non-?.?commercial"), ("ND", "nd|no-?.?deriv"), ("SA", "sa|share-?.?alike")) if re.search(mark, text)]
        return "-".join([name, *parts, given[-1]])
    if not given:
        return name
    return f"{name}-{given[0]}" if "." in given[0] else f"{name}-{given[0]}.0"


_WARRANTY = (" THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF "
             "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
             "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
             "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_MIT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction")
_MIT_REST = (", including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
             "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright "
             "notice and this permission notice shall be included in all copies or substantial portions of the Software.")
_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met")
_BSD_TWO = (": 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
            "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in "
            "the documentation and/or other materials provided with the distribution.")
_BSD_THREE = (" 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
              "from this software without specific prior written permission.")
_BSD_WARRANTY = (" THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, "
                 "BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_ISC_REST = ", provided that the above copyright notice and this permission notice appear in all copies."
_GNU = ("This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1}General Public License as published by "
        "the Free Software Foundation, either version {2} of the License, or (at your option) any later version.")
_GNU_REST = (" This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details.")

#: Identifiers and published wordings: whole texts of short licences, and the notices by which the long ones are applied.
WORDINGS = (
    ("MIT", _MIT), ("MIT", _MIT + _MIT_REST), ("MIT", _MIT + _MIT_REST + _WARRANTY),
    ("BSD", _BSD), ("BSD-2-Clause", _BSD + _BSD_TWO + _BSD_WARRANTY), ("BSD-3-Clause", _BSD + _BSD_TWO + _BSD_THREE),
    ("BSD-3-Clause", _BSD + _BSD_TWO + _BSD_THREE + _BSD_WARRANTY),
    ("ISC", _ISC + _ISC_REST), ("0BSD", _ISC + "."),
    *((f"{short}-{version}", wording.format(kind, name, version.removesuffix(".0")))
      for short, kind, name, versions in (("GPL", "program", "", ("2.0", "3.0")), ("LGPL", "library", "Lesser ", ("2.1", "3.0")),
                                          ("AGPL", "program", "Affero ", ("3.0",)))
      for version in versions for wording in (_GNU, _GNU + _GNU_REST)),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the "
                   "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with "
                "this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, "
                  "sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or "
                  "non-commercial, and by any means."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying "
                "documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including "
             "commercial applications, and to alter it and redistribute it freely"),
)
