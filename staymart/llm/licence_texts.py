"""Default licence definitions for the scanner: names, standard notices and short texts."""

from collections.abc import Iterator
from typing import NamedTuple

# Licence families, ordered from least to most restrictive.
FAMILIES = ("public-domain", "permissive", "copyleft", "restricted", "proprietary")

# Templates for common licence declarations.
_STATEMENT_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "License: {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "Text is available under {}",
)

# Official text of the short licences and standard file headers, split into paragraphs.
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR
PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY
CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING
FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

MIT = (
    """Permission is hereby granted, free of charge, to any person obtaining a copy of this software
and associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    """The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.""",
    _NO_WARRANTY,
)

_ISC = (
    """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies.""",
    """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
)

_BSD_CLAUSES = """Redistribution and use in source and binary forms, with or without modification,
are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution.
"""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission.
"""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT
HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
BSD_2 = (_BSD_CLAUSES + _BSD_DISCLAIMER,)
BSD_3 = (_BSD_CLAUSES + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,)

APACHE_HEADER = (
    """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
except in compliance with the License. You may obtain a copy of the License at""",
    "http://www.apache.org/licenses/LICENSE-2.0",
    """Unless required by applicable law or agreed to in writing, software distributed under the
License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either
express or implied. See the License for the specific language governing permissions and limitations
under the License.""",
)

_MOZILLA_HEADER = (
    """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a
copy of the MPL was not distributed with this file, You can obtain one at
http://mozilla.org/MPL/2.0/.""",
)

_GNU_HEADER = """This {work} is free software: you can redistribute it and/or modify it under the
terms of the {name} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# Creative Commons licence elements, keyed by abbreviation.
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


class Licence(NamedTuple):
    """A licence's SPDX identifier, family, names used in declarations, and text paragraphs."""

    identifier: str
    family: str
    names: tuple[str, ...]
    paragraphs: tuple[str, ...] = ()

    def wordings(self) -> Iterator[str]:
        """Yield every text variant that identifies this licence when matched in full."""
        yield f"SPDX-License-Identifier: {self.identifier}"
        yield from (
            template.format(name)
            for name in self.names
            for template in _STATEMENT_TEMPLATES
        )
        if self.paragraphs:
            yield self.paragraphs[0]
            titles = (
                "",
                *self.names,
                *(name.removeprefix("the ") for name in self.names),
            )
            yield from ("\n".join([title, *self.paragraphs]) for title in titles)


def _build_gnu_licence(
    abbreviation: str, variant: str, version: str, work: str = "program"
) -> Licence:
    name = f"GNU {variant} Public License"
    names = (
        f"the {name}, version {version}",
        f"the {name} v{float(version)}",
        f"{abbreviation}v{version}",
    )
    header = _GNU_HEADER.format(work=work, name=name, version=version)
    return Licence(f"{abbreviation}-{float(version)}", "copyleft", names, (header,))


def _build_cc_licence(elements: str, family: str) -> Licence:
    title = "-".join(_CC_ELEMENTS[element] for element in elements.split("-"))
    names = (
        f"CC {elements} 4.0",
        f"a Creative Commons {title} 4.0 International License",
    )
    return Licence(f"CC-{elements}-4.0", family, names)


LICENCES = (
    Licence("CC0-1.0", "public-domain", ("CC0 1.0", "CC0 1.0 Universal")),
    Licence(
        "Unlicense",
        "public-domain",
        ("the Unlicense",),
        ("This is free and unencumbered software released into the public domain.",),
    ),
    Licence(
        "MIT", "permissive", ("MIT", "the MIT License", "the MIT License (MIT)"), MIT
    ),
    Licence("ISC", "permissive", ("the ISC License",), _ISC),
    Licence("BSD-2-Clause", "permissive", ("the BSD 2-Clause License",), BSD_2),
    Licence("BSD-3-Clause", "permissive", ("the BSD 3-Clause License",), BSD_3),
    Licence(
        "Apache-2.0",
        "permissive",
        ("Apache 2.0", "the Apache License 2.0", "the Apache License, Version 2.0"),
        APACHE_HEADER,
    ),
    _build_cc_licence("BY", "permissive"),
    _build_cc_licence("BY-SA", "copyleft"),
    Licence(
        "MPL-2.0", "copyleft", ("the Mozilla Public License 2.0",), _MOZILLA_HEADER
    ),
    _build_gnu_licence("LGPL", "Lesser General", "2.1", work="library"),
    _build_gnu_licence("LGPL", "Lesser General", "3"),
    _build_gnu_licence("GPL", "General", "2"),
    _build_gnu_licence("GPL", "General", "3"),
    _build_gnu_licence("AGPL", "Affero General", "3"),
    _build_cc_licence("BY-ND", "restricted"),
    _build_cc_licence("BY-NC", "restricted"),
    _build_cc_licence("BY-NC-SA", "restricted"),
    _build_cc_licence("BY-NC-ND", "restricted"),
    Licence(
        "LicenseRef-All-Rights-Reserved", "proprietary", (), ("All rights reserved.",)
    ),
)
