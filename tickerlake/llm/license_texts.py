"""Known licenses by SPDX identifier, with their published texts, headers and common one-line notices."""

from collections.abc import Iterator
from typing import NamedTuple


class License(NamedTuple):
    """A license definition. Long texts may be specified by digest, the ``canonical_sha256`` returned by a scan."""

    license_id: str
    category: str
    names: tuple[str, ...] = ()
    texts: tuple[str, ...] = ()
    digests: tuple[str, ...] = ()

    def wordings(self) -> Iterator[str]:
        """Yield the SPDX tag, each text with and without a title, and every notice that names the license."""
        yield f"SPDX-License-Identifier: {self.license_id}"
        yield from self.texts
        for name in self.names:
            yield from (
                f"{prefix}{name}\n{text}"
                for text in self.texts
                for prefix in ("", "The ")
            )
            for subject in _SUBJECTS:
                for verb in _VERBS:
                    yield from (
                        f"{subject} {verb} under {article} {name}"
                        for article in _ARTICLES
                    )


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "noncommercial", "proprietary")

# The parts of a notice such as "This work is licensed under the ...".
_SUBJECTS = (
    "",
    "This work is",
    "This project is",
    "This software is",
    "This file is",
    "Content is",
)
_VERBS = ("licensed", "released", "distributed", "available")
_ARTICLES = ("", "the", "a", "the terms of the")

# Markers for the MIT, ISC and BSD texts: their opening and closing phrases, the phrases that delimit the
# copyright holder's name, and a liability phrase common to all of them.
LICENSE_BOUNDARY_PHRASES = (
    ("permission is hereby granted free of charge", "other dealings in the software"),
    ("permission to use copy modify", "performance of this software"),
    ("redistribution and use in source and binary forms", "possibility of such damage"),
)
HOLDER_NAME_DELIMITERS = (
    ("neither the name", "may be used to endorse"),
    ("software is provided by", "as is and any"),
    ("provided as is and", "disclaims all warranties"),
    ("in no event shall", "be liable for any"),
)
LIABILITY_PHRASE = "in no event shall"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation
the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
to permit persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions
of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE.
"""

_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING
ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
USE OR PERFORMANCE OF THIS SOFTWARE.
"""

_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_NO_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING
IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
with the License. You may obtain a copy of the License at
"""

_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on
an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

_GPL_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
later version.
"""

# Canonical digests of full license texts that are too long to inline. The Apache License is distributed in three
# variants: with its appendix, without it, and without both the appendix and the closing line.
_DIGESTS = {
    "Apache-2.0": (
        "0025b082e10d40d456945c05fc5d433fa28005940eb674832521830f0cb60091",
        "6f315afd4eb46b38ba7abbbfe2a16ce4e1c987a23ba1bdac5333f28e253821e9",
        "2ca42738a3e78cae78cbcc01f0269c8f3b3a42db5f8ec5bf1cb6ee26a08a84f8",
    ),
    "CC0-1.0": ("6732d34039e50913eef13669b48f1056c8ed6b225729fe13c773598b482b55ea",),
    "GFDL-1.2": ("1a6fc6bb3844d52e7795e3bf7202a687bed12d3051aa7f33e91b09b8bb1faa9b",),
    "GFDL-1.3": ("74d80bff76086ee0af8e4731073a85603bc89535d853a40027051fc4b1c4b90d",),
    "GPL-1.0": ("e3e8184985f05e347e9b90a8b1f856d66c0363b7f234ab611362379a2ec8ef79",),
    "GPL-2.0": ("1eff4d16042e96a2d020dba594bd8602cb3537fe1f73a6753f991a78658d1138",),
    "GPL-3.0": ("5f4250510e38385115c029b3a131fed62594af69b9a814087878d1b651481260",),
    "LGPL-2.0": ("75dd130a10b37f97a1bfae809da6b480e64d9d370e8ec7637bec63d09836fe58",),
    "LGPL-2.1": ("f26924927ae6244e8b426cc42b5c8a72b88b73fea6954a805aae5496ce60554e",),
    "LGPL-3.0": ("1eaa78569480631d2383387e4b50d67f2151b0ccadc22ccf887b2f28f4d1e8b0",),
    "MPL-1.1": ("a23e80c3dbaeec9f46fa27637fadd68ee3ff720d773972282439adb6a347c57c",),
    "MPL-2.0": ("60b1f360ef56d79c3f97fd15c281ba25027bc5388b34702b06dd978efea2e87e",),
}


def _make_license(
    license_id: str, category: str, names: tuple[str, ...] = (), *texts: str
) -> License:
    return License(license_id, category, names, texts, _DIGESTS.get(license_id, ()))


def _make_gnu_license(
    short_name: str, long_name: str, version: str, *texts: str
) -> License:
    names = (f"GNU {long_name} License", f"GNU {short_name}", short_name)
    versioned_names = tuple(
        f"{name} {number}"
        for name in names
        for number in (version.removesuffix(".0"), version)
    )
    return _make_license(f"{short_name}-{version}", "copyleft", versioned_names, *texts)


def _make_cc_license(short_name: str, long_name: str, category: str) -> License:
    names = (
        f"CC {short_name} 4.0",
        f"Creative Commons {long_name} 4.0",
        f"Creative Commons {long_name} 4.0 International",
    )
    return _make_license(
        f"CC-{short_name}-4.0",
        category,
        (*names, *(f"{name} License" for name in names)),
    )


LICENSES = (
    _make_license("CC0-1.0", "public_domain", ("CC0", "CC0 1.0", "CC0 1.0 Universal")),
    _make_license("Unlicense", "public_domain", ("Unlicense",)),
    _make_license(
        "MIT", "permissive", ("MIT", "MIT License", "MIT License (MIT)"), _MIT
    ),
    _make_license("ISC", "permissive", ("ISC License",), _ISC),
    _make_license(
        "BSD-2-Clause",
        "permissive",
        ("BSD 2-Clause License",),
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ),
    _make_license(
        "BSD-3-Clause",
        "permissive",
        ("BSD 3-Clause License",),
        _BSD_CONDITIONS + _BSD_NO_ENDORSEMENT + _BSD_DISCLAIMER,
    ),
    _make_license(
        "Apache-2.0",
        "permissive",
        ("Apache 2.0", "Apache 2.0 License", "Apache License 2.0"),
        _APACHE_HEADER,
        _APACHE_HEADER + _APACHE_DISCLAIMER,
    ),
    _make_license("MPL-1.1", "copyleft", ("MPL 1.1", "Mozilla Public License 1.1")),
    _make_license(
        "MPL-2.0", "copyleft", ("MPL 2.0", "Mozilla Public License 2.0"), _MPL_HEADER
    ),
    _make_gnu_license("GPL", "General Public", "1.0"),
    _make_gnu_license("GPL", "General Public", "2.0", _GPL_HEADER.format(2)),
    _make_gnu_license("GPL", "General Public", "3.0", _GPL_HEADER.format(3)),
    _make_gnu_license("LGPL", "Library General Public", "2.0"),
    _make_gnu_license("LGPL", "Lesser General Public", "2.1"),
    _make_gnu_license("LGPL", "Lesser General Public", "3.0"),
    _make_gnu_license("AGPL", "Affero General Public", "3.0"),
    _make_gnu_license("GFDL", "Free Documentation", "1.2"),
    _make_gnu_license("GFDL", "Free Documentation", "1.3"),
    _make_cc_license("BY", "Attribution", "permissive"),
    _make_cc_license("BY-SA", "Attribution-ShareAlike", "copyleft"),
    _make_cc_license("BY-NC", "Attribution-NonCommercial", "noncommercial"),
    _make_cc_license(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "noncommercial"
    ),
    _make_cc_license(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "noncommercial"
    ),
    License(
        "LicenseRef-All-Rights-Reserved", "proprietary", texts=("All rights reserved.",)
    ),
)
