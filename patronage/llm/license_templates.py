"""Templates for license detection: published license texts and the common notices that refer to them."""

# Excerpts from the published license texts and their standard file headers.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"""

_MIT_TERMS = """The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
SOFTWARE."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_ISC_TERMS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

_BSD_TWO_CLAUSES = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

_BSD_THREE_CLAUSES = f"""{_BSD_TWO_CLAUSES} 3. Neither the name of the copyright holder nor the names of its
contributors may be used to endorse or promote products derived from this software without specific prior written
permission."""

_BSD_TERMS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_APACHE_GRANT = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""

_APACHE_TERMS = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License."""

_GNU_GRANT = """This program is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

_MOZILLA_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at"""

# GNU license names and versions, keyed by SPDX identifier.
_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

# Creative Commons license conditions, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# A one-line notice is one of these prefixes followed by a license name.
_VERBS = ("licensed", "released", "distributed", "available")
_SUBJECTS = (
    "work",
    "project",
    "software",
    "code",
    "file",
    "library",
    "package",
    "program",
)
_NOTICE_PREFIXES = (
    *(f"{verb.capitalize()} under" for verb in _VERBS),
    *(f"This {subject} is {verb} under" for subject in _SUBJECTS for verb in _VERBS),
)
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the {name}, version {version}")
        for spdx, (name, version) in _GNU.items()
    ),
    *((f"CC-{short}-4.0", f"CC {short} 4.0") for short in _CREATIVE_COMMONS),
    *(
        (f"CC-{short}-4.0", f"a Creative Commons {long} 4.0 International License")
        for short, long in _CREATIVE_COMMONS.items()
    ),
]

# An SPDX line is this tag followed by a license identifier.
_SPDX_TAG = "SPDX-License-Identifier:"
_IDENTIFIERS = [
    *((spdx, spdx) for spdx in (*dict(_LICENSE_NAMES), "Unlicense")),
    *((spdx, f"{spdx}-{suffix}") for spdx in _GNU for suffix in ("only", "or-later")),
]

# Text that precedes the license name in a notice. A prefix alone, e.g. on a wrapped line, identifies no license.
TEMPLATE_PREFIXES = (
    *(f"{prefix} {article}" for prefix in _NOTICE_PREFIXES for article in ("the", "a")),
    _SPDX_TAG,
)

# Each license text, split into its distinguishing grant paragraph and the remaining terms.
_LICENSE_TEXTS = {
    "MIT": (_MIT_GRANT, _MIT_TERMS),
    "ISC": (_ISC_GRANT, _ISC_TERMS),
    "BSD-2-Clause": (_BSD_TWO_CLAUSES, _BSD_TERMS),
    "BSD-3-Clause": (_BSD_THREE_CLAUSES, _BSD_TERMS),
    "Apache-2.0": (_APACHE_GRANT, _APACHE_TERMS),
}

# (license identifier, template text) pairs. A license can have several templates.
TEMPLATES = (
    *(
        (spdx, f"{prefix} {name}")
        for spdx, name in _LICENSE_NAMES
        for prefix in _NOTICE_PREFIXES
    ),
    *((spdx, f"{_SPDX_TAG} {identifier}") for spdx, identifier in _IDENTIFIERS),
    *(
        (spdx, text)
        for spdx, (grant, terms) in _LICENSE_TEXTS.items()
        for text in (grant, f"{grant} {terms}")
    ),
    *(
        (spdx, _GNU_GRANT.format(name=name, version=version))
        for spdx, (name, version) in _GNU.items()
    ),
    ("MPL-2.0", _MOZILLA_HEADER),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("All-Rights-Reserved", "All rights reserved."),
)
