"""Text templates for licence detection, keyed by SPDX identifier."""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Common formats for one-line licence notices.
NOTICES = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
    "This project is licensed under {}",
    "This software is released under {}",
)

LICENSE_NAMES = {
    "Apache-1.1": ["the Apache License, Version 1.1"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "BSL-1.0": ["the Boost Software License, Version 1.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal"],
    "EPL-1.0": ["the Eclipse Public License, Version 1.0"],
    "EPL-2.0": ["the Eclipse Public License, Version 2.0"],
    "ISC": ["the ISC License"],
    "MIT": ["the MIT License"],
    "MPL-1.1": ["the Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "Unlicense": ["the Unlicense"],
}

# The title, version and date of each GNU licence.
GNU_LICENSES = {
    "AGPL-3.0": ("GNU Affero General Public License", "3", "19 November 2007"),
    "GFDL-1.2": ("GNU Free Documentation License", "1.2", "November 2002"),
    "GFDL-1.3": ("GNU Free Documentation License", "1.3", "3 November 2008"),
    "GPL-1.0": ("GNU General Public License", "1", "February 1989"),
    "GPL-2.0": ("GNU General Public License", "2", "June 1991"),
    "GPL-3.0": ("GNU General Public License", "3", "29 June 2007"),
    "LGPL-2.0": ("GNU Library General Public License", "2", "June 1991"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1", "February 1999"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3", "29 June 2007"),
}

# Opening headings from the full texts of other long licences.
HEADINGS = {
    "Apache-1.1": "The Apache Software License, Version 1.1",
    "Apache-2.0": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "CC0-1.0": "CC0 1.0 Universal",
    "EPL-1.0": "Eclipse Public License - v 1.0",
    "EPL-2.0": "Eclipse Public License - v 2.0",
    "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0",
}

# Creative Commons licence elements and their combinations.
CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_LICENSES = ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")

GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the {title} as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version. This program is distributed in the hope that it will
be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS
FOR A PARTICULAR PURPOSE. See the {title} for more details. You should have received a copy of the
{title} along with this program."""

GNU_DOCUMENT_HEADER = """Permission is granted to copy, distribute and/or modify this document under
the terms of the {title}, Version {version} or any later version published by the Free Software
Foundation; with no Invariant Sections, no Front-Cover Texts, and no Back-Cover Texts."""

BSD_TEMPLATE = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution. {third_clause} THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS
"AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES
OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""

BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

# The published texts of short licences, and the standard file headers of long ones.
LICENSE_TEXTS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License.""",
    "BSD-2-Clause": BSD_TEMPLATE.format(third_clause=""),
    "BSD-3-Clause": BSD_TEMPLATE.format(third_clause=BSD_THIRD_CLAUSE),
    "BSL-1.0": """Permission is hereby granted, free of charge, to any person or organization
        obtaining a copy of the software and accompanying documentation covered by this license (the
        "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and
        to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following: The copyright notices in the
        Software and this entire statement, including the above license grant, this restriction and
        the following disclaimer, must be included in all copies of the Software, in whole or in
        part, and all derivative works of the Software, unless such copies or derivative works are
        solely in the form of machine-executable object code generated by a source language
        processor. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
        PARTICULAR PURPOSE, TITLE AND NON-INFRINGEMENT. IN NO EVENT SHALL THE COPYRIGHT HOLDERS OR
        ANYONE DISTRIBUTING THE SOFTWARE BE LIABLE FOR ANY DAMAGES OR OTHER LIABILITY, WHETHER IN
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with
        or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR
        DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF
        MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
        INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
        ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""",
    ALL_RIGHTS_RESERVED: "All rights reserved.",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
        EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS
        FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
        CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
        USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License,
        v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
        https://mozilla.org/MPL/2.0/.""",
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}


def build_standard_templates() -> list[tuple[str, str]]:
    """Build (licence id, text) pairs for texts, file headers, headings, notices and SPDX tags."""
    templates = [*LICENSE_TEXTS.items(), *HEADINGS.items()]
    for license_id, (title, version, release_date) in GNU_LICENSES.items():
        header = GNU_DOCUMENT_HEADER if license_id.startswith("GFDL") else GNU_HEADER
        templates.append((license_id, header.format(title=title, version=version)))
        templates.append((license_id, f"{title} Version {version}, {release_date}"))
    templates += _iter_cc_licenses()
    for license_id, names in _iter_license_names():
        templates.append((license_id, f"SPDX-License-Identifier: {license_id}"))
        templates += [
            (license_id, notice.format(name)) for name in names for notice in NOTICES
        ]
    return templates


def load_templates(directory: str) -> list[tuple[str, str]]:
    """Load full licence texts from a directory of files named by licence id, as SPDX publishes."""
    files = sorted(path for path in Path(directory).iterdir() if path.is_file())
    return [(path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in files]


def _iter_cc_licenses() -> Iterator[tuple[str, str]]:
    for code in CC_LICENSES:
        full_name = "-".join(CC_ELEMENTS[element] for element in code.split("-"))
        yield f"CC-{code}-3.0", f"{full_name.replace('Derivatives', 'Derivs')} 3.0 Unported"
        yield f"CC-{code}-4.0", f"{full_name} 4.0 International"


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from LICENSE_NAMES.items()
    for license_id, (title, version, _) in GNU_LICENSES.items():
        yield license_id, [
            f"the {title}, version {version}",
            f"the {title} v{float(version)}",
        ]
    for license_id, title in _iter_cc_licenses():
        yield license_id, [license_id, f"a Creative Commons {title} License"]
