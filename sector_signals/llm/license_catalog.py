"""Built-in license texts and notices, keyed by SPDX identifier. Other licenses can be supplied as a table."""

import re
from collections.abc import Iterator
from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# The standard texts of short permissive licenses, and the standard headers of longer ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
{third}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or
promote products derived from this software without specific prior written permission."""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an
"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
specific language governing permissions and limitations under the License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
General Public License as published by the Free Software Foundation, either version {version} of the License, or (at
your option) any later version."""

LICENSE_TEXTS = {
    "MIT": _MIT,
    "ISC": _ISC.format(condition=_ISC_CONDITION),
    "0BSD": _ISC.format(condition=""),
    "BSD-2-Clause": _BSD.format(third=""),
    "BSD-3-Clause": _BSD.format(third=_BSD_THIRD_CLAUSE),
    "Apache-2.0": _APACHE_HEADER,
    "GPL-2.0-or-later": _GPL_HEADER.format(version=2),
    "GPL-3.0-or-later": _GPL_HEADER.format(version=3),
    RIGHTS_RESERVED: "All rights reserved.",
}

# Common license names. Names in the GNU and Creative Commons families are generated from their components.
_LICENSE_NAMES = {
    "0BSD": ["Zero-Clause BSD"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["3-Clause BSD", "New BSD"],
    "CC0-1.0": ["CC0", "CC0 1.0 Universal"],
    "ISC": [],
    "MIT": [],
    "MPL-2.0": ["Mozilla Public License 2.0", "Mozilla Public License, Version 2.0"],
    "Unlicense": [],
}
_GNU_FAMILY = {
    "GPL": ("", ["2.0", "3.0"]),
    "LGPL": ("Lesser ", ["2.1", "3.0"]),
    "AGPL": ("Affero ", ["3.0"]),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CREATIVE_COMMONS_FAMILY = ["BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"]
_NOTICE_PREFIXES = [
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
]
# The appendix after this marker explains how to apply the license. Copies often omit it or fill in its placeholders.
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_LINE_WRAP_PATTERN = re.compile(r"(?<=\S) *\n *(?=\S)")


def load_full_texts() -> dict[str, str]:
    """Load the full texts of the long licenses, keyed by SPDX identifier."""
    paths = (files(__package__) / "license_texts").iterdir()
    return dict(
        sorted(
            (path.name.removesuffix(".txt"), path.read_text("utf-8")) for path in paths
        )
    )


def iter_known_licenses() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for standard texts with and without titles, SPDX tags and one-line notices.

    Long licenses are included with and without their appendix, each both as written and with lines unwrapped.
    """
    yield from LICENSE_TEXTS.items()
    for license_id, text in load_full_texts().items():
        terms, end_marker, _ = text.partition(_END_OF_TERMS)
        for variant in dict.fromkeys([text, terms + end_marker, terms]):
            yield from (
                (license_id, variant),
                (license_id, _LINE_WRAP_PATTERN.sub(" ", variant)),
            )
    yield from (
        (license_id, f"SPDX-License-Identifier: {tag}")
        for license_id, tag in _iter_spdx_tags()
    )
    for license_id, names in _iter_license_names():
        for name in [license_id, *names]:
            variants = [name, f"the {name}", f"the {name} License", f"a {name} License"]
            yield from (
                (license_id, f"{prefix} {variant}.")
                for prefix in _NOTICE_PREFIXES
                for variant in variants
            )
            if license_id in LICENSE_TEXTS:
                titles = [
                    f"{name} License",
                    f"The {name} License",
                    f"The {name} License ({license_id})",
                ]
                yield from (
                    (license_id, f"{title}\n\n{LICENSE_TEXTS[license_id]}")
                    for title in titles
                )


def _iter_spdx_tags() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, tag)`` pairs, including the unsuffixed and ``-or-later`` tags of GNU licenses."""
    for license_id, _ in _iter_license_names():
        yield license_id, license_id
        if (base_id := license_id.removesuffix("-only")) != license_id:
            yield from (
                (license_id, base_id),
                (f"{base_id}-or-later", f"{base_id}-or-later"),
            )


def _iter_license_names() -> Iterator[tuple[str, list[str]]]:
    yield from _LICENSE_NAMES.items()
    for acronym, (qualifier, versions) in _GNU_FAMILY.items():
        for version in versions:
            full_name = f"GNU {qualifier}General Public License"
            short_version = version.removesuffix(".0")
            names = [
                f"{acronym}-{version}",
                f"{acronym}v{short_version}",
                f"{full_name}, version {short_version}",
                f"{full_name} v{version}",
            ]
            yield f"{acronym}-{version}-only", names
    for terms in _CREATIVE_COMMONS_FAMILY:
        expanded_terms = "-".join(
            _CREATIVE_COMMONS_TERMS[term] for term in terms.split("-")
        )
        yield f"CC-{terms}-4.0", [
            f"Creative Commons {expanded_terms} 4.0 International"
        ]
