"""Reference data for detecting common licences: full texts, file headers and notices."""

from collections.abc import Iterator
from itertools import product

# The published texts of the short licences, without titles and copyright lines.
MIT = """\
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """\
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""

BSD = """\
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third_clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""

# Digests of the long licences' published texts, precomputed with ``licence_scan.build_catalog``.
# The second entry is the Apache licence without its appendix.
LONG_TEXT_DIGESTS = [
    ("Apache-2.0", "9933ef71419e3300b420750a0db0df3e039a8a615a311b1c6ae6fa93ea8583e3"),
    ("Apache-2.0", "e0ff3ddab972fb7fdc1744bf9521f9268c9632e79150fa74c2c43b108f8722b5"),
    ("CC0-1.0", "b721575ca5fb1bf68a95a5bfbee82f7452e409712204268fb6af0fa054b2d22a"),
    ("GFDL-1.2", "addb910c36e51ff5cf47135e4af33f21e95f6538f8d458c6b53548c348146663"),
    ("GFDL-1.3", "1c69351d70f093fb02eadb6f1093f8d31d33bca853fac3a726baccb111c2fc47"),
    ("GPL-2.0", "d1b6f1ad9f103bb3e13064789167f83386f52867f64064a3c360e4b3fe2d172e"),
    ("GPL-3.0", "b9f4844a90d43a00c24f2bd4fad39059ae8dc75f427cbe7c3a815f85e4f72ebf"),
    ("LGPL-2.1", "e5e2e5cd67ccf54320313a1f389251935ab848290e99caef0d9cb3a996791685"),
    ("LGPL-3.0", "b71725bbf49d51a998bd1759e9bc8c23683cbb84c58b3279aa1c5919e21bea59"),
    ("MPL-1.1", "f138a4bc0e5bc9df860b34a4c34d75ea24d85ebca7f2fae51aa7c359a97385af"),
    ("MPL-2.0", "12e2f9723a39c7068d62673ab4fc24de1dd4bde44c56e64712b2eb6710130e15"),
]

# The standard file headers recommended by the long licences.
APACHE_HEADER = """\
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
"""

GNU_HEADER = """\
This {work} is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

MOZILLA_HEADER = """\
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.
"""

# Maps each GNU licence abbreviation to its full name and current versions.
GNU_LICENCES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}

# Creative Commons licence conditions, combinations and versions.
CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
CC_VERSIONS = ("3.0", "4.0")

# Notices follow the template "<subject> <verb> under <licence name>".
NOTICE_SUBJECTS = ("", "This work is", "This project is", "This software is")
NOTICE_VERBS = ("licensed", "released", "distributed")

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def iter_known_licence_texts() -> Iterator[tuple[str, str]]:
    """Yield (SPDX identifier, text) pairs for known licence texts, headers and notices."""
    licence_names = dict(_iter_licence_names())
    full_texts = {
        "MIT": MIT,
        "ISC": ISC,
        "BSD-2-Clause": BSD.format(third_clause=""),
        "BSD-3-Clause": BSD.format(third_clause=BSD_THIRD_CLAUSE),
    }
    for licence, text in full_texts.items():
        title = licence_names[licence][0]
        for heading in ("", title, f"The {title}", f"The {title} ({licence})"):
            yield licence, f"{heading}\n\n{text}"
    for licence in ("MIT", "ISC"):
        yield licence, full_texts[licence].partition("\n\n")[0]

    yield "Apache-2.0", APACHE_HEADER
    yield "MPL-2.0", MOZILLA_HEADER
    yield "Unlicense", "This is free and unencumbered software released into the public domain."
    yield RIGHTS_RESERVED, "All rights reserved."
    for abbreviation, (name, versions) in GNU_LICENCES.items():
        for work, version in product(("program", "library"), versions):
            header = GNU_HEADER.format(
                work=work, name=name, version=version.removesuffix(".0")
            )
            yield f"{abbreviation}-{version}", header

    for licence, aliases in licence_names.items():
        yield licence, f"SPDX-License-Identifier: {licence}"
        for subject, verb, name in product(NOTICE_SUBJECTS, NOTICE_VERBS, aliases):
            # Only CC licences take "a": normalization would make "a GPLv3" collide with "AGPLv3".
            for article in (
                ("", "the", "a") if licence.startswith("CC") else ("", "the")
            ):
                yield licence, f"{subject} {verb} under {article} {name}"


def _iter_licence_names() -> Iterator[tuple[str, list[str]]]:
    for licence in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause"):
        yield licence, [f"{licence} License"]
    yield "Apache-2.0", [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ]
    yield "MPL-2.0", ["Mozilla Public License 2.0", "MPL 2.0"]
    yield "CC0-1.0", ["CC0", "CC0 1.0"]
    for abbreviation, (name, versions) in GNU_LICENCES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            aliases = [
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{abbreviation}v{short_version}",
            ]
            yield f"{abbreviation}-{version}", aliases
    for combination, version in product(CC_COMBINATIONS, CC_VERSIONS):
        conditions = "-".join(CC_CONDITIONS[part] for part in combination.split("-"))
        name = f"Creative Commons {conditions} {version}"
        licence = f"CC-{combination}-{version}"
        yield licence, [licence, f"{name} License", f"{name} International License"]
