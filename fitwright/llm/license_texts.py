"""Built-in license texts and notices, used when a scan is not given a custom catalogue.

The texts are the published license texts, keyed by SPDX identifier. Long texts are stored in ``license_files``,
without the titles and appendices that vary between copies.
"""

from collections.abc import Iterator
from importlib.resources import files

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN
AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE.
"""
ISC_CONDITION = ", provided that the above copyright notice and this permission notice appear in all copies"

BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
   disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
   following disclaimer in the documentation and/or other materials provided with the distribution.
{clause}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE
OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
   products derived from this software without specific prior written permission.
"""

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at
"""

GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the {name} as published
by the Free Software Foundation, either version {version} of the License, or (at your option) any later version.
"""

MOZILLA_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

GPL, LGPL, AGPL = (
    f"GNU {variant}General Public License" for variant in ("", "Lesser ", "Affero ")
)

# SPDX identifier -> (category, license name, full texts or standard headers).
LICENSES = {
    "MIT": ("permissive", "MIT License", [MIT]),
    "ISC": ("permissive", "ISC License", [ISC.format(condition=ISC_CONDITION)]),
    "0BSD": ("permissive", "BSD Zero Clause License", [ISC.format(condition="")]),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License", [BSD.format(clause="")]),
    "BSD-3-Clause": (
        "permissive",
        "BSD 3-Clause License",
        [BSD.format(clause=BSD_THIRD_CLAUSE)],
    ),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", [APACHE_HEADER]),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal", []),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
        [],
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        [],
    ),
    "MPL-2.0": ("copyleft", "Mozilla Public License, Version 2.0", [MOZILLA_HEADER]),
    "GPL-2.0-only": ("copyleft", f"{GPL}, version 2", []),
    "GPL-3.0-only": ("copyleft", f"{GPL}, version 3", []),
    "GPL-2.0-or-later": (
        "copyleft",
        f"{GPL}, version 2 or later",
        [GNU_HEADER.format(name=GPL, version=2)],
    ),
    "GPL-3.0-or-later": (
        "copyleft",
        f"{GPL}, version 3 or later",
        [GNU_HEADER.format(name=GPL, version=3)],
    ),
    "LGPL-2.1-only": ("copyleft", f"{LGPL}, version 2.1", []),
    "LGPL-3.0-only": ("copyleft", f"{LGPL}, version 3", []),
    "LGPL-2.1-or-later": (
        "copyleft",
        f"{LGPL}, version 2.1 or later",
        [GNU_HEADER.format(name=LGPL, version=2.1)],
    ),
    "LGPL-3.0-or-later": (
        "copyleft",
        f"{LGPL}, version 3 or later",
        [GNU_HEADER.format(name=LGPL, version=3)],
    ),
    "AGPL-3.0-or-later": (
        "copyleft",
        f"{AGPL}, version 3 or later",
        [GNU_HEADER.format(name=AGPL, version=3)],
    ),
    "CC-BY-NC-4.0": (
        "noncommercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        [],
    ),
}

ALL_RIGHTS_RESERVED = (
    "LicenseRef-All-Rights-Reserved",
    "reserved",
    "All rights reserved.",
)

# One-sentence notices have the form "<subject> <verb> under <article> <license name or identifier>".
SUBJECTS = ("", "This work is", "This file is", "This project is", "This software is")
VERBS = ("licensed", "released", "distributed")
ARTICLES = ("", "the", "a")


def iter_license_texts() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, category, text)`` for every full text, header, SPDX tag and notice."""
    yield ALL_RIGHTS_RESERVED
    for spdx_id, (category, name, texts) in LICENSES.items():
        notices = (
            f"{subject} {verb} under {article} {name_or_id}"
            for subject in SUBJECTS
            for verb in VERBS
            for article in ARTICLES
            for name_or_id in (name, spdx_id)
        )
        path = files(__package__) / "license_files" / f"{spdx_id}.txt"
        file_texts = [path.read_text("utf-8")] if path.is_file() else []
        for text in (
            *texts,
            *file_texts,
            f"SPDX-License-Identifier: {spdx_id}",
            *notices,
        ):
            yield spdx_id, category, text
