"""Text templates for common licenses and license notices, labelled by SPDX identifier."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """A license text. Matches must contain `keywords`, which distinguish it from similar licenses."""

    license: str
    text: str
    keywords: str = ""


# (SPDX identifier, license name as used in notices, required keywords)
_LICENSE_NAMES = (
    ("MIT", "the MIT License", "mit"),
    ("Apache-2.0", "the Apache License, Version 2.0", "apache 2"),
    ("GPL-2.0", "the GNU General Public License, version 2", "general 2"),
    ("GPL-3.0", "the GNU General Public License, version 3", "general 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3", "lesser 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3", "affero"),
    ("MPL-2.0", "the Mozilla Public License, v. 2.0", "mozilla 2"),
    ("BSD-2-Clause", "the BSD 2-Clause License", "bsd 2"),
    ("BSD-3-Clause", "the BSD 3-Clause License", "bsd 3"),
    ("ISC", "the ISC License", "isc"),
    ("CC0-1.0", "CC0 1.0", "cc0"),
    ("CC-BY-4.0", "CC BY 4.0", "cc by 4"),
    ("CC-BY-SA-4.0", "CC BY-SA 4.0", "cc sa 4"),
    ("CC-BY-ND-4.0", "CC BY-ND 4.0", "cc nd 4"),
    ("CC-BY-NC-4.0", "CC BY-NC 4.0", "cc nc 4"),
    ("CC-BY-NC-SA-4.0", "CC BY-NC-SA 4.0", "cc nc sa 4"),
    ("CC-BY-NC-ND-4.0", "CC BY-NC-ND 4.0", "cc nc nd 4"),
)
_NOTICES = ("Licensed under {}", "Released under {}", "This work is licensed under {}")

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""
_GPL_GRANT = """This program is free software: you can redistribute it and/or modify it under the
    terms of the GNU General Public License as published by the Free Software Foundation, either
    version {} of the License, or (at your option) any later version."""

# Grant clauses from the published license texts and standard headers.
_GRANTS = (
    LicenseTemplate(
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software
        without restriction, including without limitation the rights to use, copy, modify, merge,
        publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons
        to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial
        portions of the Software.""",
    ),
    LicenseTemplate(
        "Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file
        except in compliance with the License. You may obtain a copy of the License at""",
        "apache",
    ),
    LicenseTemplate("BSD-2-Clause", _BSD_CONDITIONS),
    LicenseTemplate(
        "BSD-3-Clause",
        f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without
        specific prior written permission.""",
        "endorse",
    ),
    LicenseTemplate("GPL-2.0", _GPL_GRANT.format(2), "2"),
    LicenseTemplate("GPL-3.0", _GPL_GRANT.format(3), "3"),
    LicenseTemplate(
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.""",
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
        "unencumbered",
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved.", "all rights reserved"
    ),
)

_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND
    ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF
    MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
    COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
    EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND
    ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE
    OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""
_NO_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
    IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
    PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE {} BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

# The remaining text of each short license after its grant clause.
_DISCLAIMERS = {
    "MIT": _NO_WARRANTY.format("AUTHORS OR COPYRIGHT HOLDERS"),
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
    "ISC": """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
        TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO
        EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES
        OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION
        OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE
        USE OR PERFORMANCE OF THIS SOFTWARE.""",
    "Unlicense": f"""Anyone is free to copy, modify, publish, use, compile, sell, or distribute this
        software, either in source code form or as a compiled binary, for any purpose, commercial or
        non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author
        or authors of this software dedicate any and all copyright interest in the software to the
        public domain. We make this dedication for the benefit of the public at large and to the
        detriment of our heirs and successors. We intend this dedication to be an overt act of
        relinquishment in perpetuity of all present and future rights to this software under
        copyright law. {_NO_WARRANTY.format("AUTHORS")} For more information, please refer to
        <https://unlicense.org/>""",
}

TEMPLATES = (
    *_GRANTS,
    *(
        grant._replace(text=f"{grant.text} {_DISCLAIMERS[grant.license]}")
        for grant in _GRANTS
        if grant.license in _DISCLAIMERS
    ),
    *(
        LicenseTemplate(spdx_id, notice.format(name), keywords)
        for spdx_id, name, keywords in _LICENSE_NAMES
        for notice in _NOTICES
    ),
    *(
        LicenseTemplate(spdx_id, f"SPDX-License-Identifier: {spdx_id}", spdx_id)
        for spdx_id, *_ in _LICENSE_NAMES
    ),
)
