"""Built-in catalog of full licence texts, file headers and one-line notices."""

from collections.abc import Iterator
from importlib.resources import files

# Licence categories, ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)

_MIT = """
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
_ISC = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""
_BSD = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
{third}
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_BSD_THIRD_CLAUSE = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_ZLIB = """
This software is provided 'as-is', without any express or implied warranty. In no event will the
authors be held liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial
applications, and to alter it and redistribute it freely, subject to the following restrictions:

1. The origin of this software must not be misrepresented; you must not claim that you wrote the
original software. If you use this software in a product, an acknowledgment in the product
documentation would be appreciated but is not required.
2. Altered source versions must be plainly marked as such, and must not be misrepresented as being
the original software.
3. This notice may not be removed or altered from any source distribution.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{name} as published by the Free Software Foundation, either version 3 of the License, or (at your
option) any later version.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name}
for more details.

You should have received a copy of the {name} along with this program. If not, see
<https://www.gnu.org/licenses/>.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

# Long licences, whose texts are stored as files in ``license_texts``.
_LONG_LICENSE_CATEGORIES = {
    "Apache-2.0": "permissive",
    "GPL-2.0": "copyleft",
    "GPL-3.0": "copyleft",
    "LGPL-2.1": "copyleft",
    "LGPL-3.0": "copyleft",
    "MPL-2.0": "copyleft",
}
_END_OF_TERMS = "END OF TERMS AND CONDITIONS"
_GNU_NAMES = {
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no_derivatives",
    "BY-NC": "non_commercial",
    "BY-NC-SA": "non_commercial",
    "BY-NC-ND": "non_commercial",
}


def known_licenses() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license_id, category, text)`` for every recognised text variant of each licence."""
    for license_id, title, text in (
        ("MIT", "MIT License", _MIT),
        ("MIT", "The MIT License (MIT)", _MIT),
        ("ISC", "ISC License", _ISC.format(condition=_ISC_CONDITION)),
        ("0BSD", "BSD Zero Clause License", _ISC.format(condition="")),
        ("BSD-2-Clause", "BSD 2-Clause License", _BSD.format(third="")),
        ("BSD-3-Clause", "BSD 3-Clause License", _BSD.format(third=_BSD_THIRD_CLAUSE)),
        ("Zlib", "zlib License", _ZLIB),
    ):
        yield license_id, "permissive", text
        yield license_id, "permissive", title + text
    yield "Apache-2.0", "permissive", _APACHE_HEADER
    yield "MPL-2.0", "copyleft", _MPL_HEADER
    for short_name, (name, _) in _GNU_NAMES.items():
        yield f"{short_name}-3.0-or-later", "copyleft", _GNU_HEADER.format(name=name)
    for license_id, category in _LONG_LICENSE_CATEGORIES.items():
        text = (
            files("hourlake.llm") / "license_texts" / f"{license_id}.txt"
        ).read_text("utf-8")
        yield license_id, category, text
        # Copies often omit the appendix on how to apply the licence.
        body, end_marker, _ = text.partition(_END_OF_TERMS)
        if end_marker:
            yield license_id, category, body + end_marker
    yield "All-Rights-Reserved", "reserved", "All rights reserved."
    for license_id, category, *aliases in _license_names():
        yield license_id, category, f"SPDX-License-Identifier: {license_id}"
        for name in (license_id, f"the {license_id} license", *aliases):
            for verb in ("licensed", "released", "distributed"):
                yield license_id, category, f"{verb} under {name}"
                yield license_id, category, f"This work is {verb} under {name}"


def _license_names() -> Iterator[tuple[str, ...]]:
    """Yield each licence's identifier, category and any long-form aliases used in notices."""
    for license_id in ("MIT", "ISC", "0BSD", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        yield license_id, "permissive"
    yield "Apache-2.0", "permissive", "the Apache License, Version 2.0", "the Apache License 2.0"
    yield "MPL-2.0", "copyleft", "the Mozilla Public License 2.0"
    yield "Unlicense", "public_domain", "the Unlicense"
    yield "CC0-1.0", "public_domain", "CC0 1.0 Universal"
    for short_name, (name, versions) in _GNU_NAMES.items():
        for version in versions:
            long_name = f"the {name}, version {version.removesuffix('.0')}"
            yield f"{short_name}-{version}", "copyleft", long_name, f"the {name} v{version}"
            yield f"{short_name}-{version}-or-later", "copyleft", f"{long_name} or later"
    for code, category in _CC_CATEGORIES.items():
        name = "-".join(_CC_ELEMENTS[part] for part in code.split("-"))
        yield f"CC-{code}-3.0", category
        yield f"CC-{code}-4.0", category, f"a Creative Commons {name} 4.0 International License"
