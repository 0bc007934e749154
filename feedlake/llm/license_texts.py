"""Wording of license notices, as templates.

``[...]`` may be missing, ``<n>`` stands for up to n words of any kind, and
``<not a b>`` for one word other than these, or the end of the text.  Case,
blanks and punctuation don't count.  A license that is granted by its whole
text has the whole text here; one that is granted by reference has its
standard notice and the usual short sentences.
"""

from __future__ import annotations

_BSD_OPENING = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
<1> Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
<1> Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""

_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <15> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL <15> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY,
OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY
OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""

TEMPLATES = {
    "mit": (
        """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute,
        sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
        furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice [(including the next paragraph)] shall be
        included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
        NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
        NONINFRINGEMENT. IN NO EVENT SHALL <15> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
        WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH
        THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
        """,
        "licensed under [the terms of] the MIT license",
        "released under [the terms of] the MIT license",
    ),
    "bsd-2-clause": (_BSD_OPENING + _BSD_DISCLAIMER,),
    "bsd-3-clause": (
        _BSD_OPENING
        + """
        <1> Neither the name of <15> nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission.
        """
        + _BSD_DISCLAIMER,
    ),
    "isc": (
        """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear
        in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <15> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <15> BE LIABLE
        FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING
        FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS
        ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.
        """,
    ),
    "apache": (
        """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at
        [http] [https] [www] apache.org/licenses/LICENSE-2.0 [txt] [html]
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
        implied. See the License for the specific language governing permissions and limitations under the
        License.
        """,
        "licensed under the Apache License [version] 2.0 <not the>",
        "released under the Apache License <not 1>",
    ),
    "gpl": (
        """
        is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation; either version <2> of the License, or (at your
        option) any later version.
        <10> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
        License for more details.
        """,
        "licensed under the [terms of the] GNU General Public License",
        "released under the [terms of the] GNU General Public License",
    ),
    "lgpl": (
        """
        is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General
        Public License as published by the Free Software Foundation; either version <2> of the License, or
        (at your option) any later version.
        <10> is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the
        implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU Lesser General
        Public License for more details.
        """,
        "licensed under the [terms of the] GNU Lesser General Public License",
        "released under the [terms of the] GNU Lesser General Public License",
    ),
    "mpl": (
        """
        This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at [http] [https] mozilla.org/MPL/2.0
        """,
        "licensed under the [terms of the] Mozilla Public License",
    ),
    "cc-by": (
        "licensed under [a] [the] CC BY <not nc nd sa noncommercial noderivatives sharealike>",
        "licensed under [a] [the] Creative Commons Attribution [1] [2] [3] [4] [0] [5] [international] [unported] [generic] License",
    ),
    "cc-by-sa": (
        "licensed under [a] [the] CC BY-SA",
        "licensed under [a] [the] Creative Commons Attribution-ShareAlike <4> License",
        "licensed under [a] [the] Creative Commons Attribution Share Alike <4> License",
    ),
    "cc-by-nc": (
        "licensed under [a] [the] CC BY-NC",
        "licensed under [a] [the] Creative Commons Attribution-NonCommercial <6> License",
        "licensed under [a] [the] Creative Commons Attribution Non Commercial <6> License",
    ),
    "cc-by-nd": (
        "licensed under [a] [the] CC BY-ND",
        "licensed under [a] [the] Creative Commons Attribution-NoDerivatives <4> License",
        "licensed under [a] [the] Creative Commons Attribution-NoDerivs <4> License",
    ),
}

# A notice behind one of these words, at most three words before it, is denied.
DENIALS = {"not", "never", "cannot", "isn", "wasn", "aren", "weren", "nor"}
