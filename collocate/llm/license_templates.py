"""Licence wordings with optional and replaceable regions, as markup.

``<<optional>> ... <<end>>`` may be absent; ``<<any N>>`` stands for up to N words of any kind.
All other words must appear as they are; letter case, punctuation and line breaks do not count.
Long licences are kept as they were published, in ``licenses/``; markup is added when they are read.
"""

from importlib import resources


def published_text(name: str, appendix: str | None = None, varying: dict[str, int] | None = None) -> str:
    """The markup of a licence in ``licenses/``.

    All from the wording ``appendix`` on may be absent. ``varying`` lists wordings that differ between
    copies, such as addresses, and how many words may stand there.
    """
    text = resources.files(__package__).joinpath("licenses", f"{name}.txt").read_text("utf-8")
    for wording, most in (varying or {}).items():
        text = text.replace(wording, f" <<any {most}>> ", 1)
    if appendix:
        terms, found, rest = text.partition(appendix)
        text = f"{terms}<<optional>>{found}{rest}<<end>>"
    return text


# Short phrases that name a licence.
PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}

# Parts of the BSD licences, which differ in their number of conditions.
_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are
    permitted provided that the following conditions are met: <<any 1>> Redistributions of source code
    must retain the above copyright notice, this list of conditions and the following disclaimer.
    <<any 1>> Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided with
    the distribution. """
_BSD_ADVERTISING = """<<any 1>> All advertising materials mentioning features or use of this software must
    display the following acknowledgement: This product includes software developed by <<any 20>> """
_BSD_NAMES = """<<any 1>> Neither the name of <<any 20>> nor the names of <<any 2>> contributors may be used
    to endorse or promote products derived from this software without specific prior written permission. """
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<any 20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
    INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
    PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
    SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
    GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
    ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"""

# Notices and whole licence texts.
TEMPLATES = {
    "mit-notice": "released under the MIT License",
    "apache-2.0-notice": "Licensed under the Apache License, Version 2.0",
    "gpl-notice": """licensed under the <<optional>>terms of the<<end>> GNU <<optional>>Lesser<<end>>
        <<optional>>Affero<<end>> General Public License<<optional>>, version <<any 1>><<end>>""",
    "gpl-or-later": """you can redistribute it and/or modify it under the terms of the GNU
        <<optional>>Lesser<<end>> <<optional>>Affero<<end>> General Public License as published by the Free
        Software Foundation, either version <<any 2>> of the License, or (at your option) any later version""",
    "cc-notice": """licensed under <<optional>>a<<end>> <<optional>>the<<end>>
        CC BY<<optional>> NC<<end>><<optional>> SA<<end>><<optional>> ND<<end>>""",
    "cc-license": """Creative Commons Attribution<<optional>> NonCommercial<<end>><<optional>> Non Commercial<<end>>
        <<optional>>ShareAlike<<end>> <<optional>>Share Alike<<end>> <<optional>>NoDerivatives<<end>>
        <<optional>>NoDerivs<<end>> <<any 2>> <<optional>>International<<end>> <<optional>>Public<<end>> License""",
    "mit-text": """Permission is hereby granted, free of charge, to any person obtaining a copy of
        <<any 6>> and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice <<optional>>(including the next paragraph)<<end>> shall be included in
        all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
        WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<any 20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
        TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER
        DEALINGS IN THE SOFTWARE""",
    "isc-text": """Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this
        permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 20>> DISCLAIMS
        ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY
        AND FITNESS. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS,
        WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE""",
    "bsd-2-clause-text": _BSD_CONDITIONS + _BSD_DISCLAIMER,
    "bsd-3-clause-text": _BSD_CONDITIONS + _BSD_NAMES + _BSD_DISCLAIMER,
    "bsd-4-clause-text": _BSD_CONDITIONS + _BSD_ADVERTISING + _BSD_NAMES + _BSD_DISCLAIMER,
    "apache-2.0-header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
        this <<any 3>> except in compliance with the License. You may obtain a copy of the License at
        <<any 8>> Unless required by applicable law or agreed to in writing, software distributed under
        the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and
        limitations under the License""",
    "apache-2.0-text": published_text("apache-2.0", "APPENDIX: How to apply", {"http://www.apache.org/licenses/": 5}),
    "gpl-2-text": published_text("gpl-2", "How to Apply These Terms", {"51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA": 12}),
    "gpl-3-text": published_text("gpl-3", "How to Apply These Terms", {"https://fsf.org/": 3}),
    "lgpl-2.1-text": published_text("lgpl-2.1", "How to Apply These Terms", {"51 Franklin Street, Fifth Floor, Boston, MA  02110-1301  USA": 12}),
    "lgpl-3-text": published_text("lgpl-3", varying={"https://fsf.org/": 3}),
    "mpl-2.0-text": published_text("mpl-2.0", "Exhibit A - Source Code"),
}
