"""Standard notices, headers and short licence texts of each licence family.

The long legal codes (GPL, Apache, MPL, Creative Commons) are represented by
the header that they prescribe for files; the codes themselves carry their name.
"""

_GNU = (
    "This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version. "
    "This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
    "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {name} for more details. "
    "You should have received a copy of the GNU {name} along with this {work}. If not, see <https://www.gnu.org/licenses/>."
)
_CC = (
    "This work is licensed under the Creative Commons {name} 4.0 International License. To view a copy of this license, visit "
    "http://creativecommons.org/licenses/{code}/4.0/ or send a letter to Creative Commons, PO Box 1866, Mountain View, CA 94042, USA."
)

TEXTS = {
    "AGPL": [_GNU.format(work="program", name="Affero General Public License", version=3)],
    "Apache": [
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, '
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. "
        "See the License for the specific language governing permissions and limitations under the License."
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
        "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer "
        "in the documentation and/or other materials provided with the distribution. "
        "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission. "
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
        "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
        "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
        "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
        "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
        "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
    ],
    "CC-BY": [_CC.format(name="Attribution", code="by")],
    "CC-BY-NC": [_CC.format(name="Attribution-NonCommercial", code="by-nc")],
    "CC-BY-SA": [_CC.format(name="Attribution-ShareAlike", code="by-sa")],
    "CC0": [
        "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software "
        "to the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the "
        "CC0 Public Domain Dedication along with this software. If not, see <http://creativecommons.org/publicdomain/zero/1.0/>."
    ],
    "GPL": [_GNU.format(work="program", name="General Public License", version=v) for v in (2, 3)],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies. "
        'THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES '
        "OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR "
        "ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS "
        "ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
    ],
    "LGPL": [_GNU.format(work=w, name="Lesser General Public License", version=v) for w, v in (("library", "2.1"), ("program", 3))],
    "MIT": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), '
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
        "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
        "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY "
        "CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE "
        "SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, "
        "You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
}

# Short names, as they follow "licensed under" or stand in an SPDX tag.
TAGS = {
    "AGPL": ["AGPL", "AGPLv3"],
    "Apache": ["Apache"],
    "BSD": ["BSD"],
    "CC-BY": ["CC-BY-1", "CC-BY-2", "CC-BY-3", "CC-BY-4"],
    "CC-BY-NC": ["CC-BY-NC"],
    "CC-BY-SA": ["CC-BY-SA"],
    "CC0": ["CC0"],
    "GPL": ["GPL", "GPLv2", "GPLv3"],
    "ISC": ["ISC"],
    "LGPL": ["LGPL", "LGPLv2", "LGPLv3"],
    "MIT": ["MIT"],
    "MPL": ["MPL"],
}

# Names that tell the family wherever they stand.
TITLES = {
    "AGPL": ["Affero General Public License", "AGPL-3.0", "AGPLv3"],
    "Apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "BSD": ["BSD License", "BSD 3-Clause", "BSD 2-Clause", "BSD-style license"],
    "CC-BY": ["CC BY 1", "CC BY 2", "CC BY 3", "CC BY 4", "Creative Commons Attribution License", "Creative Commons Attribution International",
              *[f"Creative Commons Attribution {v}" for v in (1, 2, 3, 4)]],
    "CC-BY-NC": ["CC BY-NC", "Creative Commons Attribution-NonCommercial"],
    "CC-BY-SA": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "CC0": ["CC0 1.0", "CC0 Public Domain Dedication"],
    "GPL": ["GNU General Public License", "GNU GPL", "GPL-2.0", "GPL-3.0", "GPLv2", "GPLv3"],
    "ISC": ["ISC License"],
    "LGPL": ["Lesser General Public License", "LGPL-2.1", "LGPL-3.0", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL": ["Mozilla Public License", "MPL-2.0"],
}
