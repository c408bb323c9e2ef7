"""Wordings of common licences and of the notices that name them, by SPDX identifier."""

from __future__ import annotations

#: How notices name a licence. One that states no number of clauses means the BSD licence with three.
NAMES = {
    "MIT": ("the MIT License", "the MIT/X11 License", "the Expat License"),
    "MIT-0": ("the MIT No Attribution License",),
    "ISC": ("the ISC License",),
    "0BSD": ("the BSD Zero Clause License", "the Zero-Clause BSD License"),
    "BSD-2-Clause": ("the BSD 2-Clause License", "the 2-Clause BSD License", "the two-clause BSD License",
                     "the Simplified BSD License", "the BSD 2-Clause Simplified License", "the FreeBSD License"),
    "BSD-3-Clause": ("the BSD License", "the BSD 3-Clause License", "the 3-Clause BSD License", "the three-clause BSD License",
                     "the New BSD License", "the Modified BSD License", "the Revised BSD License"),
    "BSD-4-Clause": ("the BSD 4-Clause License", "the 4-Clause BSD License", "the Original BSD License"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache License 2.0", "the Apache 2.0 License", "the Apache License v2.0"),
    "MPL-2.0": ("the Mozilla Public License, version 2.0", "the Mozilla Public License 2.0", "the MPL 2.0"),
    "EPL-2.0": ("the Eclipse Public License 2.0", "the Eclipse Public License, version 2.0", "the Eclipse Public License v2.0"),
    "BSL-1.0": ("the Boost Software License, Version 1.0", "the Boost Software License 1.0"),
    "Zlib": ("the zlib License", "the zlib/libpng License"),
    "Unlicense": ("the Unlicense",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "the CC0 1.0 Universal License", "the Creative Commons Zero 1.0 License",
                "the Creative Commons CC0 1.0 Universal License"),
}

#: GNU licences: name, abbreviation, what their notices call the work, and date, by identifier and version.
GNU = {
    ("GPL", "1"): ("General", "GPL", "program", "February 1989"),
    ("GPL", "2"): ("General", "GPL", "program", "June 1991"),
    ("GPL", "3"): ("General", "GPL", "program", "29 June 2007"),
    ("LGPL", "2"): ("Library General", "LGPL", "library", "June 1991"),
    ("LGPL", "2.1"): ("Lesser General", "LGPL", "library", "February 1999"),
    ("LGPL", "3"): ("Lesser General", "LGPL", "library", "29 June 2007"),
    ("AGPL", "3"): ("Affero General", "AGPL", "program", "19 November 2007"),
}

CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by the copyright holder."
BSD_NAMES = "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
BSD_DISCLAIMER = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."
MIT_DISCLAIMER = "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."

#: Whole short licences; of long ones, the title or opening that only their text has.
TEXTS = (
    ("BSD-2-Clause", f"{BSD_GRANT} {BSD_DISCLAIMER}"),
    ("BSD-3-Clause", f"{BSD_GRANT} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("BSD-4-Clause", f"{BSD_GRANT} {BSD_ADVERTISING} {BSD_NAMES} {BSD_DISCLAIMER}"),
    ("MIT-0", f"{MIT_GRANT} {MIT_DISCLAIMER}"),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions: The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but is not required. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software. This notice may not be removed or altered from any source distribution."),
    ("Unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions 1.1. \"Contributor\" means each individual or legal entity that creates, contributes to the creation of, or owns Covered Software."),
    ("EPL-2.0", "Eclipse Public License - v 2.0 THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty. You should have received a copy of the CC0 Public Domain Dedication along with this software."),
)


def common_templates() -> tuple[tuple[str, str], ...]:
    """Templates of the texts and usual notices of common licences, as pairs of identifier and wording."""
    names = {licence: list(own) for licence, own in NAMES.items()}
    texts = list(TEXTS)
    for (short, version), (name, letters, work, date) in GNU.items():
        licence = f"{short}-{version}" if "." in version else f"{short}-{version}.0"
        versions = dict.fromkeys((version, f"v{version}", licence.split("-")[1], f"v{licence.split('-')[1]}"))
        names[licence] = [f"the {own} {v}" for own in (f"GNU {name} Public License", f"GNU {letters}", letters) for v in versions]
        names[licence] += [f"the GNU {name} Public License version {version}", f"the GNU {letters} version {version}",
                           f"the {letters} version {version}", f"the {letters}v{version}",
                           f"version {version} of the GNU {name} Public License"]
        texts += [(licence, f"GNU {name} Public License Version {version}, {date}"),
                  (licence, f"This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} Public License as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")]
    for short, name in CREATIVE_COMMONS.items():
        for version, reach in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
            names[f"CC-{short}-{version}"] = [f"a Creative Commons {name} {version} {reach} License",
                                              f"the Creative Commons {name} {version} License"]
            texts.append((f"CC-{short}-{version}", f"Creative Commons Legal Code {name} {version}") if version < "4" else
                         (f"CC-{short}-{version}", f"Creative Commons {name} {version} International Public License"))
    notices = [(licence, f"{way} {name}") for licence, own in names.items() for name in (licence, *own)
               for way in ("Licensed under", "under the terms of")]
    return (*texts, *notices, *((licence, f"SPDX-License-Identifier: {licence}") for licence in names))
