"""Wordings of licences: names and titles, notices, file headers and the paragraphs of licence texts."""

from __future__ import annotations

#: No licence is given; the name is an SPDX licence reference.
RESERVED = "LicenseRef-All-Rights-Reserved"

#: Names as in notices and titles, by SPDX identifier.
NAMES = {
    "0BSD": ["BSD Zero Clause License"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3"],
    "Apache-1.1": ["Apache Software License, Version 1.1"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "Artistic-1.0": ["The Artistic License"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License", 'BSD 2-Clause "Simplified" License'],
    "BSD-3-Clause": ["BSD 3-Clause License", 'BSD 3-Clause "New" or "Revised" License'],
    "BSL-1.0": ["Boost Software License, Version 1.0"],
    "CC-BY-3.0": ["Creative Commons Attribution 3.0 Unported License", "CC BY 3.0"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License", "CC BY 4.0"],
    "CC-BY-NC-4.0": ["Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC 4.0"],
    "CC-BY-NC-ND-4.0": ["Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "CC BY-NC-ND 4.0"],
    "CC-BY-NC-SA-4.0": ["Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "CC BY-NC-SA 4.0"],
    "CC-BY-ND-4.0": ["Creative Commons Attribution-NoDerivatives 4.0 International License", "CC BY-ND 4.0"],
    "CC-BY-SA-3.0": ["Creative Commons Attribution-ShareAlike 3.0 Unported License", "CC BY-SA 3.0"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 4.0"],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License, version 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0"],
    "GFDL-1.2-only": ["GNU Free Documentation License, version 1.2"],
    "GFDL-1.3-only": ["GNU Free Documentation License, version 1.3"],
    "GPL-1.0-only": ["GNU General Public License, version 1"],
    "GPL-2.0-only": ["GNU General Public License, version 2"],
    "GPL-3.0-only": ["GNU General Public License, version 3"],
    "ISC": ["ISC License"],
    "LGPL-2.0-only": ["GNU Library General Public License, version 2"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3"],
    "MIT": ["MIT License"],
    "MPL-1.1": ["Mozilla Public License, Version 1.1"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "PSF-2.0": ["Python Software Foundation License Version 2"],
    "Unlicense": ["The Unlicense"],
    "Zlib": ["zlib License"],
}
FORMS = ["{}", "Licensed under the {}.", "Released under the {}.", "This work is licensed under the {}.", "This project is licensed under the terms of the {}."]

MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
    '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
    "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
MIT_CONDITIONS = ", subject to the following conditions:"
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."
MIT_WARRANTY = (
    'The software is provided "as is", without warranty of any kind, express or implied, including but not limited to the warranties of '
    "merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for "
    "any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with "
    "the software or the use or other dealings in the software.")

BSD_GRANT = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"
BSD_COPIES = (
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution.")
BSD_NAMES = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this "
    "software without specific prior written permission.")
BSD_WARRANTY = (
    'This software is provided by the copyright holders and contributors "as is" and any express or implied warranties, including, but not '
    "limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the "
    "copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, "
    "but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused "
    "and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out "
    "of the use of this software, even if advised of the possibility of such damage.")

ISC_GRANT = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"


def _gnu_header(name: str, version: str) -> list[str]:
    """The first paragraph of the file header, with and without the choice of later versions."""
    start = "This program is free software; you can redistribute it and/or modify it under the terms of the"
    by = "as published by the Free Software Foundation"
    return [f"{start} {name} {by}; either version {version} of the License, or (at your option) any later version.",
            f"{start} {name} version {version} {by}."]


GNU = {"GPL-2.0": ("GNU General Public License", "2"), "GPL-3.0": ("GNU General Public License", "3"),
       "LGPL-2.1": ("GNU Lesser General Public License", "2.1"), "LGPL-3.0": ("GNU Lesser General Public License", "3"),
       "AGPL-3.0": ("GNU Affero General Public License", "3")}

#: Titles, headers and paragraphs as they stand in files.
PASSAGES = {
    "0BSD": [f"{ISC_GRANT}."],
    "AGPL-3.0-only": ["GNU Affero General Public License Version 3, 19 November 2007"],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
        'Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file distributed with '
        'this work for additional information regarding copyright ownership. The ASF licenses this file to You under the Apache License, '
        'Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'],
    "BSD-2-Clause": [BSD_GRANT, f"{BSD_GRANT} {BSD_COPIES}", f"{BSD_GRANT} {BSD_COPIES} {BSD_WARRANTY}"],
    "BSD-3-Clause": [
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        BSD_NAMES, f"{BSD_GRANT} {BSD_COPIES} {BSD_NAMES}", f"{BSD_GRANT} {BSD_COPIES} {BSD_NAMES} {BSD_WARRANTY}"],
    "BSD-4-Clause": ["All advertising materials mentioning features or use of this software must display the following acknowledgement: "
                     "This product includes software developed by the organization."],
    "BSL-1.0": ["Boost Software License - Version 1.0 - August 17th, 2003",
                "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at http://www.boost.org/LICENSE_1_0.txt)"],
    "GFDL-1.2-only": ["GNU Free Documentation License Version 1.2, November 2002"],
    "GFDL-1.3-only": ["GNU Free Documentation License Version 1.3, 3 November 2008"],
    "GPL-1.0-only": ["GNU General Public License Version 1, February 1989"],
    "GPL-2.0-only": ["GNU General Public License Version 2, June 1991"],
    "GPL-3.0-only": ["GNU General Public License Version 3, 29 June 2007"],
    "ISC": [f"{ISC_GRANT}, provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.0-only": ["GNU Library General Public License Version 2, June 1991"],
    "LGPL-2.1-only": ["GNU Lesser General Public License Version 2.1, February 1999"],
    "LGPL-3.0-only": ["GNU Lesser General Public License Version 3, 29 June 2007"],
    "MIT": [f"{MIT_GRANT}{MIT_CONDITIONS}", f"{MIT_GRANT}{MIT_CONDITIONS} {MIT_NOTICE}", f"{MIT_GRANT}{MIT_CONDITIONS} {MIT_NOTICE} {MIT_WARRANTY}"],
    "MIT-0": [f"{MIT_GRANT}.", f"{MIT_GRANT}. {MIT_WARRANTY}"],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": ["This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any "
             "damages arising from the use of this software."],
    RESERVED: ["All rights reserved."],
}


def _templates() -> dict[str, list[str]]:
    found = {name: [form.format(title) for title in titles for form in FORMS] for name, titles in NAMES.items()}
    for name, texts in PASSAGES.items():
        found.setdefault(name, []).extend(texts)
    for name, (title, version) in GNU.items():
        later, only = _gnu_header(title, version)
        found.setdefault(f"{name}-or-later", []).extend([later, f"{title}, version {version} or later", f"Licensed under the {title}, version {version} or later."])
        found[f"{name}-only"].append(only)
    return found


TEMPLATES = _templates()

#: Licences whose words are also a part of other licence texts, weakest first. They count where a file states none that comes after them.
PARTS = [RESERVED, *(f"{name}-or-later" for name in GNU), "0BSD", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause"]
