"""Wordings by which texts state their license, in natural order.  Short and standard ones.

Each license has wordings that hold the words by which it differs from its neighbours: the
version, or the clause that only it has.  ``bsd`` is what all BSD licenses begin with.
"""

_GNU = {
    "gpl-1.0": ("General Public License", "1", "February 1989"),
    "gpl-2.0": ("General Public License", "2", "June 1991"),
    "gpl-3.0": ("General Public License", "3", "29 June 2007"),
    "lgpl-2.0": ("Library General Public License", "2", "June 1991"),
    "lgpl-2.1": ("Lesser General Public License", "2.1", "February 1999"),
    "lgpl-3.0": ("Lesser General Public License", "3", "29 June 2007"),
    "agpl-3.0": ("Affero General Public License", "3", "19 November 2007"),
}


def _gnu_notices(license: str, version: str, date: str) -> list[str]:
    notices = [
        f"This work is licensed under the GNU {license}, version {version}",
        f"under the terms of the GNU {license} version {version} as published by the Free Software Foundation",
        f"GNU {license} Version {version}, {date} Copyright (C)",
    ]
    for work in ("program", "library"):
        for which in (f"either version {version} of the License, or (at your option) any later version",
                      f"version {version} of the License"):
            notices.append(
                f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                f"{license} as published by the Free Software Foundation, {which}. This {work} is distributed in the "
                "hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
                f"MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {license} for more details.")
    return notices


# Versions of the GNU Free Documentation License, with their dates.
_FREE_DOCUMENTATION = {"1.1": "March 2000", "1.2": "November 2002", "1.3": "3 November 2008"}

_CREATIVE_COMMONS = {
    "by": "Attribution", "by-sa": "Attribution-ShareAlike", "by-nc": "Attribution-NonCommercial",
    "by-nd": "Attribution-NoDerivatives", "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"4.0": "International", "3.0": "Unported", "2.5": "Generic", "2.0": "Generic"}

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met: Redistributions of source code must retain the above copyright "
    "notice, this list of conditions and the following disclaimer.")
_BSD_BINARY = (
    " Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
    "following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_ADVERTISING = (
    " All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the organization.")
_BSD_NAMES = (
    " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
    "products derived from this software without specific prior written permission.")
_BSD_END = (
    " THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED "
    "WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A "
    "PARTICULAR PURPOSE ARE DISCLAIMED.")

_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software, and to permit persons to whom the Software is furnished to do so")

_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted")
_ISC_END = (
    ". THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
    "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS.")

NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Apache License Version 2.0, January 2004",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0. Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ],
    "mit": [
        "Released under the MIT License",
        _MIT_GRANT + ", subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ],
    "mit-0": [_MIT_GRANT + ". THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED"],
    **{name: _gnu_notices(*about) for name, about in _GNU.items()},
    **{f"gfdl-{version}": [
        f"GNU Free Documentation License Version {version}, {date}",
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        f"Documentation License, Version {version} or any later version published by the Free Software Foundation",
    ] for version, date in _FREE_DOCUMENTATION.items()},
    "artistic-1.0": [
        "The intent of this document is to state the conditions under which a Package may be copied, such that the "
        "Copyright Holder maintains some semblance of artistic control over the development of the package, while "
        "giving the users of the package the right to use and distribute the Package in a more-or-less customary "
        "fashion, plus the right to make reasonable modifications.",
    ],
    "artistic-2.0": ["The Artistic License 2.0", "Licensed under the Artistic License 2.0"],
    "bsd": [_BSD_START],
    "bsd-2-clause": ["Licensed under the BSD 2-Clause License", _BSD_START + _BSD_BINARY + _BSD_END],
    "bsd-3-clause": ["Licensed under the BSD 3-Clause License", _BSD_START + _BSD_BINARY + _BSD_NAMES + _BSD_END],
    "bsd-4-clause": [_BSD_START + _BSD_BINARY + _BSD_ADVERTISING + _BSD_NAMES + _BSD_END],
    "isc": [
        "Released under the ISC License",
        _ISC_GRANT + ", provided that the above copyright notice and this permission notice appear in all copies" + _ISC_END,
    ],
    "0bsd": [_ISC_GRANT + _ISC_END],
    "mpl-1.1": [
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you may not "
        "use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.mozilla.org/MPL/",
    ],
    "mpl-2.0": [
        "Mozilla Public License Version 2.0 1. Definitions",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ],
    "epl-1.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    ],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License "
        "2.0 which is available at https://www.eclipse.org/legal/epl-2.0",
    ],
    "bsl-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
        "and accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, "
        "distribute, execute, and transmit the Software, and to prepare derivative works of the Software",
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
        "to alter it and redistribute it freely, subject to the following restrictions",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, "
        "for any purpose, commercial or non-commercial, and by any means.",
    ],
    "cc0-1.0": [
        "CC0 1.0 Universal",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
        "this work",
    ],
    **{f"cc-{short}-{version}": [
        f"Licensed under CC {short.upper()} {version}",
        f"This work is licensed under a Creative Commons {long} {version} {scope} License",
    ] for short, long in _CREATIVE_COMMONS.items() for version, scope in _CREATIVE_COMMONS_VERSIONS.items()},
}
