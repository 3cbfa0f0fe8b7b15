"""Templates for detecting common public licences: their names, SPDX tags and excerpts of their standard notices.

Keys are SPDX identifiers. Matching ignores case, punctuation and line breaks.
"""

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_GNU = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the
    above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
    materials provided with the distribution."""

_LICENSE_TEXTS = {
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at""",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", _BSD_CONDITIONS),
    "BSD-3-Clause": (
        "BSD 3-Clause License",
        f"""{_BSD_CONDITIONS} Neither the name of the copyright holder nor the names of its contributors may be used to
        endorse or promote products derived from this software without specific prior written permission.""",
    ),
    "CC0-1.0": ("CC0 1.0",),
    "ISC": (
        "under the ISC License",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    ),
    "LicenseRef-All-Rights-Reserved": ("All rights reserved",),
    "MIT": (
        "under the MIT License",
        "terms of the MIT License",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software""",
    ),
    "MPL-2.0": (
        "Mozilla Public License 2.0",
        "Mozilla Public License, Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain",
    ),
    **{
        f"CC-{code}-{version}": (
            f"CC {code} {version}",
            f"Creative Commons {name} {version}",
        )
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    },
    **{
        spdx_id: (
            f"{name}, version {version}",
            f"{name} v{version}",
            f"{name} as published by the Free Software Foundation, either version {version} of the License",
        )
        for spdx_id, (name, version) in _GNU.items()
    },
}

LICENSE_TEMPLATES = {
    spdx_id: (*texts, f"SPDX-License-Identifier: {spdx_id}")
    for spdx_id, texts in _LICENSE_TEXTS.items()
}
