"""Templates for common public license notices. Matching ignores case and punctuation."""

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """One variant of a license notice. ``license`` is the SPDX identifier where one exists."""

    license: str
    text: str


# Excerpts from the standard license texts, each chosen to distinguish its license from related ones.
_STANDARD_TEXTS = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including '
    "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
    "copies of the Software",
    "Apache-2.0": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
    "in compliance with the License. You may obtain a copy of the License at",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met",
    "BSD-3-Clause": "may be used to endorse or promote products derived from this software without specific prior "
    "written permission",
    "ISC": "distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    "copyright notice and this permission notice appear in all copies",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
    "MPL was not distributed with this file, You can obtain one at",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

# License names and one-line notices.
_NOTICES = {
    "MIT": ["under the MIT License", "under the terms of the MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "CC0-1.0": ["CC0 1.0 Universal"],
    "All-Rights-Reserved": ["All rights reserved"],
}

_GNU_LICENSES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}
_GNU_NOTICE_FORMATS = (
    "{0}, version {1}",
    "{0} v{1}",
    "terms of the {0} as published by the Free Software Foundation, either version {1} of the License, or",
)

_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_PERMISSIVE_LICENSES = (
    "MIT",
    "Apache-2.0",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "ISC",
    "Unlicense",
    "CC0-1.0",
)
_SPDX_TAGGED_LICENSES = (*_PERMISSIVE_LICENSES, "MPL-2.0", *_GNU_LICENSES)

PUBLIC_LICENSES = (
    *[LicenseTemplate(name, text) for name, text in _STANDARD_TEXTS.items()],
    *[
        LicenseTemplate(name, text)
        for name, texts in _NOTICES.items()
        for text in texts
    ],
    *[
        LicenseTemplate(name, notice.format(*title_and_version))
        for name, title_and_version in _GNU_LICENSES.items()
        for notice in _GNU_NOTICE_FORMATS
    ],
    *[
        LicenseTemplate(f"CC-{code}-{version}", f"{title} {version}")
        for code, terms in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
        for title in (f"CC {code}", f"Creative Commons {terms}")
    ],
    *[
        LicenseTemplate(name, f"SPDX License Identifier {name}")
        for name in _SPDX_TAGGED_LICENSES
    ],
)
