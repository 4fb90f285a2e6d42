"""Standard license notice templates, each paired with its SPDX identifier where one exists."""

# Abbreviation and full name of each Creative Commons license.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_VERBS = ("licensed", "released", "distributed")
# License names as they appear after a phrase such as "licensed under".
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("GPL-2.0", "the GNU General Public License, version 2"),
    ("GPL-3.0", "the GNU General Public License, version 3"),
    ("LGPL-3.0", "the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "the GNU Affero General Public License, version 3"),
    *((f"CC-{terms}-4.0", f"CC {terms} 4.0") for terms in _CREATIVE_COMMONS),
    *(
        (f"CC-{terms}-4.0", f"a Creative Commons {name} 4.0")
        for terms, name in _CREATIVE_COMMONS.items()
    ),
]
# Opening text of each license's standard header or grant.
_GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later version"
)
_LICENSE_HEADERS = [
    ("GPL-2.0", _GNU_HEADER.format("General", 2)),
    ("GPL-3.0", _GNU_HEADER.format("General", 3)),
    ("LGPL-3.0", _GNU_HEADER.format("Lesser General", 3)),
    ("AGPL-3.0", _GNU_HEADER.format("Affero General", 3)),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "CC0-1.0",
        "has waived all copyright and related or neighboring rights to this work",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file",
    ),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software",
    ),
    ("All-Rights-Reserved", "All rights reserved"),
]

NOTICES = (
    *(
        (license_id, f"{verb} under {name}")
        for license_id, name in _LICENSE_NAMES
        for verb in _VERBS
    ),
    *(
        (license_id, f"SPDX-License-Identifier: {license_id}")
        for license_id in [*dict(_LICENSE_NAMES), "CC0-1.0", "Unlicense"]
    ),
    *_LICENSE_HEADERS,
)
