"""Templates for the standard notices and short forms of common licences, by SPDX identifier."""

_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as published by "
    "the Free Software Foundation, either version {version} of the License, or (at your option) any later version."
)
_GNU_LICENSES = {
    "GPL-2.0": ("General Public License", "2"),
    "GPL-3.0": ("General Public License", "3"),
    "LGPL-2.1": ("Lesser General Public License", "2.1"),
    "LGPL-3.0": ("Lesser General Public License", "3"),
    "AGPL-3.0": ("Affero General Public License", "3"),
}
_CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = {"3.0": "Unported", "4.0": "International"}
_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)
_BSD_THIRD_CLAUSE = (
    "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    'documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies."
)
_APACHE_NOTICE = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
    "with the License. You may obtain a copy of the License at"
)
_BOOST_GRANT = (
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, '
    "distribute, execute, and transmit the Software,"
)
_ZLIB_GRANT = (
    "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
    "to alter it and redistribute it freely, subject to the following restrictions:"
)

_NOTICES = (
    ("Apache-2.0", _APACHE_NOTICE),
    ("Apache-2.0", "under the Apache License, Version 2.0"),
    ("BSD-2-Clause", _BSD_TWO_CLAUSES),
    ("BSD-3-Clause", f"{_BSD_TWO_CLAUSES} {_BSD_THIRD_CLAUSE}"),
    *((f"BSD-{n}-Clause", f"under the BSD {n}-Clause License") for n in (2, 3)),
    ("BSL-1.0", _BOOST_GRANT),
    ("BSL-1.0", "under the Boost Software License, Version 1.0"),
    *(
        (f"CC-{code}-{version}", notice)
        for code, terms in _CREATIVE_COMMONS_TERMS.items()
        for version, scope in _CREATIVE_COMMONS_VERSIONS.items()
        for notice in (
            f"licensed under CC {code} {version}",
            f"licensed under a Creative Commons {terms} {version} {scope} License",
        )
    ),
    ("CC0-1.0", "under the CC0 1.0 Universal Public Domain Dedication"),
    ("EPL-2.0", "under the terms of the Eclipse Public License 2.0"),
    *(
        (spdx_id, _GNU_NOTICE.format(name=name, version=version))
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    *(
        (spdx_id, f"under the GNU {name}, version {version}")
        for spdx_id, (name, version) in _GNU_LICENSES.items()
    ),
    ("ISC", _ISC_GRANT),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved"),
    ("MIT", _MIT_GRANT),
    ("MIT", "under the MIT License"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("MPL-2.0", "under the Mozilla Public License 2.0"),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("Zlib", _ZLIB_GRANT),
)
TEMPLATES = (
    *_NOTICES,
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in dict(_NOTICES)),
)

# Substrings used to prefilter passages before matching. Every template must contain at least one.
LICENSE_KEYWORDS = (
    "copyright",
    "domain",
    "licen",
    "permission",
    "redistribut",
    "rights",
)
# Words that negate a licence grant.
NEGATIONS = frozenset(
    {
        "cannot",
        "except",
        "neither",
        "never",
        "no",
        "non",
        "nor",
        "not",
        "unless",
        "without",
    }
)
